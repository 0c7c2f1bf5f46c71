"""Synthetic edge-case data for a restaurant chain.

Values are sampled from small pools, so ties, duplicates, skewed keys, orphaned foreign keys and boundary
values are common. Strings and JSON payloads are deliberately corrupted for the tests.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from platewise.sources.schema import (
    DELIVERY_STATUSES,
    UPDATE_KEY_COLUMNS,
    LINE_STATUSES,
    ORDER_STATUSES,
    PAYMENT_STATUSES,
    ROW_UPDATES,
    Field,
)
from tests.building import NOW, point

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    'say "hi", ok',
    "a\\b\\",
    "two\nlines",
    "dos\r\nline",
    "Crème 🍜",
    "#hash",
    "x" * 3000,
]
JSON_TEXTS = [
    "{}",
    "null",
    "7",
    '{"a": 1, "a": 2}',
    "",
    "{",
    '{"a": 1} x',
    "{}{}",
    "{'a': 1}",
    " [1] ",
]
AMOUNTS = ["0", "0.01", "10", "10.01", "12", "12.01", "-5.55", "250", "499.99", "1000"]
COORDINATES = [
    (0, 0),
    (0, 0.04),
    (0, 0.08),
    (0.03, -0.01),
    (179.99, 10),
    (-179.99, 10),
    (20, 89.99),
    (-160, 89.99),
]
QUANTITIES = [
    '"3"',
    '"007"',
    "0",
    "-1",
    "2.0",
    "2e0",
    '"2.5"',
    '" 2"',
    '"+2"',
    "null",
    "true",
    "[1]",
    "2147483648",
]
ALLERGENS = ["nuts", " Nuts", "milk", "egg", "", None]

SITES = 10
CUSTOMERS = 40
ORDERS = 700
DISHES = 36
ITEMS = 40


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "restaurants": [self.site(i) for i in range(1, SITES + 1)],
            "menu_items": [self.dish(i) for i in range(DISHES)],
            "inventory_items": [self.item(i) for i in range(ITEMS)],
            "customers": [self.customer() for _ in range(CUSTOMERS)],
            "food_orders": [self.order() for _ in range(ORDERS)],
            "order_items": [self.line() for _ in range(3500)],
            "deliveries": [self.delivery() for _ in range(500)],
            "staff": [self.employee() for _ in range(25)],
            "reviews": self.resent(
                [
                    self.review(i, version)
                    for i in range(150)
                    for version in range(1 + i % 3)
                ]
            ),
            "expenses": self.resent([self.expense(i) for i in range(150)]),
            "driver_locations": self.resent(
                [self.position(i, age) for i in range(90) for age in range(1 + i % 3)]
            ),
            "requests": self.resent([self.request(i) for i in range(1500)]),
            "row_updates": self.resent([self.edit(i) for i in range(900)]),
        }

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def key(self, max_id: int) -> int:
        """Return a skewed foreign key from 1 to ``max_id``. A third are 1, and a few are out of range (orphaned)."""
        return (
            1
            if self.random() < 1 / 3
            else self.randint(1, max_id + max(1, max_id // 20))
        )

    def day(self) -> date:
        return date(2024, 1, 1) + timedelta(
            self.choice([-1, 0, 30, 31, 59, 60, 75, 90, 91, 92, *range(104, 121)])
        )

    def moment(self) -> datetime:
        offset_micros = self.choice(
            [0, 1, 43_200_000_000, 43_800_000_000, 86_399_999_999]
        )
        return datetime(*self.day().timetuple()[:3], tzinfo=timezone.utc) + timedelta(
            microseconds=offset_micros
        )

    def after(self, start: datetime) -> datetime | None:
        minutes = self.choice([-3, 0, 10, 15, 15.005, 20, 30, 40, 1500])
        return self.mostly(start + timedelta(minutes=minutes), None, start)

    def place(self) -> dict:
        lon, lat = self.choice(COORDINATES)
        jittered = point(lon + self.gauss(0, 0.03), lat / 2)
        return self.mostly(
            point(lon, lat), point(None, lat), jittered, point(lon, -lat)
        )

    def resent(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )
        self.shuffle(rows)
        return rows

    def site(self, site_id: int) -> dict:
        kitchens = [
            {
                "id": self.mostly(f"k{self.randint(1, 9)}", None),
                "capacity": self.choice([None, 0, -1, 2, 8]),
                "equipment": self.mostly("[]", None, *JSON_TEXTS),
                "area_sqft": self.mostly(Decimal(50), None),
                "safety_rating": self.choice([None, 1, 5, 6]),
            }
            for _ in range(self.randint(0, 4))
        ]
        return dict(
            name=self.choice(["Dock", "dock", "Mill", "Mill"]),
            location=self.place() if site_id > 1 else point(0.0, 0.0),
            type=(
                self.mostly("restaurant", "hybrid", "Hybrid")
                if site_id > 1
                else "hybrid"
            ),
            status=(
                self.mostly("active", None, "inactive", "Active")
                if site_id > 1
                else "active"
            ),
            kitchens=self.mostly(kitchens, None, kitchens * 2, [None, *kitchens]),
        )

    def dish(self, index: int) -> dict:
        ingredient_ids = [
            self.mostly(f"i{self.randrange(index % 4, ITEMS, 4)}", None, "gone", "i1")
            for _ in range(4)
        ]
        return dict(
            id=f"d{index}",
            restaurant_id=self.mostly(1 + index % 4, 1 + index % 4, SITES + 1),
            category=self.choice(["main", "Main", "main ", ""]),
            price=self.choice(AMOUNTS),
            cost=self.choice(AMOUNTS),
            availability=self.choice([True, False, None]),
            ingredient_ids=self.mostly(ingredient_ids, None, []),
            allergens=self.mostly(self.choices(ALLERGENS, k=3), None, []),
            created_at=self.mostly(self.moment(), None),
        )

    def item(self, index: int) -> dict:
        return dict(
            id=f"i{index}",
            restaurant_id=self.mostly(1 + index % 4, self.key(SITES)),
            quantity=self.choice(AMOUNTS),
            reorder_level=self.choice([0, 10, 10, -2]),
            unit_cost=self.choice(AMOUNTS),
            expiry_date=self.mostly(NOW.date() + timedelta(self.randint(-3, 9)), None),
            supplier_info=self.mostly(
                json.dumps({"name": self.choice(["Oat Co", "oat co ", 3])}),
                None,
                *JSON_TEXTS,
            ),
            updated_at=self.mostly(self.moment(), None),
        )

    def customer(self) -> dict:
        email = f"p{self.randint(1, 60)}@mail.example"
        digits = self.randint(10, 50)
        address = {"city": self.choice(["Åby", " åby ", "", 5, None, "Ely"])}
        allergies = self.mostly(self.sample(ALLERGENS, 2), "nuts", None)
        preferences = {
            "diet": self.choice(["Vegan", "vegan", ["any"]]),
            "allergies": allergies,
        }
        return dict(
            email=self.mostly(email, email.upper(), f" {email} ", "", " "),
            phone=self.choice(
                [
                    None,
                    "n/a",
                    f"+999 {digits}",
                    f"(999){digits}",
                    f"999{digits}" + " " * 20,
                ]
            ),
            address=self.mostly(json.dumps(address), None, *JSON_TEXTS),
            preferences=self.mostly(json.dumps(preferences), None),
            updated_at=self.mostly(self.moment(), None),
        )

    def order(self) -> dict:
        return dict(
            customer_id=self.key(CUSTOMERS),
            restaurant_id=self.key(SITES),
            order_time=self.moment(),
            status=self.choice(
                ["delivered"] * 10 + ["pending", "Delivered", *ORDER_STATUSES]
            ),
            total_amount=self.choice(AMOUNTS),
            payment_status=self.choice(PAYMENT_STATUSES),
            payment_method=self.choice([None, "", " ", "card", " Card ", "unknown"]),
            created_at=self.mostly(self.moment(), None),
            updated_at=self.mostly(self.moment(), None),
        )

    def line(self) -> dict:
        created_at = self.moment()
        return dict(
            order_id=self.key(ORDERS),
            menu_item_id=self.mostly(
                f"d{self.randrange(6)}", f"d{self.randrange(DISHES - 3)}", "D1"
            ),
            quantity=self.mostly(self.randint(1, 3), 1, 2, 0, -1),
            unit_price=self.choice(AMOUNTS),
            status=self.mostly("completed", "Completed", *LINE_STATUSES),
            created_at=self.mostly(created_at, None),
            updated_at=self.after(created_at),
        )

    def delivery(self) -> dict:
        pickup_time = self.moment()
        address = json.dumps(
            {
                "location": self.mostly(
                    f"POINT({self.gauss(0, 0.02)} 0.01)", None, "POINT(1)", "here"
                )
            }
        )
        return dict(
            order_id=self.key(ORDERS),
            driver_id=self.mostly(self.key(5), None),
            status=self.mostly("delivered", *DELIVERY_STATUSES),
            pickup_time=self.mostly(pickup_time, None),
            estimated_delivery_time=self.after(pickup_time),
            actual_delivery_time=self.after(pickup_time),
            delivery_address=self.mostly(address, *JSON_TEXTS),
        )

    def employee(self) -> dict:
        shifts = [
            {"hours": 7.5},
            {"hours": 8},
            {"hours": "8"},
            {"hours": 0},
            {"hours": True},
            {},
            8,
            [{"hours": 1}],
        ]
        schedule = {
            day: self.choice(shifts)
            for day in self.sample(["mon", "tue", "sat", "sun", "Mon"], 4)
        }
        return dict(
            restaurant_id=self.mostly(self.key(SITES), None),
            name=self.mostly("Bo", None, "🍜" * 100, "🍜" * 101),
            role=self.mostly("chef", None),
            email=self.mostly(f"s{self.randint(1, 30)}@mail.example", None),
            schedule=self.mostly(json.dumps(schedule), None, *JSON_TEXTS),
            hourly_rate=self.mostly("12.35", None),
        )

    def review(self, review_id: int, version: int) -> dict:
        reviewed_at = self.moment()
        return dict(
            id=review_id,
            order_id=self.mostly(self.key(ORDERS), None),
            rating=self.mostly(self.randint(1, 5), None, 0, 6),
            comments=self.choice(
                [None, "cold soup, late van", "LOVELY soup", *EDGE_CASE_TEXTS]
            ),
            review_date=self.mostly(reviewed_at, None),
            response=self.choice([None, "", "Sorry"]),
            response_date=self.after(reviewed_at),
            updated_at=datetime(2024, 3, 25, tzinfo=timezone.utc)
            + timedelta(days=12 * version),
        )

    def expense(self, expense_id: int) -> dict:
        return dict(
            id=expense_id,
            restaurant_id=self.mostly(self.key(SITES), None),
            category=self.mostly(
                self.choice(["staff", "inventory", "rent"]),
                None,
                "Staff",
                "staff ",
                *EDGE_CASE_TEXTS,
            ),
            amount=self.mostly(self.choice(AMOUNTS), None),
            description=self.choice([None, *EDGE_CASE_TEXTS]),
            expense_date=self.mostly(self.day(), None),
            payment_method=self.mostly("card", None, "p" * 51),
            created_at=self.mostly(self.moment(), None),
        )

    def position(self, driver_id: int, age_minutes: int) -> dict:
        return dict(
            driver_id=driver_id,
            location=self.mostly(self.place(), self.place(), None),
            status=self.mostly("available", None, "Available", "assigned"),
            reported_at=NOW - timedelta(minutes=age_minutes),
        )

    def request(self, request_id: int) -> dict:
        kind_weights = {
            "status": 10,
            "order": 6,
            "customer": 3,
            "dish": 3,
            "dispatch": 2,
        }
        kind_weights |= dict.fromkeys(
            ["report", "revenue", "close", "efficiency", "reorder"], 1
        )
        kind = self.choices(list(kind_weights), kind_weights.values())[0]
        site_id = self.key(4) if self.random() < 0.9 else self.choice([None, SITES + 1])
        builders = {
            "order": self.basket,
            "customer": self.customer_update,
            "dish": self.dish_update,
        }
        payload = (
            builders[kind](site_id)
            if kind in builders
            else '{"location": "POINT(1 2)", "instructions": null}'
        )
        return dict(
            request_id=request_id,
            kind=kind,
            requested_at=NOW + timedelta(hours=self.randrange(24)),
            restaurant_id=site_id,
            customer_id=self.mostly(self.key(CUSTOMERS), 2, None),
            order_id=self.mostly(
                self.key(60), self.key(ORDERS), self.key(ORDERS), None
            ),
            staff_id=self.mostly(self.key(25), None),
            new_status=self.mostly(
                self.choice(ORDER_STATUSES[:-1]),
                "cancelled",
                "cancelled",
                "Ready",
                None,
            ),
            start_date=self.mostly(self.day(), None),
            end_date=self.mostly(self.day(), None, date(9999, 12, 31)),
            payload=(
                payload
                if self.random() < 0.85
                else self.choice([None, payload + "]", payload[:-1], *JSON_TEXTS])
            ),
            special_instructions=self.choice([None, *EDGE_CASE_TEXTS]),
        )

    def basket(self, site_id: int | None) -> str:
        def build_line_json() -> str:
            dish_id = f"d{self.randrange(((site_id or 1) - 1) % 4, DISHES, 4)}"
            dish_id = json.dumps(
                self.mostly(
                    dish_id, dish_id.upper(), dish_id.upper(), f" {dish_id}", 7, None
                )
            )
            quantity = self.mostly(self.randint(1, 4), 2147483647, *QUANTITIES)
            instructions = json.dumps(self.choice([None, 5, *EDGE_CASE_TEXTS[:8]]))
            return f'{{"menu_item_id": {dish_id}, "quantity": {quantity}, "special_instructions": {instructions}}}'

        line_count = self.randint(0, 3)
        lines = (
            (
                build_line_json()
                if self.random() < 0.95
                else self.choice(["null", "3", "[]"])
            )
            for _ in range(line_count)
        )
        return f"[{', '.join(lines)}]"

    def customer_update(self, _site_id: int | None) -> str:
        keys = self.sample(
            ["name", "phone", "address", "preferences", "email", "Name"],
            self.randint(0, 3),
        )
        return json.dumps(
            {
                key: self.mostly(
                    self.choice([None, *EDGE_CASE_TEXTS]), 5, {}, "é" * 20, "é" * 21
                )
                for key in keys
            }
        )

    def dish_update(self, _site_id: int | None) -> str:
        dish = {
            "id": f"{self.choice('dD')}{self.key(DISHES + 15)}",
            "name": self.mostly("Stew", None, *EDGE_CASE_TEXTS),
            "category": self.mostly("main", "", 4),
            "price": self.mostly(
                self.choice([1, 2.675, 0.005]),
                -0.001,
                "3",
                99999999.99,
                99999999.991,
                1e30,
                1e-07,
            ),
            "cost": self.mostly(1.5, 0, None),
            "preparation_time": self.mostly(12, -1, 12.0, "12", 2**31),
        }
        return json.dumps(
            dish
            | self.choice(
                [{}, *({"availability": value} for value in (True, False, None, "yes"))]
            )
        )

    def edit(self, update_id: int) -> dict:
        table = self.choice(
            [
                spec
                for spec in UPDATE_KEY_COLUMNS
                for _ in range(4 if "email" in spec.columns else 1)
            ]
        )
        columns = self.sample(
            [field.name for field in table.settable], self.randint(1, 2)
        )
        columns = list(
            dict.fromkeys(
                [
                    *columns,
                    *(self.mostly(["email"], []) if "email" in table.columns else []),
                ]
            )
        )
        prefix = {"kitchens": "k", "menu_items": "d", "inventory_items": "i"}.get(
            table.name
        )
        return {field.name: self.new_value(field) for field in table.settable} | {
            "update_id": update_id,
            "table_name": table.name if self.random() < 0.97 else table.name.title(),
            "requested_at": NOW + timedelta(hours=self.randrange(24)),
            "set_columns": self.mostly(
                columns,
                None,
                [],
                columns * 2,
                [*columns, None],
                ["id"],
                ["rating"],
                columns,
                columns,
            ),
            UPDATE_KEY_COLUMNS[table]: (
                f"{prefix}{self.key(12)}"
                if prefix
                else self.mostly(self.key(30), None, 2, 3)
            ),
        }

    def new_value(self, field: Field):
        if field.name == "email":
            return f"{self.choice('ps')}{self.key(40)}@mail.example"
        if field.name == "menu_item_id":
            return f"d{self.key(DISHES)}"
        if field.is_json or field.allowed:
            return self.mostly(
                self.choice(field.allowed or ["{}", "[]"]), None, *JSON_TEXTS
            )
        generators = {
            "string": lambda: self.choice(["Ada", "Bo", *EDGE_CASE_TEXTS]),
            "long": lambda: self.key(SITES),
            "integer": lambda: self.randint(0, 6),
            "decimal": lambda: self.choice(AMOUNTS),
            "boolean": lambda: self.random() < 0.5,
            "array": lambda: self.choices(ALLERGENS, k=self.randint(0, 2)),
            "struct": self.place,
            "date": self.day,
            "timestamp": self.moment,
        }
        return (
            generators[ROW_UPDATES.field(field.name).dtype.typeName()]()
            if self.random() < 0.9
            else None
        )
