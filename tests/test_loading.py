"""Tests for extract loading and CSV imports. Malformed records in the test data are intentional."""

import json
import random
import re

import pyarrow.parquet as pq
import pytest

from platewise import Chain, Warehouse
from platewise.catalog import QUERIES
from platewise.plans import loading
from platewise.quality import constraints
from platewise.session import ROWS_PER_TASK, run_concurrently
from platewise.sources.chain import table_path
from platewise.sources.extracts import UNREADABLE, read_extract, write_extract
from platewise.sources.schema import BUSINESS_TABLES, EXPENSES, MENU_ITEMS, RESTAURANTS
from tests.building import NOON, NOW, build_arrow_table, offset_time, write_chain
from tests.comparing import STATEMENTS, assert_same_rows, to_sorted_rows, run_sql


def reasons_by_id(quarantine_df) -> dict:
    rows = to_sorted_rows(quarantine_df, "id", "reasons")
    return {
        row_id: [(reason["column_name"], reason["rule"]) for reason in reasons]
        for row_id, reasons in rows
    }


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_extract_round_trip_preserves_all_values(
    spark, awkward_dir, tmp_path, file_format
):
    chain = Chain.open(spark, awkward_dir)

    def assert_round_trip(table) -> None:
        path = table_path(tmp_path, table.name, file_format)
        write_extract(chain.table(table.name), path, file_format)
        df = read_extract(spark, path, table, file_format, NOW)
        assert_same_rows(
            df.where(df[UNREADABLE].isNull()).drop(UNREADABLE), chain.table(table.name)
        )

    run_concurrently(spark, assert_round_trip, BUSINESS_TABLES)


def test_missing_columns_use_defaults_and_explicit_nulls_are_preserved(spark, tmp_path):
    records = [
        {"name": "A"},
        {"id": "b", "name": "B", "availability": None, "created_at": None},
    ]
    (tmp_path / "dishes.json").write_text(
        "\n".join(map(json.dumps, records)) + '\n\n{"name": "C", "price": "much"}'
    )
    menu_items_df = read_extract(
        spark, str(tmp_path / "dishes.json"), MENU_ITEMS, "json", NOW
    )
    first, second, third = to_sorted_rows(
        menu_items_df, "name", "availability", "created_at", UNREADABLE, "id"
    )
    assert first[:4] == ("A", True, NOW, None) and re.fullmatch(
        r"\w{8}(-\w{4}){3}-\w{12}", first[4]
    )
    assert second == ("B", None, None, None, "b")
    assert third[3] is not None and third[4] != first[4]

    (tmp_path / "sites.csv").write_text("name,colour,updated_at\nA,red,\nA,red,\n")
    sites_df = read_extract(spark, str(tmp_path / "sites.csv"), RESTAURANTS, "csv", NOW)
    assert (
        to_sorted_rows(sites_df, "status", "created_at", "updated_at")
        == [("active", NOW, None)] * 2
    )
    assert sites_df.select("id").distinct().count() == 2


def test_quarantine_cascades_to_child_rows(spark, tmp_path, stop_before_release):
    extracts_dir = write_chain(
        tmp_path / "extracts",
        restaurants=[{}, {"type": "van", "contact_info": "{"}],
        customers=[
            {"email": "a@mail.example"},
            {"email": "a@mail.example"},
            {"email": "A@mail.example"},
        ],
        food_orders=[{}, {"restaurant_id": 2}, {"customer_id": 2}],
        reviews=[
            {"rating": 9},
            {"id": 1, "updated_at": offset_time(1)},
            {"order_id": 2},
            {"order_id": None},
        ],
    )
    warehouse = Warehouse(spark, tmp_path / "tables")
    with stop_before_release():
        loading.load_extracts(warehouse, extracts_dir, "parquet", NOW)
    assert warehouse.tables == []
    for _ in range(2):
        summary = to_sorted_rows(
            loading.load_extracts(warehouse, extracts_dir, "parquet", NOW)
        )

    assert {
        ("reviews", 4, 1, 2, 1),
        ("food_orders", 3, 0, 2, 1),
        ("staff", 0, 0, 0, 0),
    } <= set(summary)
    assert_same_rows(
        warehouse.read("food_orders"),
        Chain.open(spark, extracts_dir).food_orders.where("id = 1"),
    )
    assert reasons_by_id(warehouse.read("restaurants_quarantine")) == {
        2: [("type", "value"), ("contact_info", "json")]
    }
    assert reasons_by_id(warehouse.read("customers_quarantine")) == {
        2: [("email", "unique")]
    }
    assert reasons_by_id(warehouse.read("reviews_quarantine")) == {
        3: [("order_id", "reference")],
        4: [("order_id", "required")],
    }


@pytest.mark.parametrize(
    ("module", "query"), [(loading, "load_extracts"), (constraints, "check_unique")]
)
def test_result_is_unchanged_when_duplicates_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, module, query
):
    monkeypatch.setattr(module, "BROADCAST_BYTES", 1)
    assert_same_rows(
        QUERIES[query](spark, awkward_dir), run_sql(awkward_dir, STATEMENTS[query])
    )


def test_reimport_adds_only_corrected_rows(spark, chain_of, tmp_path):
    csv_dir = tmp_path / "sheets"
    warehouse = Warehouse(spark, tmp_path / "tables")
    sites_df = chain_of(restaurants=[{}]).restaurants
    header = "id,restaurant_id,category,amount,expense_date\n"
    csv_dir.mkdir()
    rows = ["1,1,rent,-5,2024-04-01"] * 2 + [
        "2,7,rent,5,2024-04-01",
        "3,1,,5,2024-04-01",
        "4,1,rent,five,2024-04-01",
    ]
    (csv_dir / "april.csv").write_text(header + "\n".join(rows))
    expected = [
        (1, "loaded"),
        (2, "unknown_site"),
        (3, "missing_value"),
        (4, "unreadable"),
    ]
    assert (
        to_sorted_rows(
            loading.import_expenses(warehouse, str(csv_dir), sites_df, NOW),
            "id",
            "outcome",
        )
        == expected
    )

    (csv_dir / "corrections.csv").write_text(header + "2,1,rent,5,2024-04-01")
    reimported_df = loading.import_expenses(
        warehouse, str(csv_dir), sites_df, offset_time(days=1, start=NOW)
    )
    assert to_sorted_rows(reimported_df, "id", "outcome") == sorted(
        [*expected, (2, "loaded")]
    )


def test_incremental_import_does_not_duplicate_rows_without_ids(
    spark, chain_of, tmp_path
):
    csv_dir = tmp_path / "sheets"
    warehouse = Warehouse(spark, tmp_path / "tables")
    sites_df = chain_of(restaurants=[{}]).restaurants
    csv_dir.mkdir()
    for name, count in (("march", 2), ("april", 30)):
        csv_text = (
            "restaurant_id,category,amount,expense_date\r\n"
            + "1,rent,5,2024-04-01\r\n" * count
        )
        (csv_dir / f"{name}.csv").write_text(csv_text, encoding="utf-8-sig")
        expenses_df = loading.import_expenses(warehouse, str(csv_dir), sites_df, NOW)
    assert to_sorted_rows(expenses_df, "outcome") == [("loaded",)] * 32


def test_csv_files_are_deduplicated_by_content_not_path(spark, chain_of, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "tables")
    sites_df = chain_of(restaurants=[{}]).restaurants

    def write_and_import(folder: str, amount: int) -> list[tuple]:
        (tmp_path / folder).mkdir(exist_ok=True)
        csv_text = (
            f"restaurant_id,category,amount,expense_date\n1,gas,{amount},2024-04-01"
        )
        (tmp_path / folder / "e.csv").write_text(csv_text)
        return to_sorted_rows(
            loading.import_expenses(warehouse, str(tmp_path / folder), sites_df, NOW),
            "amount",
            "outcome",
        )

    assert (
        write_and_import("inbox", 5) == write_and_import("moved", 5) == [(5, "loaded")]
    )
    assert write_and_import("inbox", 77) == [(5, "loaded"), (77, "loaded")]


def test_malformed_csv_import_does_not_drop_or_alter_rows(spark, chain_of, tmp_path):
    chain = chain_of(restaurants=[{}], expenses=[{"id": 9}])
    lines = [
        "id,restaurant_id,category,expense_date,amount,description",
        '1,1,gas,2024-04-01,1,"never closed',
        "2,1,gas,2024-04-01,2,plain",
        '3,1,gas,2024-04-01,3,"two\r\n\r\n""lines"", kept"',
        '4,1,gas,2024-04-01,"12,50",comma',
        "5,1,gas,2024-04-01,1.005,too fine",
        '6,1,gas,2024-04-01,6,a 12" pan',
        "6,1,gas,2024-04-01,6,same id",
        "7,1,gas,2024-04-01,7,one,cell more",
        "9,1,gas,2024-04-01,9,id in use",
        '8,1,gas,2024-04-01,8,"open at the end',
    ]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode())
    warehouse = Warehouse(spark, tmp_path / "tables", chain)
    result_df = loading.import_expenses(
        warehouse, str(tmp_path / "sheet.csv"), chain.restaurants, NOW
    )
    assert to_sorted_rows(result_df, "id", "amount", "outcome") == [
        *[(None, None, "unreadable")] * 2,
        (2, 2, "loaded"),
        (3, 3, "loaded"),
        (4, None, "unreadable"),
        (5, None, "unreadable"),
        (6, 6, "id_taken"),
        (6, 6, "loaded"),
        (7, 7, "unreadable"),
        (9, 9, "id_taken"),
        (9, 10, "loaded"),
    ]
    assert to_sorted_rows(result_df.where("id = 3"), "description") == [
        ('two\r\n\r\n"lines", kept',)
    ]
    assert (lines[1],) in to_sorted_rows(
        warehouse.read("expenses_quarantine"), UNREADABLE
    )


def test_missing_column_defaults_apply_per_parquet_file(spark, tmp_path):
    records = [
        {"name": "A", "status": None},
        {"name": "B"},
        {"name": "C", "status": "inactive"},
    ]
    sites = build_arrow_table("restaurants", records)
    for index, missing_columns in enumerate([[], ["status", "created_at"], ["id"]]):
        pq.write_table(
            sites.slice(index, 1).drop_columns(missing_columns),
            tmp_path / f"{index}.parquet",
        )
    result_df = read_extract(spark, str(tmp_path), RESTAURANTS, "parquet", NOW)
    assert to_sorted_rows(
        result_df.dropna(subset="id"), "name", "status", "created_at"
    ) == [
        ("A", None, NOON),
        ("B", "active", NOW),
        ("C", "inactive", NOON),
    ]


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    def read_expenses():
        return to_sorted_rows(
            read_extract(spark, str(tmp_path), EXPENSES, "csv", NOW),
            "id",
            "category",
            "created_at",
        )

    assert read_expenses() == []
    csv_files = {
        "a.csv": "id,category,created_at\n1,rent,\n",
        "b (2) [50%].csv": ' Category,,"ID",\r\ngas,x,2,y\r\n',
        "c.csv": "",
    }
    for name, csv_text in csv_files.items():
        (tmp_path / name).write_text(csv_text)
    assert read_expenses() == [(1, "rent", None), (2, "gas", NOW)]

    (tmp_path / "d.csv").write_text("3,rent\n")
    with pytest.raises(ValueError, match="d.csv must begin with a header"):
        read_expenses()


def test_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="format must be one of"):
        read_extract(spark, "anywhere", RESTAURANTS, "xlsx", NOW)


@pytest.mark.parametrize("files", [1, 40])
def test_csv_round_trip_preserves_special_characters_across_partitions(
    spark, chain_of, tmp_path, settings, files
):
    settings({"spark.sql.files.maxPartitionBytes": "20k", ROWS_PER_TASK: "200"})
    rng = random.Random(1)
    tokens = [
        '"',
        "\\",
        ",",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "\0",
        "\ufeff",
        "\u2028",
        "\x1a",
        "#",
        "NULL",
        "\\N",
        "🍜",
    ]
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3000)),
    ]
    expenses_df = chain_of(
        expenses=[{"description": text, "receipt_url": text} for text in texts]
    ).expenses
    write_extract(expenses_df.repartition(files), str(tmp_path / "sheets"), "csv")
    assert_same_rows(
        read_extract(spark, str(tmp_path / "sheets"), EXPENSES, "csv", NOW).drop(
            UNREADABLE
        ),
        expenses_df,
    )
