"""Edge-case tests for column expressions."""

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pytest import approx

from platewise.functions import dates, documents, geo
from platewise.functions.numbers import rounded_quotient


def evaluate_expressions(spark, schema: str, rows: list, *expressions) -> list:
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [
        tuple(row) if len(row) > 1 else row[0]
        for row in df.select(*expressions).collect()
    ]


def test_json_parsing_requires_exactly_one_valid_value(spark):
    valid = [
        "{}",
        " [1] ",
        "null",
        '"text"',
        "-0.5e3",
        '{"a": 1, "a": 2}',
        '{"é": "\\u00e9"}\n',
    ]
    # Intentionally malformed JSON.
    invalid = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "1, 2",
        "1]",
        "[1]]",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        '"a\tb"',
        '"open',
    ]
    parsed_flags = evaluate_expressions(
        spark,
        "text string",
        valid + invalid,
        documents.parse_json_as("text").isNotNull(),
    )
    assert dict(zip(valid + invalid, parsed_flags)) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_json_parsing_preserves_types(spark):
    value = documents.parse_json_as("text")
    extractors = [
        documents.as_string,
        documents.as_integer,
        documents.as_number,
        documents.as_boolean,
    ]
    json_strings = ['"3"', "3", "3.0", "3e9", "true", "null"]
    assert evaluate_expressions(
        spark, "text string", json_strings, *(extract(value) for extract in extractors)
    ) == [
        ("3", None, None, None),
        (None, 3, 3.0, None),
        (None, None, 3.0, None),
        (None, None, 3e9, None),
        (None, None, None, True),
        (None, None, None, None),
    ]


def test_rounded_quotient_avoids_double_rounding(spark):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, rng.choice([2, 8, 200, 999]))
        for _ in range(300)
    ]
    cases.append((Decimal("49999999.99"), 10**10))
    expected = [
        (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount, count in cases
    ]
    assert (
        evaluate_expressions(
            spark, "sum decimal(20,2), n bigint", cases, rounded_quotient("sum", "n")
        )
        == expected
    )


def test_date_parts_use_utc(spark):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59, 999_999),
        datetime(2024, 4, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    date_parts = [
        extract("at")
        for extract in (dates.utc_date, dates.utc_week, dates.utc_month, dates.utc_hour)
    ]
    assert evaluate_expressions(
        spark,
        "at timestamp",
        [ts.replace(tzinfo=timezone.utc) for ts in timestamps],
        *date_parts,
    ) == [
        (date(2024, 3, 31), date(2024, 3, 25), date(2024, 3, 1), 23),
        (date(2024, 4, 1), date(2024, 4, 1), date(2024, 4, 1), 0),
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1), 23),
    ]


def test_distance_handles_longitude_wraparound(spark):
    wkt_strings = ["POINT(-179.5 0)", " point ( -0.5  0 ) ", "POINT(1)", "here"]
    origin = F.struct(F.lit(179.5).alias("lon"), F.lit(0.0).alias("lat"))
    distances = evaluate_expressions(
        spark,
        "text string",
        wkt_strings,
        geo.distance_m(origin, geo.parse_wkt_point("text")),
    )
    assert distances == [approx(111_195.08), approx(20_015_114.44), None, None]
