"""End-to-end CLI tests, from loading extracts to exporting a view."""

import csv

import pytest

from platewise import Warehouse
from platewise.cli import main
from tests.building import NOW, add_parquet_file, build_arrow_table, basket, write_chain
from tests.comparing import to_sorted_rows


@pytest.fixture
def platewise(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    write_chain(
        tmp_path / "data",
        restaurants=[{}],
        customers=[{}],
        menu_items=[{}],
        staff=[{}],
        food_orders=[{"total_amount": 25}],
        requests=[basket(("1", 2))],
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_daily_jobs_read_output_of_upstream_jobs(spark, platewise, tmp_path):
    now = NOW.isoformat()
    platewise("load-extracts --source @data --output @live")
    platewise("place-orders --output @live --requests @data/requests.parquet")
    platewise(f"nightly-close --output @live --as-of {now}")
    platewise(f"refresh-views --input @live --output @views --as-of {now}")
    platewise("table daily_revenue --output @views --save @export --format csv")

    assert to_sorted_rows(
        Warehouse(spark, tmp_path / "live").read("food_orders"), "id", "total_amount"
    ) == [(2, 20)]
    exported = [
        row
        for part in tmp_path.glob("export/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert [(row["order_date"], row["total_revenue"]) for row in exported] == [
        ("2024-04-29", "25.00")
    ]


def test_generates_performance_report_on_demand(spark, platewise, tmp_path):
    platewise(
        "performance-report --input @data --output @out --sites 1 2 --period 2024-04-01 2024-04-30"
    )
    assert to_sorted_rows(
        Warehouse(spark, tmp_path / "out").read("performance_reports"), "restaurant_id"
    ) == [(1,), (2,)]


def test_stream_resumes_from_checkpoint(spark, platewise, tmp_path, capsys):
    platewise("stream hourly-sales --source @data --output @out")
    add_parquet_file(
        tmp_path / "data", "food_orders", build_arrow_table("food_orders", [{"id": 2}])
    )
    platewise("stream hourly-sales --source @data --output @out")
    platewise("compact hourly_sales --output @out")
    folder = capsys.readouterr().out.strip()
    assert to_sorted_rows(
        spark.read.parquet(folder),
        "total_orders",
        "unique_customers",
        "delivered_revenue",
    ) == [(2, 1, 35)]


def test_later_input_warehouses_override_earlier_ones(
    spark, platewise, tmp_path, capsys
):
    rename = {
        "table_name": "staff",
        "staff_id": 1,
        "set_columns": ["name"],
        "name": "Cy",
    }
    add_parquet_file(tmp_path, "renames", build_arrow_table("row_updates", [rename]))
    platewise(
        "update-rows --input @data --output @live --source @renames.parquet --show 0"
    )
    platewise("table staff --input @data --input @live --output @other")
    assert "Cy" in capsys.readouterr().out


def test_query_prints_first_rows(platewise, capsys):
    platewise("query top_sites @data")
    assert "25.00" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line", ["", "query nothing @data", "close-day --output @out --sites 1"]
)
def test_invalid_arguments_exit_with_error_message(platewise, capsys, line):
    with pytest.raises(SystemExit):
        platewise(line)
    assert "error:" in capsys.readouterr().err
