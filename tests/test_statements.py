"""Test each query against its reference SQL on sample, edge-case and empty datasets.

The edge-case ("awkward") dataset runs with settings that simulate a large cluster: automatic
broadcast joins are disabled, and order-dependent operations are split into slices of a few rows.
"""

import math

import pytest

from platewise.catalog import QUERIES
from platewise.session import ROWS_PER_TASK
from tests.building import write_chain
from tests.comparing import STATEMENTS, assert_same_rows, run_sql

# These queries have no exact SQL equivalent. Other modules test their error bounds and accuracy.
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(STATEMENTS))

# Maps each model query to the reference SQL for all its columns except the last, which is the prediction.
ACTUALS_BY_PREDICTION_QUERY = {
    "forecast_site_sales": "held_out_site_sales",
    "forecast_hourly_demand": "held_out_hourly_demand",
    "forecast_ingredient_demand": "held_out_ingredient_use",
    "predict_customer_return": "held_out_returns",
    "predict_delivery_time": "held_out_trips",
    "review_sentiment": "held_out_reviews",
    "customer_clusters": "customer_rfm",
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_chain(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders, ahead):
    """Return a future for the result of each selected (query, dataset) pair."""
    cluster_like_session = spark.newSession()
    cluster_like_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cluster_like_session.conf.set(ROWS_PER_TASK, "12")

    def run_query(name: str, data: str):
        return QUERIES[name](
            cluster_like_session if data == "awkward" else spark, folders[data]
        ).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    return {case: ahead(run_query, *case) for case in cases}


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(STATEMENTS)))
def test_query_matches_reference_sql(results, folders, name, data):
    result = results[name, data].result()
    assert_same_rows(result, run_sql(folders[data], STATEMENTS[name]))
    assert result.num_rows or data != "sample"


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_edge_case_and_empty_data(
    results, name, data
):
    assert (results[name, data].result().num_rows == 0) == (data == "empty")


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", ACTUALS_BY_PREDICTION_QUERY)
def test_model_scores_exactly_the_expected_rows(results, folders, name, data):
    result = results[name, data].result()
    *reference_cols, prediction_col = result.column_names
    expected = run_sql(folders[data], STATEMENTS[ACTUALS_BY_PREDICTION_QUERY[name]])
    assert_same_rows(result.select(reference_cols), expected.select(reference_cols))
    assert all(0 <= value < math.inf for value in result[prediction_col].to_pylist())
