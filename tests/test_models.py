"""Tests that models outperform naive baselines on held-out weeks without data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from platewise import Chain
from platewise.catalog import QUERIES
from platewise.functions.dates import timestamp_literal, micros_between
from platewise.models import (
    customers,
    deliveries,
    forecasts,
    recommendations,
    reviews,
    themes,
)
from platewise.models.queries import MONTH_START
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def run(spark, folder, ahead):
    def run_query(name: str) -> pd.DataFrame:
        return QUERIES[name](spark, folder).toArrow().to_pandas()

    futures = {
        name: ahead(run_query, name)
        for name, query in QUERIES.items()
        if "models" in query.__module__
    }
    return lambda name: futures[name].result()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("name", "measure", "power", "share_of_naive_error"),
    [
        ("forecast_site_sales", "revenue", 1, 1),
        ("forecast_hourly_demand", "orders", 2, 0.75),
        ("forecast_ingredient_demand", "units", 1, 1),
    ],
)
def test_forecasts_outperform_seasonal_naive_baseline(
    run, name, measure, power, share_of_naive_error
):
    forecast = run(name)
    actual, baseline, predicted = (
        forecast[f"{prefix}_{measure}"].astype(float)
        for prefix in ("actual", "baseline", "predicted")
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert ((predicted - actual).abs() ** power).sum() < share_of_naive_error * (
        (baseline - actual).abs() ** power
    ).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_five_customer_segments_explain_most_variance(run):
    result = run("customer_clusters")
    spend = result.total_spent.astype(float).clip(lower=0)
    features = pd.concat(
        [result.recency_days, np.log1p(result.order_count), np.log1p(spend)], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[result.index, result.segment_id].sum()
        <= 0.3 * (features**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment_id).mean() >= 0.95


def test_customer_return_model_meets_auc_threshold(run):
    result = run("predict_customer_return")
    assert area_under_curve(result.did_return, result.return_probability) >= 0.8


def test_review_sentiment_model_meets_auc_threshold(run):
    result = run("review_sentiment")
    assert area_under_curve(result.satisfied, result.satisfied_probability) >= 0.83


def test_delivery_time_model_outperforms_median_baseline(run, folder):
    historical_median_sql = """
        SELECT median(epoch(actual_delivery_time - pickup_time)) / 60 FROM deliveries
        WHERE status = 'delivered' AND actual_delivery_time >= pickup_time AND pickup_time < '2024-04-01'
    """
    [(median,)], result = to_sorted_rows(run_sql(folder, historical_median_sql)), run(
        "predict_delivery_time"
    )
    assert (
        np.isfinite(result.predicted_minutes).all()
        and (result.predicted_minutes >= 0).all()
    )
    mae = (result.predicted_minutes - result.actual_minutes).abs().mean()
    assert mae <= 0.65 * (median - result.actual_minutes).abs().mean()


def test_recommendations_exclude_previously_ordered_items_and_outperform_random_baseline(
    run, folder
):
    candidates_sql = """
        WITH lines AS (
            SELECT customer_id, restaurant_id, menu_item_id, order_time < '2024-04-01' AS is_past
            FROM order_items JOIN food_orders head ON head.id = order_id
        ), candidates AS (
            SELECT customer_id, id AS menu_item_id FROM lines JOIN menu_items USING (restaurant_id) WHERE is_past
            EXCEPT SELECT customer_id, menu_item_id FROM lines WHERE is_past
        )
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS candidate_count
        FROM candidates LEFT JOIN (SELECT DISTINCT customer_id, menu_item_id, 1 AS hit FROM lines WHERE NOT is_past)
        USING (customer_id, menu_item_id)
    """
    candidates = run_sql(folder, candidates_sql).to_pandas()
    result = run("recommend_dishes")
    recommended = result.merge(
        candidates,
        on=["customer_id", "menu_item_id", "candidate_count"],
        validate="one_to_one",
    )
    baseline_probability = (3 / candidates.candidate_count).clip(upper=1)
    assert len(result) == len(recommended) == round(baseline_probability.sum())
    assert recommended.hit.sum() >= 1.3 * (candidates.hit * baseline_probability).sum()

    ranked = result.sort_values("suggestion_rank")
    assert (
        ranked.groupby("customer_id").cumcount() + 1 == ranked.suggestion_rank
    ).all()
    assert not (ranked.groupby("customer_id").score.diff() > 0).any()


@pytest.mark.parametrize(
    ("model", "table", "outcome"),
    [
        (forecasts.forecast_site_sales, "food_orders", "actual_revenue"),
        (forecasts.forecast_hourly_demand, "food_orders", "actual_orders"),
        (forecasts.forecast_ingredient_demand, "food_orders", "actual_units"),
        (customers.predict_customer_return, "food_orders", "did_return"),
        (recommendations.recommend_dishes, "food_orders", "none"),
        (deliveries.predict_delivery_time, "deliveries", "actual_minutes"),
        (reviews.review_sentiment, "reviews", "satisfied"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, sample_dir, model, table, outcome
):
    def perturb_after_cutoff(df, time_column: str, **overrides):
        is_holdout = F.col(time_column) >= timestamp_literal(MONTH_START)
        return df.withColumns(
            {
                name: F.when(is_holdout, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )

    chain = Chain.open(spark, sample_dir)
    delayed_delivery_micros = F.unix_micros("pickup_time") + 3 * micros_between(
        "pickup_time", "actual_delivery_time"
    )
    perturbed_tables = dict(
        food_orders=perturb_after_cutoff(
            chain.food_orders, "order_time", customer_id=1, restaurant_id=1
        ),
        deliveries=perturb_after_cutoff(
            chain.deliveries,
            "pickup_time",
            actual_delivery_time=F.timestamp_micros(delayed_delivery_micros),
        ),
        reviews=perturb_after_cutoff(
            chain.reviews,
            "review_date",
            rating=6 - F.col("rating"),
            comments=F.lower("comments"),
        ),
    )
    perturbed_chain = chain.with_tables(**{table: perturbed_tables[table]})
    assert_same_rows(
        model(perturbed_chain, MONTH_START).drop(outcome),
        model(chain, MONTH_START).drop(outcome),
    )


def test_review_themes_separate_topics_and_identify_top_complaint_per_site(chain_of):
    # Synthetic data: site 1 has food complaints and site 2 has delivery complaints.
    food_comments = [
        "soup tasted salty",
        "salty sauce",
        "sauce tasted bland",
        "bland soup",
        "soup sauce tasted",
    ]
    delivery_comments = [
        "van arrived late",
        "late courier",
        "courier arrived lost",
        "lost van",
        "van courier arrived",
    ]
    review_rows = [
        {
            "order_id": site_id,
            "comments": text,
            "rating": 1 if (text in food_comments) == (site_id == 1) else 5,
        }
        for site_id in (1, 2)
        for text in (food_comments + delivery_comments) * 5
    ]
    result = themes.review_themes(
        chain_of(food_orders=[{}, {"restaurant_id": 2}], reviews=review_rows)
    )
    top_complaints = to_sorted_rows(
        result.where("complaint_rank = 1"),
        "restaurant_id",
        "complaint_share_percent",
        "theme_words",
    )
    assert [
        (site_id, share, set(words.split(", ")))
        for site_id, share, words in top_complaints
    ] == [
        (1, 100.0, set(" ".join(food_comments).split())),
        (2, 100.0, set(" ".join(delivery_comments).split())),
    ]


def test_review_themes_detect_site_specific_complaint_in_large_corpus(chain_of):
    # Synthetic data: 300 topics of five generated words each, plus 30 complaints about one site.
    rng = random.Random(1)
    topics = [
        [f"word{topic_id}x{word_index}" for word_index in range(5)]
        for topic_id in range(300)
    ]
    background_reviews = [
        {"comments": " ".join(rng.sample(rng.choice(topics), 3))} for _ in range(20_000)
    ]
    complaints = [
        {"order_id": 2, "rating": 1, "comments": "filthy toilets cockroaches"}
    ] * 30
    positive_reviews = [review | {"order_id": 2} for review in background_reviews[:10]]
    chain = chain_of(
        food_orders=[{}, {"restaurant_id": 2}],
        reviews=background_reviews + complaints + positive_reviews,
    )
    result = themes.review_themes(chain).toPandas()
    [top_complaint] = result.query(
        "restaurant_id == 2 and complaint_rank == 1"
    ).itertuples()
    assert (top_complaint.theme_words, top_complaint.complaints) == (
        "cockroaches, filthy, toilets",
        30,
    )
    assert result.theme_id.nunique() == 301
