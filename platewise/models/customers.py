"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.dashboards.customers import compute_rfm_metrics
from platewise.functions.dates import days_between, timestamp_literal
from platewise.models.classifier import with_predicted_probability
from platewise.session import materialize, run_concurrently
from platewise.sources.chain import Chain

# K-means can converge to a poor local optimum, so keep the best of several initializations.
CLUSTERING_SEEDS = (100, 200, 300, 400, 500, 600)

# Half-lives, in days, of the exponentially decayed order count features.
HALF_LIVES = (7, 28)


def customer_clusters(chain: Chain, today: date, num_segments: int = 5) -> DataFrame:
    """Segment customers with k-means on standardized recency, log frequency and log spend.

    Segments are numbered from 0 by ascending spend, so IDs stay roughly comparable across runs.
    """
    rfm = materialize(compute_rfm_metrics(chain, today))
    features = [
        F.col("recency_days"),
        F.log1p("order_count"),
        F.log1p(F.greatest("total_spent", F.lit(0))),
    ]
    stats = rfm.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("segment_id", F.lit(0))
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    train_df = materialize(rfm.groupBy(F.array(*scaled).alias("traits")).count())
    train_df = train_df.withColumn("features", array_to_vector("traits"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.005, weightCol="count"
        ).fit(train_df)

    model = min(
        run_concurrently(chain.spark, fit_kmeans, CLUSTERING_SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment_id = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    features_df = rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    return model.transform(features_df).select(
        *rfm.columns, segment_id.alias("segment_id")
    )


def predict_customer_return(chain: Chain, cutoff: date, days: int = 28) -> DataFrame:
    """Predict each past buyer's probability of another delivered order within ``days`` of the cutoff.

    The model is trained on the preceding period, whose labels are fully observed by the cutoff.
    """
    train_df = _build_customer_features(chain, cutoff - timedelta(days), days)
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    return with_predicted_probability(
        estimator,
        train_df,
        _build_customer_features(chain, cutoff, days),
        "return_probability",
    ).select(
        "customer_id",
        "past_orders",
        F.col("label").alias("did_return"),
        "return_probability",
    )


def _build_customer_features(
    chain: Chain, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time ``features`` and a ``label`` for each known customer who ordered before ``cutoff``."""
    age_days = F.when(
        F.col("order_time") < timestamp_literal(cutoff),
        days_between("order_time", timestamp_literal(cutoff)),
    )
    features = [
        F.log1p(F.min(age_days)),
        F.log1p(F.max(age_days)),
        F.log(F.count(age_days) / (F.max(age_days) + 7)),
        *(F.log1p(F.sum(F.pow(0.5, age_days / half_life))) for half_life in HALF_LIVES),
    ]
    return (
        chain.delivered_orders.where(
            F.col("order_time") < timestamp_literal(cutoff + timedelta(horizon_days))
        )
        .groupBy("customer_id")
        .agg(
            F.count(age_days).alias("past_orders"),
            F.array(*features).alias("features"),
            F.bool_or(age_days.isNull()).alias("label"),
        )
        .where(F.col("past_orders") > 0)
        .join(
            chain.customers.select(F.col("id").alias("customer_id")),
            "customer_id",
            "left_semi",
        )
        .withColumn("features", array_to_vector("features"))
    )
