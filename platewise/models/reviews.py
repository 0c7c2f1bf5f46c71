"""Sentiment classification of customer reviews."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.business import is_satisfied
from platewise.functions.dates import timestamp_literal
from platewise.models.classifier import with_predicted_probability
from platewise.operators.versions import get_valid_reviews
from platewise.sources.chain import Chain

WORD_PATTERN = r"[\p{L}\p{N}']+"
NUM_HASH_FEATURES = 2**16


def review_sentiment(chain: Chain, cutoff: date) -> DataFrame:
    """Predict the probability of satisfaction for each review on or after ``cutoff``, using only its text.

    Features include bigrams and trigrams to distinguish negations such as "not bad" from "bad".
    """
    reviews = reviews_with_comments(chain).withColumns(
        {"terms": words(F.col("comments")), "label": is_satisfied()}
    )
    for n in (2, 3):
        reviews = NGram(n=n, inputCol="terms", outputCol=f"phrases_of_{n}").transform(
            reviews
        )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    reviews = hashing_tf.transform(
        reviews.withColumn("terms", F.concat("terms", "phrases_of_2", "phrases_of_3"))
    )

    is_train = F.col("review_date") < timestamp_literal(cutoff)
    estimator = LogisticRegression(
        regParam=0.01, standardization=False, maxIter=30, tol=1e-3
    )
    return with_predicted_probability(
        estimator,
        reviews.where(is_train),
        reviews.where(~is_train),
        "satisfied_probability",
    ).select(
        F.col("id").alias("review_id"),
        F.col("label").alias("satisfied"),
        "satisfied_probability",
    )


def reviews_with_comments(chain: Chain) -> DataFrame:
    return get_valid_reviews(chain.reviews).where(F.col("comments") != "")


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
