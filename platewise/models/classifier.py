"""Logistic regression with a fallback for empty or single-class training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import materialize


def with_predicted_probability(
    model: LogisticRegression,
    train_df: DataFrame,
    inference_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Fit the model on ``train_df`` and add the positive-class probability to ``inference_df``.

    ``train_df`` must have a ``features`` column and a boolean ``label`` column. If it is empty
    or contains only one class, every row gets the Laplace-smoothed positive rate instead.
    """
    train_df = materialize(train_df.select("features", F.col("label").cast("double")))
    positive_count, total_count = train_df.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if positive_count in (0, total_count):
        return inference_df.withColumn(
            output_col, F.lit((positive_count + 1) / (total_count + 2))
        )
    predictions_df = model.fit(train_df).transform(inference_df)
    return predictions_df.select(
        *inference_df.columns, vector_to_array("probability")[1].alias(output_col)
    )
