"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the data directory, from which
it may read ``labels`` or ``benchmark``. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.corpus import join_on_document_key, stage
from platewise.llm.decontamination import decontaminate
from platewise.llm.jaccard import drop_near_duplicates
from platewise.llm.mixing import mix_sources
from platewise.llm.queries import read_corpus_table, round_trip_tokens
from platewise.llm.resampling import resample_by_importance


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, dropping low-quality, toxic, null and blank texts.

    Duplicate rows are either all kept or all dropped.
    """
    resampling_results = resample_by_importance(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return join_on_document_key(docs, resampling_results.where("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate identical rows.

    Null and blank texts are not clustered.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item.

    Null and blank texts never match. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_flatter_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample small sources and downsample large ones, returning one row per draw.

    Null is treated as a separate source, and a null or blank text counts as one token.
    """
    return mix_sources(docs).draws.select("document.*")


def encode_as_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write every row, including duplicates, to token files and return the records read back.

    A null or empty text is encoded as just the end-of-document token id.
    """
    return round_trip_tokens(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_flatter_weights),
    ("token_files", encode_as_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
