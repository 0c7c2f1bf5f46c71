"""Queries that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.corpus import text_hash
from platewise.llm.decontamination import find_leaks
from platewise.llm.embeddings import link_embeddings
from platewise.llm.jaccard import jaccard_join
from platewise.llm.mixing import mix_sources
from platewise.llm.pseudonyms import pseudonymize
from platewise.llm.repeats import remove_duplicate_spans
from platewise.llm.resampling import resample_by_importance
from platewise.llm.scoring import score_documents
from platewise.llm.token_files import read_tokens, write_tokens
from platewise.session import fresh_folder
from platewise.sources.chain import table_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

# Set this to a new directory to persist token files. By default they go to the shared scratch directory.
TOKEN_FOLDER_CONF = "spark.platewise.tokenFolder"

# Set this before pseudonymizing real data: the default secret is public, so anyone can reverse its pseudonyms.
PSEUDONYM_SECRET = "spark.platewise.pseudonymSecret"
DEMONSTRATION_SECRET = "for demonstration only"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files, read them back, and return each document's location and checksum."""
    spark = docs.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_CONF, None) or fresh_folder(
        spark, "tokens"
    )
    write_tokens(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    return (
        read_tokens(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the token files and the checksum of its decoded token ids."""
    return round_trip_tokens(read_corpus_table(spark, data_dir))


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with temperature-flattened source weights, returning one row per draw."""
    mixture = mix_sources(read_corpus_table(spark, data_dir))
    return mixture.draws.select(
        "document.doc_id", "*", F.lit(mixture.exponent).alias("exponent")
    ).drop("document")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text with the number and kinds of PII values replaced."""
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir),
        spark.conf.get(PSEUDONYM_SECRET, DEMONSTRATION_SECRET),
    )
    kinds = F.array_join(F.array_sort(F.array_distinct("replaced.kind")), ",")
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return jaccard_join(read_corpus_table(spark, data_dir), count_links=False).drop(
        "text_hash"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group among embeddings with the same label."""
    return link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 10% of documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_corpus_table(spark, data_dir), held_out)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return resample_by_importance(docs, labels).drop("text_hash")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a hash of the remaining bytes."""
    return remove_duplicate_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and best match."""
    docs = read_corpus_table(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")
    )
    leak_stats = leak_stats.agg(
        F.count("*").alias("n_items"),
        F.max(F.struct("overlap", "item_id")).alias("best"),
    )
    joined = docs.select("doc_id", text_hash()).join(
        leak_stats, F.expr("doc_id <=> id AND text_hash = hash"), "left"
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    n_items = F.zeroifnull("n_items").alias("n_items")
    return joined.select(
        "doc_id",
        contaminated,
        n_items,
        "best.item_id",
        F.zeroifnull("best.overlap").alias("overlap"),
    )
