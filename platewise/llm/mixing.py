"""Temperature-based data mixing: sample each source in proportion to a power of its token share."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.corpus import stage, text_hash, sanitized_text
from platewise.operators.running import SlicedWindow
from platewise.session import apply_defaults

# Interpolates the default target entropy between proportional weights (0) and uniform weights (1).
DEFAULT_FLATTENING = 0.8

_BISECTION_STEPS = 60


class Mixture(NamedTuple):
    """The result of ``mix_sources``.

    ``sources`` has one row per source, with its ``tokens``, ``weight``, ``budget`` and ``epochs``.

    ``draws`` has one row each time a document is sampled: the input row as the struct ``document``, plus
    ``source``, ``n_tokens``, ``weight``, ``epoch``, ``block`` and ``progress``. ``progress`` is the fraction
    of the source's budget consumed before that row, so sorting by it interleaves the sources by weight.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame


def word_count() -> Column:
    """Count whitespace-separated words, plus one for the end-of-text token."""
    return F.regexp_count(sanitized_text(), F.lit(r"\S+")).cast("long") + 1


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens (by default, the total in ``docs``), stratified by the ``source`` column.

    Uses the largest exponent in [0, 1] whose weights have at least ``target_entropy`` bits of entropy. If
    that would repeat a source more than ``max_epochs`` times, the epoch limit takes precedence.

    Each source's documents are hash-partitioned into blocks. Every epoch reads the blocks in a new seeded
    order until the source's budget is met, to within one document. As a result, no document repeats until
    all others in its source have been sampled, and large sources are distributed across many tasks.

    A null source is treated as its own source. A row's token count is ``tokens`` (default ``word_count``)
    with a minimum of one, so null and empty texts are included, as are null ids. Rows with the same source,
    id and text are sampled together as one large document. Empty input produces empty ``draws``.
    """
    apply_defaults(docs.sparkSession)
    n_tokens = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(1)
    ).alias("n_tokens")
    sampling_key = F.xxhash64("doc_id", text_hash(), F.lit(seed)).alias("ticket")
    doc_keys = stage(docs.select("source", sampling_key, n_tokens))
    source_totals = stage(
        doc_keys.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    )

    # Group sources by size to keep the collect small: N tokens allow at most sqrt(2 N) distinct sizes.
    sizes, counts = (
        np.array(sorted(source_totals.groupBy("tokens").count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    budget = int(sizes @ counts) if budget is None else budget
    exponent = (
        choose_exponent(sizes, counts, budget, target_entropy, max_epochs)
        if len(sizes)
        else 1.0
    )

    weight = F.pow("tokens", exponent) / float(sizes**exponent @ counts)
    sources = source_totals.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )
    sources = sources.withColumn("epochs", F.col("budget") / F.col("tokens"))
    sampled_keys = _sample_epochs(
        doc_keys, sources, block_tokens, seed
    ).withColumnRenamed("source", "drawn_source")

    keyed_docs = docs.select(
        F.struct("*").alias("document"), "source", sampling_key.alias("own_ticket")
    )
    keyed_docs = keyed_docs.join(
        sampled_keys, F.expr("source <=> drawn_source AND own_ticket = ticket")
    )
    draws = keyed_docs.select(
        "document", "source", "n_tokens", "weight", "epoch", "block", "progress"
    )
    return Mixture(exponent, sources, draws)


def choose_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Find the sampling exponent by bisecting on both the entropy target and the epoch limit.

    ``counts[i]`` is the number of sources that have ``sizes[i]`` tokens.
    """

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ counts

    def is_within_epoch_limit(exponent: float) -> bool:
        return (budget * weights(exponent) / sizes).max() <= max_epochs * (1 + 1e-12)

    if not is_within_epoch_limit(1.0):
        raise ValueError(f"{budget} tokens cannot be drawn within {max_epochs} epochs")
    if target_entropy is None:
        target_entropy = entropy(1.0) + DEFAULT_FLATTENING * (
            math.log2(counts.sum()) - entropy(1.0)
        )
    return max(
        _bisect_threshold(lambda exponent: entropy(exponent) < target_entropy - 1e-12),
        _bisect_threshold(is_within_epoch_limit),
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Find the value in [0, 1] at which a monotonic ``predicate`` becomes true."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _sample_epochs(
    doc_keys: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return one row per sampling key (``ticket``) and epoch in which it is sampled.

    Duplicate rows share a key and are sampled together.
    """
    by_key = doc_keys.groupBy("source", "ticket")
    by_key = by_key.agg(
        F.max("n_tokens").alias("n_tokens"), F.sum("n_tokens").alias("cost")
    )
    assignments = by_key.join(
        sources.withColumnRenamed("source", "known"), F.expr("source <=> known")
    )
    assignments = assignments.withColumn(
        "block", F.pmod("ticket", F.ceil(F.col("tokens") / block_tokens))
    )
    block_window = Window.partitionBy("source", "block").orderBy("ticket")
    assignments = stage(
        assignments.withColumn(
            "before_ticket", F.sum("cost").over(block_window) - F.col("cost")
        )
    )

    blocks = (
        assignments.groupBy("source", "block", "epochs")
        .agg(F.sum("cost").alias("cost"))
        .where("epochs > 0")
    )
    blocks = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.ceil("epochs").cast("int") - 1))
    )
    blocks = blocks.withColumn(
        "turn", F.xxhash64("source", "block", "epoch", F.lit(seed))
    )
    blocks = SlicedWindow(blocks, ["source", "epoch"], ["turn", "block"]).sums(
        {"before_block": F.col("cost")}
    )
    blocks = blocks.selectExpr(
        "source AS of_source", "block AS of_block", "epoch", "before_block"
    )

    token_offset = (
        F.col("epoch") * F.col("tokens")
        + F.col("before_block")
        + F.col("before_ticket")
    )
    return (
        assignments.join(blocks, F.expr("source <=> of_source AND block = of_block"))
        .where(2 * token_offset + F.col("cost") <= 2 * F.col("budget"))
        .select(
            "source",
            "ticket",
            "n_tokens",
            "weight",
            "epoch",
            "block",
            (token_offset / F.col("budget")).alias("progress"),
        )
    )
