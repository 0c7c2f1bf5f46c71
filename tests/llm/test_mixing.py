import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm.mixing import choose_exponent, mix_sources
from platewise.llm.queries import temperature_mixture
from tests.comparing import to_sorted_rows
from tests.llm.texts import make_edge_case_rows, generate_text, words_of

SIZES = np.array([100.0, 900.0])
ONCE_EACH = np.ones(2)


def test_exponent_targets_entropy_subject_to_max_epochs():
    target_entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    assert choose_exponent(
        SIZES, ONCE_EACH, 1000, target_entropy, max_epochs=9
    ) == pytest.approx(0.5)
    assert choose_exponent(
        SIZES, ONCE_EACH, 1000, 1.0, max_epochs=2.5
    ) == pytest.approx(0.5)
    assert choose_exponent(SIZES, ONCE_EACH, 1000, 5.0, max_epochs=9) == pytest.approx(
        0.0
    )
    assert choose_exponent(SIZES, ONCE_EACH, 1000, 0.1, max_epochs=9) == 1.0
    with pytest.raises(ValueError, match="within 2 epochs"):
        choose_exponent(SIZES, ONCE_EACH, 2001, None, max_epochs=2)


def test_each_source_meets_token_budget_and_repeats_documents_evenly(docs_of):
    sources = ["web"] * 600 + ["books"] * 150 + [None] * 40 + ["law"] * 10
    rows = [
        (doc_id, generate_text(doc_id, 10 + doc_id % 20), source)
        for doc_id, source in enumerate(sources)
    ]
    mixture = mix_sources(
        docs_of(rows), target_entropy=1.7, max_epochs=20, block_tokens=200
    )
    samples = to_sorted_rows(
        mixture.draws.select(
            "document.doc_id", "epoch", "source", "n_tokens", "progress", "block"
        )
    )

    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(words_of(text)) + 1
    normalizer = sum(size**mixture.exponent for size in token_counts.values())
    weights = {
        source: size**mixture.exponent / normalizer
        for source, size in token_counts.items()
    }
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.7)
    assert dict(to_sorted_rows(mixture.sources, "source", "weight")) == pytest.approx(
        weights
    )

    sample_counts = Counter(sample[0] for sample in samples)
    assert len({sample[:2] for sample in samples}) == len(samples)
    for source, weight in weights.items():
        source_samples, budget = [
            sample for sample in samples if sample[2] == source
        ], weight * token_counts.total()
        assert sum(sample[3] for sample in source_samples) == pytest.approx(
            budget, abs=16
        )
        assert sum(
            sample[3] for sample in source_samples if sample[4] < 0.5
        ) == pytest.approx(budget / 2, abs=31)
        epochs = budget / token_counts[source]
        assert {sample_counts[row[0]] for row in rows if row[2] == source} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
    assert len({sample[5] for sample in samples if sample[2] == "web"}) > 30


def test_sampling_depends_on_seed_not_partitioning(docs_of):
    docs = docs_of(
        [
            (doc_id, generate_text(doc_id, 5), "ab"[doc_id % 5 == 0])
            for doc_id in range(200)
        ]
    )

    def collect_samples(df, seed):
        samples_df = mix_sources(df, budget=100, tokens=F.lit(1), seed=seed).draws
        return to_sorted_rows(samples_df.select("document.doc_id", "epoch"))

    baseline = collect_samples(docs, 1)
    assert len(baseline) == 100 and baseline == collect_samples(
        docs.repartition(7), 1
    ) != collect_samples(docs, 2)


def test_single_source_samples_each_edge_case_row_once(docs_of):
    docs = docs_of(make_edge_case_rows())
    assert to_sorted_rows(
        mix_sources(docs).draws.select("document.*")
    ) == to_sorted_rows(docs)


def test_empty_input_returns_no_samples(docs_of):
    assert mix_sources(docs_of([])).draws.isEmpty()


def test_mixture_token_count_matches_sample_corpus(spark, sample_dir):
    texts = to_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    sampled_tokens = sum(
        count
        for (count,) in to_sorted_rows(
            temperature_mixture(spark, sample_dir), "n_tokens"
        )
    )
    assert sampled_tokens == pytest.approx(
        sum(len(words_of(text)) + 1 for (text,) in texts), rel=0.02
    )
