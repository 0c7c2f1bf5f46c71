import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platewise.llm.queries import language_model_scores
from platewise.llm.scoring import score_documents
from tests.comparing import to_sorted_rows
from tests.llm.texts import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words_of,
)

START, END = object(), object()


class ReferenceModel:
    """Reference n-gram model that implements the smoothing directly from its recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.uses = Counter()
        self.followers = Counter()
        for text in texts:
            self.counts.update(
                ngram[start:] for ngram in self.ngrams(text) for start in range(order)
            )
        for ngram, count in self.counts.items():
            self.uses[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = {
            n: (count_of_counts[n, 1] + 1)
            / (count_of_counts[n, 1] + 2 * count_of_counts[n, 2] + 2)
            for n in range(1, order + 1)
        }

    def ngrams(self, text):
        tokens = [*[START] * (self.order - 1), *words_of(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.followers[()] + 1)
        history = ngram[:-1]
        discount = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        if not self.uses[history]:
            return lower_order_prob
        discounted_count = max(self.counts[ngram] - discount, 0)
        backoff_mass = discount * self.followers[history] * lower_order_prob
        return (discounted_count + backoff_mass) / self.uses[history]

    def figures(self, text):
        ngrams, total = self.ngrams(text), self.uses[()]
        counts = [self.counts[ngram[-1:]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (self.followers[()] + 1)))
            for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, counts)), total, base_score, score


def assert_scores(scores, rows, is_held_out, order):
    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = [
        (doc_id, is_held_out(doc_id), *model.figures(text)) for doc_id, text in rows
    ]
    for actual_row, expected_row in zip(
        sorted(to_sorted_rows(scores), key=repr),
        sorted(expected, key=repr),
        strict=True,
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9, abs=1e-9
        )


def test_smoothed_probabilities_sum_to_one_for_any_history():
    model = ReferenceModel([generate_text(seed, 60) for seed in range(20)], 3)
    tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unknown"]
    for history in [
        (START, START),
        ("kaka", "kaka"),
        ("unknown", "kaka"),
        ("kaka", "unknown"),
    ]:
        assert sum(
            model.probability((*history, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_reference_model(docs_of, small_bundles, order):
    rows = [
        *make_edge_case_rows(),
        *(
            (i, apply_random_edits(generate_text(i % 25, 150), i, 20))
            for i in range(80)
        ),
    ]
    scores = score_documents(docs_of(rows), F.col("doc_id") % 4 == 0, order)
    assert_scores(scores, rows, lambda doc_id: doc_id is None or doc_id % 4 == 0, order)


def test_scores_are_zero_without_training_data(docs_of):
    scores = score_documents(docs_of([(1, "a b"), (2, None)]), F.lit(True))
    assert to_sorted_rows(scores) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]
    assert score_documents(docs_of([])).isEmpty()


def test_sample_corpus_scores_match_reference_and_beat_unigrams_on_held_out_docs(
    spark, sample_dir
):
    rows = to_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    scores = language_model_scores(spark, sample_dir).toArrow()
    assert_scores(
        scores, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0, 3
    )
    held_out = scores.filter(scores["held_out"]).to_pydict()
    assert sum(held_out["score"]) > sum(held_out["base_score"])
