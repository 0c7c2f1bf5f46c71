import math

import pyarrow as pa
import pytest

from platewise.llm.queries import importance_sample
from platewise.llm.resampling import resample_by_importance
from tests.comparing import to_sorted_rows
from tests.llm.texts import make_edge_case_rows, generate_text


@pytest.fixture
def labels_of(table_of):
    return lambda rows: table_of(
        rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )


def make_noisy_text(doc_id: int) -> str:
    """Generate text that is low quality for 30% of IDs and contains a synthetic toxic term for another 10%."""
    words = generate_text(doc_id, 80).split()
    variants = dict(
        enumerate(["!! ".join(words).upper(), " | ".join(words), f"{words[5]} " * 80])
    )
    variants[3] = " ".join([*words, "blorp"])
    return variants.get(doc_id % 10, " ".join(words))


def test_drops_unlabelled_low_quality_and_toxic_docs_and_keeps_clean_docs(
    docs_of, labels_of
):
    rows = [(i, make_noisy_text(i)) for i in range(600)]
    labels = [(i, int(i % 10 > 2), int(i % 10 == 3)) for i in range(300)]
    labels += [(None, 1, 0), (4, None, None), (5, 1, 0), (10**6, 1, 0)]
    result = resample_by_importance(
        docs_of(rows + make_edge_case_rows()), labels_of(labels), buckets=1024
    ).toArrow()

    selected = to_sorted_rows(result.filter(result["kept"]), "doc_id")
    assert [doc_id for (doc_id,) in selected if doc_id in range(600)] == [
        i for i in range(600) if i % 10 > 3
    ]
    assert [
        doc_id
        for (doc_id,) in selected
        if doc_id in (9000, 9001, 9002, 9003, 9008, 9009, 9050)
    ] == [9009, 9050, 9050, 9050]
    assert to_sorted_rows(result, "rank", "kept") == [
        (rank, rank < len(selected)) for rank in range(600 + len(make_edge_case_rows()))
    ]


def test_detects_unseen_variants_of_toxic_term(docs_of, labels_of):
    def make_text(doc_id: int) -> str:
        # Each variant of the synthetic toxic term is unique. A single word with the same prefix is not toxic.
        variants = {0: [f"Blorp{doc_id}en", f"blorp{doc_id}ig"], 1: [f"blorp{doc_id}"]}
        return " ".join([generate_text(doc_id, 200), *variants.get(doc_id % 10, [])])

    rows = [(i, make_text(i)) for i in range(600)] + [
        (601, f"{generate_text(601, 5000)} blorpa blorpo")
    ]
    labels = labels_of([(i, 1, int(i % 10 == 0)) for i in range(300)])
    rejected = resample_by_importance(docs_of(rows), labels, buckets=1024).where(
        "NOT kept"
    )
    assert to_sorted_rows(rejected, "doc_id") == [(i,) for i in range(0, 600, 10)]


def test_rejects_rare_toxic_term_among_many_other_toxic_docs(docs_of, labels_of):
    # Both toxic terms are synthetic. The rare one appears in 15 of the 2,000 documents labelled toxic.
    toxic_terms = dict.fromkeys(range(2000), "blorp") | dict.fromkeys(
        [*range(15), 10_000], "zork"
    )
    rows = [(i, f"some plain words {toxic_terms.get(i, '')}") for i in range(10_002)]
    labels = labels_of([(i, 1, int(i < 2000)) for i in range(10_000)])
    rejected = resample_by_importance(docs_of(rows), labels, buckets=1024).where(
        "log_weight IS NULL AND NOT kept"
    )
    assert to_sorted_rows(rejected, "doc_id") == [
        (doc_id,) for doc_id in sorted(toxic_terms)
    ]


def test_small_sample_selects_docs_in_proportion_to_weight(docs_of, labels_of):
    common, rare = "a b " * 200, "a b " * 200 + "a c"
    docs = docs_of([(i, (common, rare)[i % 2]) for i in range(6000)])
    labels = labels_of([(i, 1, 0) for i in range(6000) if i % 2 or i % 6 == 0])
    result = to_sorted_rows(
        resample_by_importance(docs, labels, k=600), "doc_id", "log_weight", "kept"
    )
    odds = math.exp(result[1][1] - result[0][1])
    sampled_ids = [doc_id for doc_id, _, is_selected in result if is_selected]
    assert len(sampled_ids) == 600 and odds > 1.2
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 600 == pytest.approx(
        odds / (1 + odds), abs=0.05
    )

    def sample_doc_ids(df, seed):
        selected = resample_by_importance(df, labels, k=600, seed=seed).where("kept")
        return [doc_id for (doc_id,) in to_sorted_rows(selected, "doc_id")]

    assert (
        sampled_ids == sample_doc_ids(docs.repartition(5), 0) != sample_doc_ids(docs, 1)
    )


def test_handles_empty_tables_and_missing_labels(docs_of, labels_of):
    assert resample_by_importance(docs_of([]), labels_of([(1, 1, 0)])).isEmpty()
    result = resample_by_importance(
        docs_of([(1, "some words"), (2, None)]), labels_of([]), k=5
    )
    assert to_sorted_rows(result, "doc_id", "log_weight", "kept") == [
        (1, pytest.approx(0), True),
        (2, None, False),
    ]


def test_selection_agrees_with_held_out_labels_on_sample_corpus(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = resample_by_importance(docs, labels.where("doc_id % 3 > 0")).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    predictions = held_out.toPandas()
    assert predictions.query("quality == 1 and toxic == 0").kept.mean() > 0.99
    assert predictions.query("quality == 0").kept.mean() < 0.05
    assert predictions.query("toxic == 1").kept.mean() < 0.2


def test_importance_sample_returns_one_row_per_document(spark, sample_dir):
    expected = to_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    assert to_sorted_rows(importance_sample(spark, sample_dir), "doc_id") == expected
