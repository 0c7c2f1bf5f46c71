import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.decontamination import (
    Alignment,
    MatchCriteria,
    decontaminate,
    find_leaks,
)
from platewise.llm.latent import Passages, right_singular_vectors
from platewise.llm.queries import benchmark_leaks
from platewise.llm.shortlisting import CandidateIndex
from tests.comparing import to_sorted_rows
from tests.llm.texts import apply_random_edits, make_edge_case_rows, generate_text


@pytest.fixture
def items_of(table_of):
    return lambda rows: table_of(
        rows, item_id=pa.int64(), text=pa.string(), answer=pa.string()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(2, 6), max_size=32), st.lists(st.integers(2, 7), max_size=64)
)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, context):
    dp = np.zeros((len(pattern) + 1, len(context) + 1), int)
    for i, a in enumerate(pattern):
        for j, b in enumerate(context):
            dp[i + 1, j + 1] = max(dp[i, j] + (a == b), dp[i, j + 1], dp[i + 1, j])
    padded = (
        np.uint32([words + [0] * (size - len(words))])
        for words, size in ((pattern, 32), (context, 64))
    )
    alignment = Alignment(*padded)
    assert alignment.subsequence_lengths()[0] == dp[-1, -1]
    assert alignment.occurring()[0, : len(pattern)].tolist() == [
        word in context for word in pattern
    ]
    trigram_sets = (
        set(zip(words, words[1:], words[2:])) for words in (pattern, context)
    )
    assert alignment.have_run(3)[0] == bool(set.intersection(*trigram_sets))


def test_sparse_products_match_dense_products():
    passages = Passages(
        pa.array(["", "One", generate_text(1, 33), generate_text(2, 700)]), 64
    )
    rng = np.random.default_rng(0)
    matrix = np.array(
        [
            np.bincount(passages.terms[row : row + 2].ravel(), minlength=64)
            for row in passages.rows
        ]
    )
    matrix[:, 0] = 0
    assert matrix.sum(axis=1)[:4].tolist() == [1, 32, 17, 32] and passages.owners[
        :4
    ].tolist() == [1, 2, 2, 3]
    term_vectors = rng.random((64, 5), np.float32)
    row_vectors = rng.random((len(matrix), 5), np.float32)
    term_vectors[0], term_sums = 0, np.zeros((64, 5), np.float32)
    passages.add_to_terms(row_vectors, term_sums)
    assert np.allclose(
        passages.project(term_vectors), matrix @ term_vectors
    ) and np.allclose(term_sums, matrix.T @ row_vectors)


def test_single_sketch_recovers_top_singular_vectors():
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(300, 90)) / 9
    matrix = (
        rng.normal(size=(300, 4)) * [40, 20, 10, 5] @ rng.normal(size=(4, 90)) + noise
    )
    projection = rng.normal(size=(90, 12))
    singular_vectors = right_singular_vectors(
        projection, matrix.T @ matrix @ projection, 4
    )
    assert np.allclose(
        np.abs(np.linalg.svd(matrix)[2][:4] @ singular_vectors), np.eye(4), atol=0.01
    )


def test_finds_exact_and_fuzzy_leaks_without_false_positives(docs_of, items_of):
    items = [(i, generate_text(f"item {i}", 14 + 2 * i), None) for i in range(40)]
    question = [f"term{i}" for i in range(30)]
    items += [
        (40, " ".join(question), "Forty-two ships"),
        (41, None),
        (42, "", ""),
        (43, "kaka kaka"),
        items[0],
    ]

    def make_doc(doc_id: int, passage: str) -> tuple:
        return (
            doc_id,
            f"{generate_text(doc_id, 3 * doc_id % 101)} {passage} {generate_text(-doc_id, 60)}",
        )

    partial_question = " ".join(
        word if position % 2 else "kaka" for position, word in enumerate(question)
    )
    rows = [
        *(make_doc(i, text) for i, text, _ in items[:40]),
        *(
            make_doc(100 + i, apply_random_edits(text, i, len(text.split()) // 6))
            for i, text, _ in items[10:40]
        ),
        make_doc(200, "“" + items[20][1].title().replace(" ", ", ") + "”"),
        make_doc(
            201, f"{partial_question} {generate_text(0, 200)} so forty two SHIPS."
        ),
        make_doc(202, partial_question),
        make_doc(203, " ".join(reversed(question))),
        make_doc(204, "forty-two ships"),
        make_doc(205, " ".join(question[3:17])),
        (None, items[5][1]),
        *((i, generate_text(i, 400)) for i in range(300, 400)),
        *make_edge_case_rows(),
    ]
    expected = [(None, 5), *((i, i % 100) for i in [*range(40), *range(110, 140)])]
    expected += [(200, 20), (201, 40), (205, 40)]
    assert (
        to_sorted_rows(
            find_leaks(docs_of(rows), items_of(items), block_bytes=6000),
            "doc_id",
            "item_id",
        )
        == expected
    )


def test_latent_search_alone_finds_exact_and_edited_copies(docs_of, items_of):
    # The benchmark items and documents are synthetic.
    items = [(i, generate_text(f"item {i}", 40)) for i in range(20)]
    leaks = [apply_random_edits(text, i, 4) if i % 2 else text for i, text in items]
    rows = [
        (i, f"{generate_text(i, 30 + i)} {leak} {generate_text(-i, 60)}")
        for i, leak in enumerate(leaks)
    ]
    docs = docs_of([*rows, *((i, generate_text(i, 300)) for i in range(100, 150))])

    def find_matches(**criteria) -> list[tuple]:
        return to_sorted_rows(
            find_leaks(docs, items_of(items), MatchCriteria(**criteria)),
            "doc_id",
            "item_id",
        )

    expected = [(i, i) for i in range(20)]
    assert find_matches(check_distant=False) == expected
    assert find_matches(check_distant=False, min_cosine=1.1) == []
    assert find_matches(min_cosine=1.1) == expected


def test_finds_short_leaks_in_large_benchmark(docs_of, items_of):
    # The benchmark items and documents are synthetic, built from numbered words.
    rng = np.random.default_rng(0)

    def sample_words(count: int) -> list[str]:
        return [f"w{word_id}" for word_id in rng.integers(50_000, size=count)]

    items = [sample_words(8 if i % 4 == 0 else 32) for i in range(10_000)]

    def make_leak(item_id: int) -> list[str]:
        item = items[item_id]
        edited = [
            word if position % 4 else "other" for position, word in enumerate(item)
        ]
        return [
            item,
            item[9:22],
            edited,
            [*item[::2], *sample_words(70), f"answer{item_id}"],
        ][item_id % 4]

    docs = docs_of(
        [
            (
                i,
                " ".join(
                    [*sample_words(40 + i % 17), *make_leak(i), *sample_words(40)]
                ),
            )
            for i in range(200)
        ]
    )
    benchmark_df = items_of(
        [(i, " ".join(item), f"answer{i}") for i, item in enumerate(items)]
    )
    assert to_sorted_rows(find_leaks(docs, benchmark_df), "doc_id", "item_id") == [
        (i, i) for i in range(200)
    ]


@pytest.mark.parametrize(("min_weight", "run_words"), [(0.4, 13), (0.9, 2), (0, 40)])
def test_candidates_include_all_brute_force_matches(min_weight, run_words, monkeypatch):
    monkeypatch.setattr("platewise.llm.shortlisting._CELLS_AT_ONCE", 1)
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{word_id}" for word_id in rng.integers(150, size=size))
        for size in range(120)
    ]
    items = Passages(pa.array(texts[:60]), 64)
    passages = Passages(pa.array(texts), 64)
    patterns = np.hstack([items.words[items.rows + offset] for offset in (0, 1)])
    contexts = np.hstack(
        [passages.words[passages.rows + offset] for offset in (-1, 0, 1, 2)]
    )
    weights = (patterns > 0) * (patterns % 9 + 1.0)
    weights /= weights.sum(axis=1, keepdims=True)

    context_idx, pattern_idx = np.divmod(
        np.arange(len(contexts) * len(patterns)), len(patterns)
    )
    alignment = Alignment(patterns[pattern_idx], contexts[context_idx])
    is_match = alignment.have_run(run_words) | (
        (weights[pattern_idx] * alignment.occurring()).sum(axis=1) >= min_weight
    )
    batches = CandidateIndex(patterns, weights, min_weight, run_words).pairs(passages)
    assert is_match.any() and set(
        zip(context_idx[is_match], pattern_idx[is_match])
    ) <= {pair for batch in batches for pair in zip(*batch)}


def test_removes_only_contaminated_rows(docs_of, items_of):
    item = generate_text("item", 30)
    docs = docs_of(
        [
            (1, item),
            (1, item),
            (1, generate_text(1, 30)),
            (2, None),
            (None, generate_text(2, 30)),
        ]
    )
    assert to_sorted_rows(
        decontaminate(docs, items_of([(None, item)]).drop("answer"))
    ) == to_sorted_rows(docs.where(~docs.text.eqNullSafe(item)))


def test_empty_or_null_input_returns_no_leaks(docs_of, items_of):
    assert find_leaks(docs_of([(1, generate_text(1, 30))]), items_of([])).isEmpty()
    assert find_leaks(docs_of([]), items_of([(1, generate_text(1, 30))])).isEmpty()
    assert find_leaks(docs_of([(1, None)]), items_of([(1, None)])).isEmpty()


def test_flags_sample_documents_with_benchmark_ngram_overlap(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    items = [
        text
        for (text,) in to_sorted_rows(
            spark.read.parquet(f"{data_dir}/benchmark.parquet"), "text"
        )
    ]
    texts_by_id = dict(
        to_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    flags_by_id = dict(
        to_sorted_rows(benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
    )
    flagged_ids = {
        doc_id for doc_id, contaminated in flags_by_id.items() if contaminated
    }

    def extract_ngrams(text: str) -> set:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    assert flags_by_id.keys() == texts_by_id.keys()
    assert flagged_ids == {
        doc_id
        for doc_id, text in texts_by_id.items()
        if extract_ngrams(text) & benchmark_ngrams
    }
