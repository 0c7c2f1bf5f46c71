from collections import Counter
from itertools import combinations
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import jaccard
from platewise.llm.arrays import mix64
from platewise.llm.bitmaps import (
    compute_overlap_upper_bounds,
    build_bitmap_signatures,
    find_similar_pairs,
)
from platewise.llm.jaccard import drop_near_duplicates, jaccard_join
from platewise.llm.queries import jaccard_groups
from tests.comparing import STATEMENTS, assert_same_rows, to_sorted_rows
from tests.llm.graphs import compute_degrees_and_components
from tests.llm.texts import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def brute_force(rows, words=5, percent=75) -> Counter:
    tokenized = [words_of(text) for _, text in rows]
    shingles = [
        {
            tuple(tokens[i : i + words])
            for i in range(max(len(tokens) - words + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees, component_ids = compute_degrees_and_components(
        ids,
        lambda a, b: shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b]),
    )
    return Counter(zip(ids, map(len, shingles), component_ids, degrees))


def make_near_duplicate_rows() -> list[tuple]:
    """Build a near-duplicate cluster, sliding windows, growing prefixes, shared boilerplate and borderline pairs."""
    base = generate_text("base", 120)
    boilerplate = generate_text("banner", 60)
    stream = generate_text("stream", 400).split()
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(apply_random_edits(base, seed, seed % 5) for seed in range(70)),
        *(" ".join(stream[start : start + 100]) for start in range(0, 300, 12)),
        *(generate_text("prefix", length) for length in range(3, 90, 4)),
        *(f"{boilerplate} {generate_text(seed, 2 * seed)}" for seed in range(1, 25)),
        *(" ".join(unique_words[:length]) for length in (104, 79)),
        " ".join(unique_words[26:]),
        base.upper(),
    ]
    return [
        *((i * 37 % 211, text) for i, text in enumerate(texts)),
        (None, base),
        *make_edge_case_rows(),
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=24),
    st.integers(1, 100),
)
def test_similar_pairs_in_tile_match_brute_force(sets, percent):
    hashes = [np.sort(mix64(np.array(list(values), np.uint64))) for values in sets]
    all_rows_mask = np.ones(len(sets), bool)
    pairs = combinations(range(len(sets)), 2)
    expected = [
        (b, a)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert sorted(
        zip(*find_similar_pairs(hashes, all_rows_mask, all_rows_mask, percent))
    ) == sorted(expected)


def test_bitmaps_upper_bound_overlap_and_prune_disjoint_sets():
    offsets = np.array([0, 10, 100, 250, 500])
    bitmaps = build_bitmap_signatures(
        [mix64(np.arange(offset, offset + 500).astype(np.uint64)) for offset in offsets]
    )
    bounds = compute_overlap_upper_bounds(bitmaps[0], bitmaps, np.full(5, 1000))
    assert (bounds >= 500 - offsets).all() and bounds[-1] < 420


@pytest.mark.parametrize(
    "words, percent, block_weight", [(5, 75, 5000), (2, 50, 1 << 19)]
)
def test_degrees_and_components_match_brute_force(
    docs_of, small_bundles, words, percent, block_weight
):
    result_df = jaccard_join(
        docs_of(make_near_duplicate_rows()), words, percent, block_weight=block_weight
    )
    assert Counter(to_sorted_rows(result_df.drop("text_hash"))) == brute_force(
        make_near_duplicate_rows(), words, percent
    )


def test_skipping_connected_blocks_preserves_components(docs_of, small_bundles):
    result_df = jaccard_join(
        docs_of(make_near_duplicate_rows()), count_links=False, block_weight=2000
    )
    expected = Counter(
        row[:3] for row in brute_force(make_near_duplicate_rows()).elements()
    )
    assert Counter(to_sorted_rows(result_df.drop("text_hash"))) == expected


@pytest.mark.parametrize(
    "edits, own_words, groups",
    [(2, 0, 1), (0, 45, 3000)],
    ids=["near copies", "one template"],
)
def test_skewed_input_avoids_all_pairs_block_comparison(
    docs_of, edits, own_words, groups
):
    def make_text(doc_id: int) -> str:
        return apply_random_edits(generate_text("crowd", 200), doc_id, edits) + "".join(
            f" own{doc_id}x{n}" for n in range(own_words)
        )

    docs = docs_of([(doc_id, make_text(doc_id)) for doc_id in range(3000)])
    with patch.object(
        jaccard, "compare_in_tiles", wraps=jaccard.compare_in_tiles
    ) as compare_spy:
        result_df = jaccard_join(docs, count_links=False, block_weight=20_000)
    assert result_df.select("component_id").distinct().count() == groups
    # Comparing all pairs of the 100 blocks would replicate each document across 100 tiles.
    assert sum(call.args[0].count() for call in compare_spy.call_args_list) < 15 * 3000


def test_deduplication_keeps_one_row_per_component_with_all_columns(docs_of):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 2)),
        (3, apply_random_edits(text, 1, 2)),
        (None, text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs = docs_of(
        [
            *rows,
            *(
                (20, apply_random_edits(generate_text(2, 200), seed, 1))
                for seed in range(3)
            ),
        ]
    )
    *retained_rows, tied_row = to_sorted_rows(drop_near_duplicates(docs))
    assert retained_rows == to_sorted_rows(
        docs.where("doc_id IN (3, 7, 8, 9)").distinct()
    )
    assert tied_row in to_sorted_rows(docs.where("doc_id = 20"))


def test_empty_input_returns_no_components(docs_of):
    assert jaccard_join(docs_of([])).isEmpty()


def test_sample_corpus_components_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            jaccard_groups(spark, sample_dir),
            pa.table(connection.sql(STATEMENTS["jaccard_groups"])),
        )
