from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import summing
from platewise.llm.arrays import (
    unique_with_counts,
    rebatch_by_bytes,
    rebatch_by_key,
    encode_varints,
    decode_varints,
)
from platewise.llm.bundles import Bundles, get_count_statistics
from platewise.llm.corpus import join_on_document_key, text_hash, select_texts
from platewise.llm.words import split_words
from tests.comparing import to_sorted_rows
from tests.llm.texts import make_edge_case_rows, generate_text, words_of


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varint_encoding_round_trips(counts):
    encoded = encode_varints(
        np.array(counts, np.int64), np.array([0, len(counts) // 2, len(counts)])
    )
    assert decode_varints(encoded).tolist() == counts
    assert decode_varints(encoded[1:]).tolist() == counts[len(counts) // 2 :]


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAbé \t\n\x00", max_size=12) | st.text("ab", min_size=30, max_size=40)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = split_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in words_of(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(tokenized.hashes))
        == len(set(zip(words, tokenized.hashes)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatching_preserves_rows_and_key_groups(keys, batch_size):
    table = pa.table(
        {
            "key": pa.array(keys, pa.int64()),
            "text": pa.array(["x" * 9 * key for key in keys], pa.string()),
        }
    )
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(keys_by_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))
    assert (
        sum(
            (
                batch["key"].to_pylist()
                for batch in rebatch_by_bytes(table.to_batches(batch_size), "text", 70)
            ),
            [],
        )
        == keys
    )


def test_each_bundle_receives_global_word_counts(docs_of, small_bundles):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(40)]
    bundles = Bundles(select_texts(docs_of(rows)))
    counts_df = bundles.tally(
        lambda bundle: unique_with_counts(split_words(bundle.docs["text"]).hashes)
    )

    def get_global_counts(bundle):
        return pa.table({"total": bundle.totals()[bundle.firsts(), 0]})

    expected = list(
        Counter(word for _, text in rows for word in words_of(text)).values()
    )
    assert [
        total
        for (total,) in to_sorted_rows(
            bundles.map(get_global_counts, "total long", counts_df)
        )
    ] == sorted(expected)
    assert get_count_statistics(counts_df) == (
        sum(expected),
        len(expected),
        expected.count(1),
        expected.count(2),
    )
    assert counts_df.select("bundle").distinct().count() > 3


@pytest.mark.parametrize("cores_per_group", [1, 1000])
def test_sums_arrays_across_partitions(spark, monkeypatch, cores_per_group):
    monkeypatch.setattr(summing, "CORES_PER_GROUP", cores_per_group)

    def accumulate_counts(batch, counts):
        np.add.at(counts.ravel(), batch["id"].to_numpy() % counts.size, 1)

    df = spark.range(210_000, numPartitions=7).selectExpr("id", "'' AS text")
    assert (
        summing.sum_arrays(df, "text", accumulate_counts, (7, 10_000), np.int64) == 3
    ).all()


def test_document_key_join_handles_null_and_duplicate_ids(docs_of):
    docs = docs_of(make_edge_case_rows())
    predicate = "text IS NULL OR length(text) % 2 = 0"
    keys_df = docs.where(predicate).select("doc_id", text_hash())
    assert to_sorted_rows(join_on_document_key(docs, keys_df)) == to_sorted_rows(
        docs.where(predicate)
    )
    assert to_sorted_rows(
        join_on_document_key(docs, keys_df, "left_anti")
    ) == to_sorted_rows(docs.where(f"NOT ({predicate})"))
