import hashlib
import math
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.queries import repeated_spans
from platewise.llm.repeats import remove_duplicate_spans
from platewise.llm.suffix_array import SuffixArray
from tests.comparing import to_sorted_rows
from tests.llm.texts import apply_random_edits, make_edge_case_rows, generate_text


def brute_force(rows, length: int) -> list[tuple]:
    """Return each row's ``doc_id``, byte size, duplicate spans and retained bytes by indexing every byte window."""
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(
            dict.fromkeys(
                (data[i : i + length] for i in range(len(data) - length + 1)), rank
            )
        )
    results = []
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if min_rank_by_window[data[i : i + length]] < rank:
                duplicate_mask[i : i + length] = b"x" * length
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                tuple(match.span() for match in re.finditer(b"x+", duplicate_mask)),
                retained,
            )
        )
    return results


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("ab", max_size=60)
        | st.text("a", max_size=40)
        | st.text("abé~", max_size=9),
        min_size=1,
    )
)
def test_suffix_array_sorts_suffixes_and_computes_lcp(strings):
    text = "".join(f"{string}\0" for string in strings * 2).encode()
    suffix_array = SuffixArray(np.frombuffer(text, np.uint8))
    suffixes = [text[start : text.index(0, start)] for start in suffix_array.order]
    assert sorted(suffix_array.order) == list(range(len(text))) and suffixes == sorted(
        suffixes
    )
    assert suffix_array.common_prefixes().tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


@pytest.mark.parametrize("length, crowded", [(50, 1 << 16), (50, 3), (9, 20), (130, 5)])
def test_removed_bytes_match_brute_force(docs_of, small_bundles, length, crowded):
    rng = random.Random(length)
    source = generate_text("source", 900)
    boilerplate = generate_text("banner", 30)

    def sample_substrings() -> str:
        return "|".join(
            source[rng.randrange(5000) :][: rng.randrange(3 * length)] for _ in range(6)
        )

    texts = [
        *(sample_substrings() for _ in range(60)),
        *(
            f"{boilerplate}\n{generate_text(seed, 40)}\n{boilerplate}"
            for seed in range(30)
        ),
        *(apply_random_edits(source, seed, seed) for seed in range(6)),
        *("".join(rng.choices("ab", k=400)) for _ in range(5)),
        *("x" * size for size in (length - 1, length, length + 1)),
        source[: length // 2],
        source[length // 2 : length + 5],
    ]
    rows = [
        *zip(rng.sample(range(200), len(texts)), texts),
        (None, source),
        *make_edge_case_rows(),
    ]
    actual = to_sorted_rows(
        remove_duplicate_spans(docs_of(rows), length, crowded),
        "doc_id",
        "n_bytes",
        "spans",
        "kept",
    )
    actual = [
        (doc_id, size, tuple(tuple(span.values()) for span in spans), retained)
        for doc_id, size, spans, retained in actual
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


def test_splitting_multibyte_character_yields_valid_text(docs_of):
    result_df = remove_duplicate_spans(
        docs_of([(1, "0123456789é"), (2, "<0123456789è>")]), min_length=8
    )
    assert to_sorted_rows(result_df, "doc_id", "kept", "text")[1] == (
        2,
        b"<\xa8>",
        "<�>",
    )


def test_empty_input_returns_no_rows(docs_of):
    assert remove_duplicate_spans(docs_of([])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = to_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(rows, 50)
    ]
    assert to_sorted_rows(repeated_spans(spark, sample_dir)) == expected
