import heapq
import os
import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from platewise.llm.arrays import lengths_to_offsets
from platewise.llm.huffman import EncodedSequences, HuffmanCode, compute_code_lengths
from platewise.llm.queries import TOKENIZER_FILE, huffman_token_files
from platewise.llm.token_files import read_tokens, write_tokens
from platewise.llm.tokenizing import Encoder
from tests.comparing import to_sorted_rows
from tests.llm.texts import make_edge_case_rows, generate_text


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts, name: str = TOKENIZER_FILE, end_id: int = 1
) -> list[bytes]:
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=20))
def test_encoded_size_matches_huffman_when_length_limit_is_not_binding(counts):
    heap, bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        bits += merged
    assert compute_code_lengths(np.array(counts), 20) @ counts == bits


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=7))
def test_length_limited_code_is_optimal_prefix_code(counts):
    valid_lengths = (
        candidate
        for candidate in product((1, 2, 3), repeat=len(counts))
        if sum(0.5**bits for bits in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), 3)
    assert lengths.max() <= 3 and (0.5**lengths).sum() <= 1
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in valid_lengths
    )


def test_assigns_canonical_codes_and_rejects_too_many_symbols():
    assert HuffmanCode(np.array([3, 0, 1, 3, 2]), 4).codes.tolist() == [
        0b110,
        0,
        0b0,
        0b111,
        0b10,
    ]
    with pytest.raises(ValueError, match="9 symbols"):
        compute_code_lengths(np.ones(9, np.int64), 3)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=50), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_sequences_round_trip_in_full_and_per_block(sequences, block_size):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 12), block_size)
    symbols = np.array(sum(sequences, []), np.int64)
    counts = np.array([len(sequence) for sequence in sequences])
    encoded = code.encode(symbols, lengths_to_offsets(counts))
    assert code.decode(encoded, counts).tolist() == symbols.tolist()
    for block in range(encoded.checkpoint_bounds[1]):
        expected = sequences[0][block * block_size : (block + 1) * block_size]
        single_block = EncodedSequences(
            encoded.data,
            encoded.data_bounds[:2],
            encoded.checkpoints[[block]],
            np.array([0, 1]),
        )
        assert code.decode(single_block, np.array([len(expected)])).tolist() == expected


@pytest.fixture(scope="module")
def encoders() -> tuple[Encoder, Tokenizer]:
    return Encoder(
        Path(tokenizer_path()).read_text(encoding="utf-8")
    ), Tokenizer.from_file(tokenizer_path())


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("aÉ~'s1. \n\x0b\x1c\xa0\u0301"), max_size=5))
def test_cached_word_encoding_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]


TEXT_FRAGMENTS = [
    *"aJsxéßÿ.,!?' \n\u030c\u0301",
    "Word",
    "'ll",
    "<|endoftext|>",
    "<|Endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_encoder_matches_reference_on_case_punctuation_and_accents(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_is_tokenized_once_regardless_of_initial_case_and_trailing_punctuation():
    encoder = Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    text = "Soup, soup. soup Soup soup, Soup."
    ids, _ = encoder.encode(pa.array([text]))
    assert [np.append(ids, 1).astype("<u4").tobytes()] == reference_token_ids([text])
    assert len(encoder._hashes) == len(["soup", ",", "."])


@pytest.mark.parametrize(
    "added, keeps_case", [(["Soup"], False), (["up."], False), ([], True)]
)
def test_passes_words_verbatim_to_case_or_punctuation_sensitive_tokenizer(
    added, keeps_case
):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    text = "Soup, soup. soup Soup"
    tokenizer.add_special_tokens(added)
    if keeps_case:
        tokenizer.normalizer = NFC()
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, end_id", [(TOKENIZER_FILE, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_round_trip_in_doc_id_order(spark, docs_of, tmp_path, name, end_id):
    rows = [*make_edge_case_rows(), *((i, generate_text(i, 10 * i)) for i in range(30))]
    folder = str(tmp_path / "tokens")
    write_tokens(
        docs_of(rows),
        folder,
        tokenizer_path(name),
        end_id,
        max_code_length=13,
        ids_per_shard=9000,
    )

    stored = to_sorted_rows(
        read_tokens(spark, folder), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, counts, ids = zip(*stored)
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids((text for _, text in rows), name, end_id),
    )
    assert Counter(zip(doc_ids, ids)) == Counter(expected)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == [0, *accumulate(counts)][:-1] and [
        4 * count for count in counts
    ] == list(map(len, ids))
    assert (
        to_sorted_rows(
            read_tokens(spark, folder, doc_ids=(3, 4)),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
        == stored[4:6]
    )
    assert sum(map(len, pq.read_table(f"{folder}/shards")["bits"].to_pylist())) < sum(
        counts
    )


def test_empty_input_produces_readable_output(spark, docs_of, tmp_path):
    write_tokens(docs_of([]), str(tmp_path / "tokens"), tokenizer_path(), 1)
    assert read_tokens(spark, str(tmp_path / "tokens")).isEmpty()


def test_sample_corpus_checksums_match_reference_tokenizer(spark, data_root):
    docs = pq.read_table(Path(data_root, "sf0.001", "documents.parquet")).sort_by(
        "doc_id"
    )
    ids = reference_token_ids(docs["text"].to_pylist())
    counts = [len(packed_ids) // 4 for packed_ids in ids]
    expected = zip(
        docs["doc_id"].to_pylist(),
        [0, *accumulate(counts)],
        counts,
        map(zlib.crc32, ids),
    )
    assert to_sorted_rows(
        huffman_token_files(spark, str(data_root / "sf0.001"))
    ) == list(expected)
