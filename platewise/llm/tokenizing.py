"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from platewise.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    rebatch_by_bytes,
    to_numpy,
    pack_binary,
    concat_ranges,
)
from platewise.llm.corpus import select_texts
from platewise.llm.words import WordSlices, hash_slices, locate_words

CHUNK_BYTES = 2 << 20
MAX_CACHED_WORDS = 2_000_000

# Uncached words are tokenized in batches, each word followed by a separator whose id marks the word boundary.
_WORDS_PER_CALL = 32
_WORD_SEPARATOR = " ~ "

# A plain word contains only lowercase ASCII and Latin-1 letters.
_PLAIN_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_IS_CAPITAL, _IS_SMALL, _IS_CLOSING = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (
        string.ascii_uppercase,
        string.ascii_lowercase,
        _TRAILING_PUNCTUATION,
    )
)


class Encoder:
    """Encodes full texts without adding special tokens, ignoring the file's truncation and padding settings.

    If the tokenizer discards whitespace, a word's ids do not depend on its context, so they are cached per
    worker and only cache misses are tokenized. The cache is cleared once it exceeds ``MAX_CACHED_WORDS``.
    If the tokenizer also lowercases and splits on punctuation, "Word," is cached as "word" and ",", and plain
    words skip the normalization and regex pre-tokenization that would leave them unchanged.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text."""
        if self._drops_blanks:
            return self._encode_by_word(texts)
        encoded = [self._ids_of(text) for text in texts.to_pylist()]
        return np.fromiter(chain(*encoded), np.uint32), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_blanks(self) -> bool:
        expected_ids = self._ids_of("of") + self._ids_of("the")
        matches = (
            self._ids_of(f"{space}of{space}the{space}") == expected_ids
            for space in string.whitespace
        )
        return all(matches) and len(self._ids_of(_WORD_SEPARATOR)) == 1

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that have the model's end-of-word suffix."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return ends_word

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer | None:
        """The same model with a minimal pipeline for plain words, or None if it could produce different ids."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            char.isalpha() or char in _TRAILING_PUNCTUATION
            for token in added_tokens
            for char in (token[0], token[-1])
        ):
            return None
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        samples = [("".join(chain(*product(_PLAIN_LETTERS, repeat=2))), "")]
        samples += product(
            (f"{letter}a{letter.lower()}" for letter in string.ascii_uppercase),
            _TRAILING_PUNCTUATION,
        )
        words = [
            part
            for word, punctuation in samples
            for part in (word.lower(), punctuation)
            if part
        ]
        ids = tokenizer.encode(" ".join(words), add_special_tokens=False).ids
        ids_match = ids == self._ids_of(" ".join(map("".join, samples)))
        return (
            tokenizer
            if ids_match and self._ends_word[ids].sum() == len(words)
            else None
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_by_word(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > MAX_CACHED_WORDS:
            self._forget()
        words = locate_words(texts)
        data, starts, ends, offsets = (
            _normalize_words(words) if self._plain_tokenizer else words
        )
        hashes, inverse = _unique_with_inverse(hash_slices(data, starts, ends))
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        insert_positions = np.searchsorted(self._hashes, hashes)
        is_new = (
            self._hashes.take(insert_positions, mode="clip") != hashes
            if len(self._hashes)
            else np.ones(len(hashes), bool)
        )
        starts = starts[word_indices[is_new]]
        ends = ends[word_indices[is_new]]
        new_words = pack_binary(
            np.frombuffer(data, np.uint8)[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        self._remember(
            insert_positions[is_new], hashes[is_new], new_words.cast(pa.string())
        )

        cache_indices = insert_positions + lengths_to_offsets(is_new)[:-1]
        id_starts = self._firsts[cache_indices].take(inverse)
        counts = self._counts[cache_indices].take(inverse)
        return (
            self._ids.take(concat_ranges(id_starts, counts)),
            lengths_to_offsets(counts)[offsets],
        )

    def _remember(
        self, insert_positions: np.ndarray, hashes: np.ndarray, words: pa.Array
    ) -> None:
        is_plain = to_numpy(
            pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$")
        ) & bool(self._plain_tokenizer)
        id_starts, counts = np.empty((2, len(words)), np.int32)
        id_chunks = [self._ids]
        for mask, encode in (
            (is_plain, self._encode_plain_words),
            (~is_plain, self._encode_any_words),
        ):
            ids, counts[mask] = encode(
                words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            )
            id_starts[mask] = (
                sum(map(len, id_chunks)) + lengths_to_offsets(counts[mask])[:-1]
            )
            id_chunks.append(ids)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._firsts = np.insert(self._firsts, insert_positions, id_starts)
        self._counts = np.insert(self._counts, insert_positions, counts)
        self._ids = np.concatenate(id_chunks)

    def _encode_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_any_words``, but find word boundaries from end-of-word tokens instead of a separator."""
        texts = (" ".join(batch) for batch in _batch_words(words))
        encodings = (
            self._plain_tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        counts = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (
            (ids, counts)
            if len(counts) == len(words)
            else self._encode_any_words(words)
        )

    def _encode_any_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word."""
        [separator_id] = self._ids_of(_WORD_SEPARATOR)
        delimited_ids = np.fromiter(
            chain.from_iterable(
                self._divided_ids(batch, separator_id) for batch in _batch_words(words)
            ),
            np.int64,
        )
        counts = np.diff(np.flatnonzero(delimited_ids == separator_id), prepend=-1) - 1
        ids = delimited_ids[delimited_ids != separator_id]
        return np.where(ids < 0, separator_id, ids).astype(np.uint32), counts

    def _divided_ids(self, words: list[str], separator_id: int) -> list[int]:
        """Return each word's ids followed by ``separator_id``, escaping that id as -1 where it occurs within a word."""
        ids = self._ids_of(_WORD_SEPARATOR.join([*words, ""]))
        if ids.count(separator_id) == len(words):
            return ids
        escaped_ids = (
            [
                -1 if token_id == separator_id else token_id
                for token_id in self._ids_of(word)
            ]
            for word in words
        )
        return [
            token_id
            for word_ids in escaped_ids
            for token_id in (*word_ids, separator_id)
        ]

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._firsts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)


def _normalize_words(words: WordSlices) -> WordSlices:
    """Lowercase each word's first letter and split off trailing punctuation, each only when adjacent to a-z.

    This ensures that the letter has no combining accent and the punctuation is not part of a longer sequence.
    """
    data = np.frombuffer(words.data, np.uint8).copy()
    starts = words.starts
    ends = words.ends
    uppercase_starts = starts[_IS_CAPITAL.take(data.take(starts))]
    data[uppercase_starts[_IS_SMALL[data[uppercase_starts + 1]]]] += ord("a") - ord("A")
    split_indices = np.flatnonzero(_IS_CLOSING.take(data.take(ends - 1)))
    split_indices = split_indices[_IS_SMALL[data[ends[split_indices] - 2]]]
    punct_starts = ends[split_indices] - 1
    offsets = words.bounds + np.searchsorted(split_indices, words.bounds)
    return WordSlices(
        data.tobytes(),
        np.insert(starts, split_indices + 1, punct_starts),
        np.insert(ends, split_indices, punct_starts),
        offsets,
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices. Deduplicates first to sort only distinct values."""
    encoded = pc.dictionary_encode(pa.array(values))
    distinct, inverse = np.unique(to_numpy(encoded.dictionary), return_inverse=True)
    return distinct, inverse.take(to_numpy(encoded.indices))


def _batch_words(words: list[str]) -> Iterator[list[str]]:
    return (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    )


def vocabulary_size(definition: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


def tokenize(
    docs: DataFrame, definition: str, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return ``doc_id`` and ``ids``: each text's token ids followed by ``eos_id``, packed as ``id_dtype`` values."""
    # Workers reuse broadcast values across tasks, so an encoder stored in one is reused as well.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value.setdefault(
            "encoder", Encoder(broadcast_state.value["definition"])
        )
        for batch in rebatch_by_bytes(batches, "text", CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            packed_ids = pack_binary(
                np.insert(ids.astype(id_dtype), offsets[1:], eos_id),
                offsets + np.arange(len(offsets)),
            )
            yield from pa.table(
                {"doc_id": batch["doc_id"], "ids": packed_ids}
            ).to_batches()

    return select_texts(docs).mapInArrow(tokenize_partition, "doc_id long, ids binary")
