"""Read and write token ids compressed with a single corpus-wide Huffman code.

A token folder contains:

``shards/``
    Parquet files in ascending ``doc_id`` order, with one row per document: ``doc_id``, ``shard``, ``offset``
    (token offset within the shard), ``n_tokens``, ``bits`` (the encoded ids) and ``checkpoints`` (the offset in
    ``bits`` of each block of ``block_size`` ids).
``header.json``
    ``code_lengths`` by id, ``block_size`` and ``shard_starts`` (each shard's global token offset). It is written
    last, so a folder without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_bytes,
    to_numpy,
    pack_binary,
    unpack_binary,
)
from platewise.llm.corpus import (
    CORPUS_SETTINGS,
    stage,
    estimate_task_count,
    write_table,
)
from platewise.llm.huffman import EncodedSequences, HuffmanCode, compute_code_lengths
from platewise.llm.summing import sum_arrays
from platewise.llm.tokenizing import tokenize, vocabulary_size
from platewise.session import apply_defaults
from platewise.sources.files import HadoopDirectory

HEADER_FILE = "header.json"
SHARD_SCHEMA = "doc_id long, shard long, offset long, n_tokens long, bits binary, checkpoints array<long>"

_BATCH_BYTES = 1 << 19


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    max_code_length: int = 18,
    block_size: int = 128,
    ids_per_shard: int = 8 << 20,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new ``folder``.

    Null or empty text is stored as only the EOS id. All rows are preserved: rows with the same ``doc_id``
    are adjacent in a deterministic order, and null ids sort last. Empty input produces an empty but
    readable folder. Texts are tokenized once, and only the token ids are shuffled.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    vocab_size = max(vocabulary_size(definition), eos_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokenized_df = stage(tokenize(docs, definition, eos_id, id_dtype))

    def count_ids(batch: pa.Table, counts: np.ndarray) -> None:
        counts += np.bincount(
            unpack_binary(batch["ids"], id_dtype)[0], minlength=vocab_size
        )

    counts = sum_arrays(
        tokenized_df.select("ids"), "ids", count_ids, (vocab_size,), np.int64
    )
    code_lengths = compute_code_lengths(counts, max_code_length)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths, block_size)
        tokens_written = 0
        for batch in rebatch_by_bytes(batches, "ids", _BATCH_BYTES):
            ids, offsets = unpack_binary(batch["ids"], id_dtype)
            encoded = codec.encode(ids, offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "shard": np.full(batch.num_rows, TaskContext.get().partitionId()),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "bits": pack_binary(encoded.data, encoded.data_bounds),
                "checkpoints": pa.ListArray.from_arrays(
                    encoded.checkpoint_bounds, encoded.checkpoints
                ),
            }
            tokens_written += len(ids)
            yield from pa.table(columns).to_batches()

    # Use the row index in the staged file as a tiebreaker so that duplicate rows also spread across shards.
    num_shards = estimate_task_count(spark, counts.sum(), ids_per_shard)
    keyed_df = tokenized_df.withColumns(
        {"content": F.xxhash64("ids"), "place": F.col("_metadata.row_index")}
    )
    sort_keys = F.asc_nulls_last("doc_id"), "content", "place"
    sorted_df = keyed_df.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_table(
        sorted_df.select("doc_id", "ids").mapInArrow(encode_partition, SHARD_SCHEMA),
        f"{folder}/shards",
    )

    shard_sizes = dict(
        _read_shard_metadata(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    shard_starts = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)]
    )
    header = {
        "code_lengths": code_lengths.tolist(),
        "block_size": block_size,
        "shard_starts": shard_starts.tolist(),
    }
    HadoopDirectory(spark, folder).create_text(HEADER_FILE, json.dumps(header))


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` contains little-endian uint32 values. If ``doc_ids`` gives an inclusive (first, last) range, only
    the parts of the files containing that range are read.
    """
    header = json.loads(
        HadoopDirectory(apply_defaults(spark, CORPUS_SETTINGS), folder).read_text(
            HEADER_FILE
        )
    )
    code_lengths = np.array(header["code_lengths"])
    shard_starts = np.array(header["shard_starts"])
    block_size = header["block_size"]

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths, block_size)
        for batch in rebatch_by_bytes(batches, "bits", _BATCH_BYTES):
            token_counts = to_numpy(batch["n_tokens"])
            block_counts = to_numpy(pc.list_value_length(batch["checkpoints"]))
            checkpoints = to_numpy(pc.list_flatten(batch["checkpoints"]))
            ids = codec.decode(
                EncodedSequences(
                    *unpack_binary(batch["bits"]),
                    checkpoints,
                    lengths_to_offsets(block_counts),
                ),
                token_counts,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "start": shard_starts[to_numpy(batch["shard"])]
                + to_numpy(batch["offset"]),
                "n_tokens": token_counts,
                "ids": pack_binary(
                    ids.astype("<u4", copy=False), lengths_to_offsets(token_counts)
                ),
            }
            yield from pa.table(columns).to_batches()

    shards_df = _read_shard_metadata(spark, folder)
    filtered_df = (
        shards_df.where(F.col("doc_id").between(*doc_ids)) if doc_ids else shards_df
    )
    return filtered_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shard_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
