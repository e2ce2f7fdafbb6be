"""Store a tokenized corpus as compact binary files, sorted by ascending `doc_id`.

Token ids are replaced by their corpus-wide frequency rank, so most fit in one byte with `vbyte`
encoding. The output directory has the following layout (all numbers are little-endian):

- `ranks.bin`: the rank-to-token-id lookup table, as unsigned 32-bit integers.
- `tokens-*.bin`: blocks of whole documents; file names sort in document order. Each block has a
  header (`TMK1`; 64-bit counts of documents, tokens and data bytes; the CRC-32 of the block body),
  then one entry per document (a 64-bit id, a 32-bit length and a byte that is 1 if the id is null),
  then the control bytes, then the data bytes.
- `manifest/`: a Parquet table with `file`, `start` (token offset), `n_docs`, `n_tokens` and
  `n_bytes`. It is written last, and readers only open the files it lists.

Executors read and write the files directly, on any file system that Arrow supports.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tidemark.folders import Folder
from tidemark.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    run_offsets,
    split_batches,
    unpack_column,
)
from tidemark.llm.corpus import select_id_and_text, num_partitions_for, stage
from tidemark.llm.tokenizing import ID_TYPE, broadcast_encoder, vocabulary_size
from tidemark.llm.vbyte import control_size, decode, encode
from tidemark.workspace import scratch_scope

_MAGIC = b"TMK1"
_HEADER_FORMAT = "<4sQQQI"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<u4"), ("id_is_null", "?")])


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    text_bytes_per_file: int = 32 << 20,
) -> None:
    """Tokenize each document, append `end_id`, and write the result to a new directory at `path`.

    Null or empty text is encoded as just `end_id`. Every row is written: null ids sort first, and
    rows with duplicate ids are ordered by text hash. Empty input produces no token files.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(folder.path)
    root = folder.create().path
    vocab_size = max(vocabulary_size(tokenizer_path), end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokens_df = stage(
        _tokenize(
            _range_partition_and_sort(docs, text_bytes_per_file),
            tokenizer_path,
            end_id,
            id_dtype,
        )
    )

    rank_to_id = np.argsort(
        -_count_token_frequencies(tokens_df, vocab_size, id_dtype), kind="stable"
    )
    id_to_rank = np.argsort(rank_to_id).astype(ID_TYPE)
    _write_atomically(f"{root}/ranks.bin", [rank_to_id.astype(ID_TYPE).tobytes()])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_start, run_batches in groupby(
            _contiguous_batches(split_batches(batches, "ids")), itemgetter(0)
        ):
            manifest_entry = {
                "file": f"tokens-{run_start:016x}.bin",
                "n_docs": 0,
                "n_tokens": 0,
            }

            def generate_blocks() -> Iterator[bytes]:
                for _, batch in run_batches:
                    ids, offsets = unpack_column(batch["ids"], id_dtype)
                    manifest_entry["n_docs"] += len(batch)
                    manifest_entry["n_tokens"] += len(ids)
                    yield _encode_block(
                        batch["doc_id"], np.diff(offsets), id_to_rank[ids]
                    )

            manifest_entry["n_bytes"] = _write_atomically(
                f"{root}/{manifest_entry['file']}", generate_blocks()
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    manifest_df = tokens_df.mapInArrow(
        write_partition, "file string, n_docs long, n_tokens long, n_bytes long"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{root}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian 32-bit integers. A corrupt or truncated file raises an error.
    """
    root = Folder(spark, path).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = _resolve_filesystem(root)
        with fs.open_input_stream(f"{base_dir}/ranks.bin") as stream:
            rank_to_id = np.frombuffer(stream.read(), ID_TYPE)
        for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
            token_offset = manifest_entry["start"]
            with fs.open_input_stream(f"{base_dir}/{manifest_entry['file']}") as stream:
                for entries, ranks in _decode_blocks(stream):
                    offsets = lengths_to_offsets(entries["length"])
                    is_null = entries["id_is_null"].copy()
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(entries["doc_id"].copy(), mask=is_null),
                            "start": token_offset + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": as_binary(rank_to_id[ranks], offsets),
                        }
                    )
                    token_offset += len(ranks)
            if token_offset != manifest_entry["start"] + manifest_entry["n_tokens"]:
                raise ValueError(
                    f"{manifest_entry['file']} is damaged: it differs from the manifest"
                )

    manifest_df = spark.read.parquet(f"{root}/manifest")
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _range_partition_and_sort(docs: DataFrame, bytes_per_partition: int) -> DataFrame:
    """Sort documents globally, splitting exact duplicates by source partition to limit skew."""
    texts_df = select_id_and_text(docs)
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0]
    min_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        num_partitions_for(total_bytes, 2 << 20),
    )
    sort_keys = "doc_id", "text_hash", "origin"
    return (
        texts_df.withColumns(
            {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        )
        .repartitionByRange(
            max(num_partitions_for(total_bytes, bytes_per_partition), min_partitions),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _tokenize(
    texts_df: DataFrame, tokenizer_path: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Encode each text as `ids` and add an increasing `position`, consecutive in each partition."""
    get_encoder = broadcast_encoder(texts_df.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            packed_ids = as_binary(ids.astype(id_dtype), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    tokens_df = texts_df.mapInArrow(tokenize_partition, "doc_id long, ids binary")
    return tokens_df.withColumn("position", monotonically_increasing_id())


def _count_token_frequencies(
    tokens_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count occurrences of each token id. At most `vocab_size` rows are collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                unpack_column(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _contiguous_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at gaps in `position`, yielding each slice with its run's start position."""
    run_start = next_position = None
    for batch in batches:
        positions = batch["position"].to_numpy()
        for start, end in pairwise(run_offsets(positions - np.arange(len(batch)))):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position = positions[end - 1] + 1
            yield run_start, batch[start:end]


def _encode_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    entries = np.empty(len(lengths), _ENTRY_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["length"] = lengths
    entries["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    control, data = encode(ranks)
    body = b"".join((entries.tobytes(), control, data))
    counts = len(entries), len(ranks), len(data)
    return struct.pack(_HEADER_FORMAT, _MAGIC, *counts, zlib.crc32(body)) + body


def _decode_blocks(stream: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        if len(header) != struct.calcsize(_HEADER_FORMAT) or not header.startswith(
            _MAGIC
        ):
            raise ValueError("a token file is damaged: a block has no header")
        _, n_docs, n_tokens, data_size, checksum = struct.unpack(_HEADER_FORMAT, header)
        control_offset = n_docs * _ENTRY_DTYPE.itemsize
        data_offset = control_offset + control_size(n_tokens)
        body = stream.read(data_offset + data_size)
        if zlib.crc32(body) != checksum:
            raise ValueError("a token file is damaged: a block fails its checksum")
        ranks = decode(body[control_offset:data_offset], body[data_offset:], n_tokens)
        yield np.frombuffer(body, _ENTRY_DTYPE, n_docs), ranks


def _write_atomically(path: str, blocks: Iterable[bytes]) -> int:
    """Write a file atomically and return its size. Task retries write identical bytes."""
    fs, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    sink = fs.open_output_stream(temp_path)
    try:
        with sink:
            bytes_written = sum(map(sink.write, blocks))
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, target_path)
    return bytes_written


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop-style path to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path.removeprefix("file:")))
