"""Read and write token ids as binary training files.

A token folder contains ``shards/*.s8b`` and a Parquet ``manifest``. When shards are sorted by name,
documents are in ascending ``doc_id`` order. A shard consists of little-endian 64-bit words: the
magic bytes ``S8BTOKEN``, the CRC-32 of the rest of the file, the document count, the number of
documents with a null id (stored first), the document ids, the token offsets, and a
:mod:`~batchlens.llm.simple8b` stream of the tokens.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from batchlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_run_offsets,
)
from batchlens.llm.byte_bpe import ByteLevelBpe
from batchlens.llm.simple8b import PackedIntegers, pack
from batchlens.llm.text import slice_batches, sanitize_text
from batchlens.runtime import materialize, task_count
from batchlens.sources.folders import Folder, open_file_system

MAGIC = b"S8BTOKEN"

# Approximate number of token ids that a read task decodes per batch.
_READ_BATCH_TOKENS = 1 << 19


class Shard(NamedTuple):
    """Contents of one shard file. Document ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: PackedIntegers

    def to_bytes(self) -> bytes:
        counts = [len(self.doc_ids), self.doc_ids.null_count]
        header = np.concatenate(
            [counts, self.doc_ids.fill_null(0), self.bounds]
        ).astype("<i8")
        body = header.tobytes() + self.tokens.to_bytes()
        return MAGIC + zlib.crc32(body).to_bytes(8, "little") + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        body = memoryview(data)[16:]
        if data[:16] != MAGIC + zlib.crc32(body).to_bytes(8, "little"):
            raise ValueError("not a token shard, or a damaged one")
        doc_count, null_count = np.frombuffer(body, "<i8", 2).tolist()
        doc_index = np.frombuffer(body, "<i8", 2 * doc_count + 1, 16)
        doc_ids = pa.array(
            doc_index[:doc_count], mask=np.arange(doc_count) < null_count
        )
        return cls(
            doc_ids,
            doc_index[doc_count:],
            PackedIntegers.from_bytes(body[16 + doc_index.nbytes :]),
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder``.

    A shard is flushed once it has at least ``shard_tokens`` tokens; documents never span shards.
    Task retries are idempotent: each shard is written to a temporary file and then renamed. The
    manifest is written last and marks the folder as complete.

    Empty text is encoded as just ``end_id``. All rows are written: null ids sort first, and rows
    with duplicate ids are ordered by text.
    """
    target = Folder(docs.sparkSession, folder)
    if target.count("*"):
        raise FileExistsError(f"{folder} is not empty")
    location = target.location
    tokenizer = ByteLevelBpe(tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(f"{location}/shards")
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for index, shard in enumerate(
            _encode_shards(slice_batches(batches), tokenizer, end_id, shard_tokens)
        ):
            name = f"{partition_id:07d}-{index:05d}.s8b"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(shard.to_bytes())
            fs.move(temp_path, f"{root}/{name}")
            entry = {
                "part": partition_id,
                "shard": name,
                "start": token_offset,
                "n_tokens": shard.tokens.size,
            }
            yield pa.RecordBatch.from_pylist([entry])
            token_offset += shard.tokens.size

    shard_metadata = materialize(
        docs.select(col("doc_id").cast("long"), sanitize_text())
        .repartitionByRange(task_count(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition, "part long, shard string, start long, n_tokens long"
        )
    )
    # An unpartitioned window is safe here: there is only one row per write task.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = shard_metadata.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "part", zeroifnull(F.sum("total").over(preceding_window)).alias("offset")
    )
    global_start = (col("offset") + col("start")).alias("start")
    manifest = shard_metadata.join(offsets, "part").select(
        "shard", global_start, "n_tokens"
    )
    manifest.write.parquet(f"{location}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a token folder into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` columns.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``as_bytes`` is set,
    a binary value of little-endian unsigned 32-bit integers.
    """
    location = Folder(spark, folder).location

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(f"{location}/shards")
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_file(f"{root}/{entry['shard']}") as stream:
                    shard = Shard.from_bytes(stream.read())
                yield from _decode_documents(shard, entry["start"], as_bytes)

    ids_type = "binary" if as_bytes else "array<int>"
    return (
        spark.read.parquet(f"{location}/manifest")
        .repartitionByRange(task_count(spark), "start")
        .mapInArrow(
            read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )
    )


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer: ByteLevelBpe,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    pending = []
    for batch in batches:
        token_ids, offsets = tokenizer.encode(batch["text"])
        # Copy the ids, since a slice would keep the whole batch of texts in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        pending.append(
            (doc_ids, np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], end_id))
        )
        if sum(len(tokens) for _, _, tokens in pending) >= shard_tokens:
            yield _build_shard(pending)
            pending = []
    if pending:
        yield _build_shard(pending)


def _build_shard(chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Shard:
    doc_ids, sizes, tokens = zip(*chunks)
    offsets = sizes_to_offsets(np.concatenate(sizes))
    return Shard(pa.concat_arrays(doc_ids), offsets, pack(np.concatenate(tokens)))


def _decode_documents(
    shard: Shard, shard_start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for start_doc, end_doc in pairwise(
        get_run_offsets(shard.bounds[:-1] // _READ_BATCH_TOKENS)
    ):
        offsets = shard.bounds[start_doc : end_doc + 1]
        ids = shard.tokens.decode(offsets[0], offsets[-1]).astype("<i4")
        local_offsets = offsets - offsets[0]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start_doc:end_doc],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    to_binary_array(ids, 4 * local_offsets)
                    if as_bytes
                    else to_list_array(ids, local_offsets)
                ),
            }
        )
