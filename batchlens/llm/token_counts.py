"""Per-document token counts, computed without materializing token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    log2,
    octet_length,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from batchlens.llm.arrays import to_list_array, offsets_to_row_indices
from batchlens.llm.piece_counters import PieceCounter, load_piece_counter
from batchlens.llm.tables import document_key, materialize_and_release, explode_copies
from batchlens.llm.text import slice_batches, sanitize_text

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_bytes")
_ENTRY_COLUMNS = ["rare", "frequency"]

# Broadcast size of a vocabulary row, excluding its text.
_ROW_OVERHEAD_BYTES = 12


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = 6 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer's library.

    Pieces are counted once per distinct pre-token in the corpus. This vocabulary is joined to each
    document's pre-token frequencies, and the products are summed. The most frequent pre-tokens, up
    to ``broadcast_bytes``, are joined map-side so that hot keys are never shuffled. The rest go
    through a shuffle join.

    BOS and EOS tokens are not added, and a special token that appears in the text counts as one
    token. Empty text has zero tokens. Rows with null or duplicate ids are counted normally.
    """
    tokenizer = load_piece_counter(tokenizer_file)
    vocabulary = materialize_and_release(build_pre_token_vocabulary(docs, tokenizer))
    frequencies = _count_rare_pre_tokens(
        docs, tokenizer, _collect_top_pre_tokens(vocabulary, broadcast_bytes)
    )

    # Salt the null keys of rows with no rare pre-token to avoid skew. Accidental matches are ignored.
    join_key = coalesce("rare", xxhash64(*_DOCUMENT_COLUMNS).cast("string"))
    token_count = zeroifnull("common_tokens") + zeroifnull(
        col("frequency") * col("pieces")
    )
    totals = (
        frequencies.join(vocabulary, join_key == col("pre_token"), "left")
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sum(token_count).alias("tokens"), count("common_tokens").alias("copies"))
    )
    n_tokens = expr("tokens div copies").alias("n_tokens")
    return explode_copies(totals.select("doc_id", "n_bytes", n_tokens, "copies"))


def build_pre_token_vocabulary(docs: DataFrame, tokenizer: PieceCounter) -> DataFrame:
    """Return each distinct ``pre_token`` with its frequency (``uses``) and number of ``pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pre_tokens, counts = (
                tokenizer.pre_tokens(batch["text"]).values.value_counts().flatten()
            )
            yield pa.record_batch(
                {"text": pre_tokens.cast(pa.string()), "uses": counts}
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            piece_counts = tokenizer.count_pieces(batch["text"].to_pylist())
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    return (
        docs.select(sanitize_text())
        .mapInArrow(count_pre_tokens, "text string, uses long")
        .groupBy("text")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(count_pieces, "text string, uses long, pieces long")
        .withColumnRenamed("text", "pre_token")
    )


def _collect_top_pre_tokens(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent pre-tokens that fit in ``max_bytes``.

    The frequency cutoff is chosen from a histogram of at most 256 buckets.
    """
    frequency_bucket = floor(4 * log2("uses"))
    size_bytes = F.sum(octet_length("pre_token") + _ROW_OVERHEAD_BYTES)
    cutoff_bucket = -1
    for bucket, bucket_bytes in sorted(
        vocabulary.groupBy(frequency_bucket).agg(size_bytes).collect(), reverse=True
    ):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            cutoff_bucket = bucket
            break
    return (
        vocabulary.where(frequency_bucket > cutoff_bucket)
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_rare_pre_tokens(
    docs: DataFrame, tokenizer: PieceCounter, common_vocab: pa.Table
) -> DataFrame:
    """Return one row per input row and ``rare`` pre-token, with its ``frequency``.

    An input row with no rare pre-tokens still produces one row. ``common_tokens``, the token count
    of the common pre-tokens, is set only on the first output row of each input row.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pre_tokens = tokenizer.pre_tokens(batch["text"])
            distinct, codes = pre_tokens.distinct()
            distinct = distinct.cast(pa.string())
            pairs, counts = np.unique(
                offsets_to_row_indices(pre_tokens.bounds) << 32 | codes,
                return_counts=True,
            )
            row_indices = pairs >> 32
            codes = pairs & 0xFFFFFFFF

            piece_counts = _lookup_piece_counts(distinct, common_vocab)[codes]
            common_tokens = np.bincount(
                row_indices, counts * piece_counts, len(batch)
            ).astype(np.int64)
            rare_idx = np.flatnonzero(piece_counts == 0)
            entries = pc.make_struct(
                distinct.take(codes[rare_idx]),
                counts[rare_idx],
                field_names=_ENTRY_COLUMNS,
            )
            offsets = np.searchsorted(row_indices[rare_idx], np.arange(len(batch) + 1))
            result = batch.drop_columns("text").append_column(
                "common_tokens", pa.array(common_tokens)
            )
            yield result.append_column("entries", to_list_array(entries, offsets))

    texts = docs.select(document_key(), sanitize_text()).select(
        col("document.doc_id").cast("long").alias("doc_id"),
        "document.text_hash",
        octet_length("text").cast("long").alias("n_bytes"),
        "text",
    )
    doc_counts = texts.mapInArrow(
        count_partition,
        "doc_id long, text_hash long, n_bytes long, common_tokens long, "
        "entries array<struct<rare: string, frequency: long>>",
    )
    exploded = doc_counts.select(
        "*", posexplode_outer("entries").alias("place", "entry")
    )
    first_row_common_tokens = when(
        zeroifnull("place") == 0, col("common_tokens")
    ).alias("common_tokens")
    return exploded.select(*_DOCUMENT_COLUMNS, "entry.*", first_row_common_tokens)


def _lookup_piece_counts(pre_tokens: pa.Array, common_vocab: pa.Table) -> np.ndarray:
    """Return the piece count of each distinct pre-token, or 0 if it is not in ``common_vocab``.

    The hash table is built on ``pre_tokens``, the smaller side.
    """
    indices = pc.index_in(common_vocab["pre_token"], pre_tokens)
    piece_counts = np.zeros(len(pre_tokens), np.int64)
    piece_counts[indices.drop_null().to_numpy()] = (
        common_vocab["pieces"].filter(indices.is_valid()).to_numpy()
    )
    return piece_counts
