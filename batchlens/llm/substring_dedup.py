"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Each document is split into overlapping *blocks*, which serve as references for later documents.
Parsing every document against every block would be quadratic, so blocks are indexed by the hashes
of their sliding windows, where the window size is the minimum match (factor) length:

1. For each window in a block, the index links the block to the nearest earlier document containing
   that window. Other blocks could only yield factors that these links already cover. Linking to the
   nearest occurrence instead of the first turns a passage shared by millions of documents into a
   chain, which avoids a hot key.
2. The referenced blocks are extracted from their sources and grouped by requesting document.
3. Each requesting document is factorized against them word by word. Hashes are only used to find
   candidate blocks.

The index is bucketed by each window's *minimizer*, the minimum hash of its short n-grams. Identical
windows have the same minimizer, as do most adjacent windows. A shared block is therefore reported
by only a few buckets, regardless of the bucket count, instead of once per window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    octet_length,
    size,
    struct,
    when,
)

from batchlens.llm.arrays import (
    to_list_array,
    flatten_to_numpy,
    get_run_offsets,
    splitmix64,
    hash_windows,
)
from batchlens.llm.lempel_ziv import SuffixAutomaton
from batchlens.llm.tables import materialize_and_release
from batchlens.llm.text import (
    map_texts,
    slice_batches,
    split_on_whitespace,
    sanitize_text,
)
from batchlens.runtime import task_count

MIN_WORDS = 13

# Block stride in words. Consecutive blocks overlap by the window size minus one.
BLOCK_WORDS = 64

# Maximum bytes of text whose windows are indexed in one bucket.
_BUCKET_TEXT_BYTES = 12 << 20

# Window count at which a minimizer is treated as skewed, and the sample fraction used to detect it.
_CROWDED_WINDOWS = 50_000
_PROBED_SHARE = 0.01

_LINK_DDL = "doc_id: long, block: int, source_id: long, source_block: int"
_SPANS_DDL = "array<struct<first_word: long, n_words: long>>"
_SPAN_TYPE = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
_DEDUP_RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])
_BLOCK_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("blocks", pa.list_(pa.int32())), ("words", pa.binary())]
)


def find_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id``, the repeated ``spans`` and the remaining ``kept_text`` for every row.

    Words are split on ASCII whitespace and compared exactly. A word is repeated if it is part of a
    sequence of ``min_words`` words that also appears in a document with a smaller id. Each span has
    a zero-based ``first_word`` and a length ``n_words``. Spans are removed along with their
    trailing whitespace; the rest of the text is unchanged.

    Repeats within a single document are kept. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. There are no false positives,
    and false negatives can only result from 64-bit hash collisions.
    """
    return _with_repeated_spans(docs, min_words).select(
        "row.doc_id", "spans", "kept_text"
    )


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from the ``text`` column.

    Rows whose words are all removed are dropped. Rows with no repeated spans are unchanged, even
    if they are empty.
    """
    is_fully_removed = (size("spans") > 0) & (col("kept_text") == "")
    deduped = _with_repeated_spans(docs, min_words).where(~is_fully_removed)
    return deduped.withColumn(
        "row", deduped["row"].withField("text", col("kept_text"))
    ).select("row.*")


def _with_repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    doc_id = col("doc_id").cast("long")
    texts = docs.where(doc_id.isNotNull()).select(doc_id, sanitize_text())
    links = materialize_and_release(_find_block_links(texts, min_words))
    references = _reference_blocks(texts, links, min_words)

    # Only send a text to the Python worker if it has reference blocks to compare against.
    to_parse = when(col("references").isNotNull(), sanitize_text("row.text")).otherwise(
        ""
    )
    dedup_result = map_texts(
        partial(_deduplicate_texts, min_words=min_words),
        f"text string, spans {_SPANS_DDL}",
        to_parse.alias("text"),
        col("references"),
    )
    joined = docs.select(doc_id, struct("*").alias("row")).join(
        references, "doc_id", "left"
    )
    # Wrap the UDF in a generator so it is evaluated once, however many filters use its result.
    return joined.select("row", inline(array(dedup_result))).select(
        "row", "spans", coalesce("text", "row.text").alias("kept_text")
    )


def _find_block_links(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the block ``requests`` from later documents, grouped by ``source_id``.

    A window has at most two successors, one in its slice and one in its bucket, so the list size
    is proportional to the length of the source document.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = task_count(texts.sparkSession)
    n_buckets = n_tasks * (text_bytes // (n_tasks * _BUCKET_TEXT_BYTES) + 1)
    skewed_minimizers = _find_skewed_minimizers(texts, min_words)
    entries = texts.mapInArrow(
        partial(
            _index_slices,
            min_words=min_words,
            buckets=n_buckets,
            crowded=skewed_minimizers,
        ),
        "bucket long, hashes array<long>, doc_ids array<long>, blocks array<int>, "
        f"links array<struct<{_LINK_DDL}>>",
    )
    # Buckets are evenly sized, so round-robin assignment balances better than hash partitioning.
    return (
        entries.withColumn("task", (col("bucket") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "bucket")
        .applyInArrow(_link_bucket, f"struct<{_LINK_DDL}>")
        .repartition("source_id")
        .groupBy("source_id", "source_block", "doc_id")
        .agg(collect_set("block").alias("blocks"))
        .groupBy("source_id")
        .agg(collect_list(struct("source_block", "doc_id", "blocks")).alias("requests"))
    )


def _compute_windows(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Return each window's hash, minimizer, row index and word position within its text."""
    words = split_on_whitespace(texts)
    word_hashes = words.hashes()
    ngram_size = (min_words + 2) // 3
    hashes, row_indices, positions = hash_windows(word_hashes, words.bounds, min_words)
    min_hashes = splitmix64(
        hash_windows(word_hashes, words.bounds[[0, -1]], ngram_size)[0]
    )
    for _ in range(min_words - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    minimizers = min_hashes[words.bounds[row_indices] + positions]
    return hashes.view(np.int64), minimizers.view(np.int64), row_indices, positions


def _find_skewed_minimizers(texts: DataFrame, min_words: int) -> pa.Array:
    """Find high-frequency minimizers, whose windows are bucketed by window hash instead.

    Like the sampled bounds in range partitioning, this estimate only affects load balancing. Every
    window is still indexed, and identical windows always land in the same bucket.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, minimizers, _, _ = _compute_windows(batch["text"], min_words)
            _, unique_indices = np.unique(hashes, return_index=True)
            unique_minimizers, counts = np.unique(
                minimizers[unique_indices], return_counts=True
            )
            yield pa.record_batch({"minimizer": unique_minimizers, "windows": counts})

    skewed = (
        texts.sample(_PROBED_SHARE, seed=0)
        .mapInArrow(count_windows, "minimizer long, windows long")
        .groupBy("minimizer")
        .agg(F.sum("windows").alias("windows"))
        .where(col("windows") >= _CROWDED_WINDOWS * _PROBED_SHARE)
    )
    return pa.array([row.minimizer for row in skewed.collect()], pa.int64())


def _index_slices(
    batches: Iterator[pa.RecordBatch], min_words: int, buckets: int, crowded: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Link duplicates within each slice, and bucket only the first occurrence of each window."""
    for batch in slice_batches(batches):
        hashes, minimizers, row_indices, positions = _compute_windows(
            batch["text"], min_words
        )
        if not len(hashes):
            continue
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        blocks = (positions // BLOCK_WORDS).astype(np.int32)
        first_indices, links = _link_duplicate_windows(hashes, doc_ids, blocks)

        is_skewed = pc.is_in(minimizers, crowded).to_numpy(zero_copy_only=False)
        keys = np.where(is_skewed, hashes, minimizers)
        packed_keys = np.sort(
            (keys[first_indices] >> 16) % buckets << 32 | first_indices
        )
        bucket_ids = packed_keys >> 32
        first_indices = packed_keys & 0xFFFFFFFF
        offsets = get_run_offsets(bucket_ids)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]],
                "hashes": to_list_array(hashes[first_indices], offsets),
                "doc_ids": to_list_array(doc_ids[first_indices], offsets),
                "blocks": to_list_array(blocks[first_indices], offsets),
                "links": to_list_array(
                    links, offsets * len(links) // len(first_indices)
                ),
            }
        )


def _link_bucket(entries: pa.Table) -> pa.Table:
    _, links = _link_duplicate_windows(
        flatten_to_numpy(entries["hashes"]),
        flatten_to_numpy(entries["doc_ids"]),
        flatten_to_numpy(entries["blocks"]),
    )
    intra_slice_links = pc.list_flatten(entries["links"]).chunks
    return pa.Table.from_struct_array(pa.concat_arrays([links, *intra_slice_links]))


def _link_duplicate_windows(
    hashes: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the indices of windows not seen in earlier documents, and block links for the rest."""
    order = np.argsort(hashes)
    run_lengths = np.diff(get_run_offsets(hashes[order]))
    is_duplicate = np.repeat(run_lengths > 1, run_lengths)
    dupes = order[is_duplicate]
    dupes = dupes[np.lexsort((blocks[dupes], doc_ids[dupes], hashes[dupes]))]
    dupes = dupes[get_run_offsets(hashes[dupes], doc_ids[dupes], blocks[dupes])[:-1]]

    doc_offsets = get_run_offsets(hashes[dupes], doc_ids[dupes])
    previous = np.repeat(np.roll(dupes[doc_offsets[:-1]], 1), np.diff(doc_offsets))
    has_source = (hashes[previous] == hashes[dupes]) & (
        doc_ids[previous] < doc_ids[dupes]
    )
    columns = [
        values[idx[has_source]]
        for idx in (dupes, previous)
        for values in (doc_ids, blocks)
    ]
    links = pa.table(columns, ["doc_id", "block", "source_id", "source_block"])
    links = links.group_by(links.column_names, use_threads=False).aggregate([])
    fields = [column.combine_chunks() for column in links.columns]
    first_indices = np.concatenate([order[~is_duplicate], dupes[~has_source]])
    return first_indices, pa.StructArray.from_arrays(fields, links.column_names)


def _reference_blocks(texts: DataFrame, links: DataFrame, min_words: int) -> DataFrame:
    """Collect ``references`` per ``doc_id``: at most one per window and text of the source id.

    Duplicate source rows emit identical blocks, which are deduplicated before the shuffle.
    """

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            records = []
            for text, requests in zip(
                batch["text"].to_pylist(), batch["requests"].to_pylist()
            ):
                words = text.encode().split()
                for request in requests:
                    block = _get_block_words(words, request["source_block"], min_words)
                    records.append({**request, "words": b" ".join(block)})
            yield pa.RecordBatch.from_pylist(records, _BLOCK_SCHEMA)

    return (
        texts.join(links, col("doc_id") == col("source_id"))
        .select("text", "requests")
        .mapInArrow(extract_blocks, "doc_id long, blocks array<int>, words binary")
        .groupBy("doc_id")
        .agg(collect_set(struct("blocks", "words")).alias("references"))
    )


def _get_block_words(words: list[bytes], block_id: int, min_words: int) -> list[bytes]:
    return words[block_id * BLOCK_WORDS : (block_id + 1) * BLOCK_WORDS + min_words - 1]


def _deduplicate_texts(batch: pa.RecordBatch, min_words: int) -> pa.Array:
    results = []
    for text, references in zip(
        batch["text"].to_pylist(), batch["references"].to_pylist()
    ):
        data = text.encode()
        spans = _find_factor_spans(data.split(), references or [], min_words)
        kept_text = _remove_spans(data, spans).decode() if spans else None
        results.append((kept_text, [(start, end - start) for start, end in spans]))
    return pa.array(results, _DEDUP_RESULT_TYPE)


def _find_factor_spans(
    words: list[bytes], references: list[dict], min_words: int
) -> list[list[int]]:
    """Find factors of at least ``min_words`` per block, merging overlapping or adjacent spans."""
    sources = defaultdict(list)
    for reference in references:
        for block_id in reference["blocks"]:
            sources[block_id].append(reference["words"])
    spans: list[list[int]] = []
    for block_id in sorted(sources):
        reference = SuffixAutomaton(map(bytes.split, sources[block_id]))
        offset = block_id * BLOCK_WORDS
        for start, end in reference.long_factors(
            _get_block_words(words, block_id, min_words), min_words
        ):
            if spans and offset + start <= spans[-1][1]:
                spans[-1][1] = offset + end
            else:
                spans.append([offset + start, offset + end])
    return spans


def _remove_spans(data: bytes, spans: list[list[int]]) -> bytes:
    codes = np.frombuffer(b" " + data, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(data)
    )
    offsets = [0, *word_starts[np.ravel(spans)].tolist(), len(data)]
    kept_bytes = b"".join(
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return kept_bytes.rstrip() if offsets[-2] == len(data) else kept_bytes
