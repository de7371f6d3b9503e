"""Near-duplicate document detection using SimHash and covering LSH (Pagh, 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
    to_json,
)

from batchlens.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_to_numpy,
    get_list_offsets,
    offsets_to_row_indices,
)
from batchlens.llm.components import connected_components, merge_roots
from batchlens.llm.tables import document_key, with_document_key
from batchlens.llm.text import map_texts, split_on_whitespace, sanitize_text, xxh64
from batchlens.runtime import broadcast_if_small, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET = 1024
HASH_SEED = 42

_BUCKET_KEY = ["mask", "key"]


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles. A text with fewer than ``shingle_words`` words is
    treated as a single shingle; a text with no words has fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, width=shingle_words), "long", sanitize_text()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Empty texts match each other. Rows with duplicate ids are fingerprinted independently.
    """
    hashed, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, max_bucket
    )
    component_id = col("leader.doc_id").alias("component_id")
    return hashed.join(groups, "fingerprint").select(
        "document.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content,
    so the result is deterministic.
    """
    _, groups = _group_by_fingerprint(docs, shingle_words, max_distance, max_bucket)
    canonical_keys = groups.where("leads").select(col("leader").alias("document"))
    other_columns = to_json(col("row").withField("text", lit("")))
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(other_columns)
    )
    distinct = (
        with_document_key(docs).withColumn("copy", row_number).where(col("copy") == 1)
    )
    return distinct.join(canonical_keys, "document", "left_semi").select("row.*")


def build_covering_masks(bits: list[int], radius: int) -> list[int]:
    """Build masks over ``bits`` such that, for any ``radius`` bits, some mask excludes them all.

    Each bit is assigned a non-zero vector in GF(2)^(radius + 1). Each non-zero vector defines a
    mask of the bits whose vectors have an odd dot product with it. Any ``radius`` vectors span a
    proper subspace, so some non-zero vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    labels = [vectors[index % len(vectors)] for index in range(len(bits))]
    return [
        sum(
            1 << bit
            for bit, label in zip(bits, labels)
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_hamming_edges(
    df: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values within ``radius`` bits.

    The edges give the same connected components as the full set of matching pairs.

    Matching fingerprints agree under some covering mask, so they share a bucket. A bucket with more
    than ``max_bucket`` members is split using covering masks over its unmasked bits. This loses no
    pairs and terminates after a few levels, because each level halves the unmasked bits. A bucket
    emits at most one edge per member.
    """
    if max_bucket < 2**radius:
        raise ValueError(f"max_bucket must be at least {2**radius}")
    initial_masks = array(*(lit(mask).cast("long") for mask in _refine_mask(0, radius)))
    entries = df.select("fingerprint", explode(initial_masks).alias("mask"))
    buckets = []
    while True:
        entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        sizes = entries.groupBy(*_BUCKET_KEY).count()
        hot_keys = broadcast_if_small(
            sizes.where(col("count") > max_bucket).select(*_BUCKET_KEY)
        )
        small_buckets = entries.join(hot_keys, _BUCKET_KEY, "left_anti").groupBy(
            *_BUCKET_KEY
        )
        buckets.append(small_buckets.agg(collect_list("fingerprint").alias("members")))

        masks = [row.mask for row in hot_keys.select("mask").distinct().collect()]
        if not masks:
            break
        refined = pa.table(
            {"mask": masks, "finer": [_refine_mask(mask, radius) for mask in masks]}
        )
        entries = materialize(
            entries.join(hot_keys, _BUCKET_KEY, "left_semi")
            .join(broadcast(df.sparkSession.createDataFrame(refined)), "mask")
            .select("fingerprint", explode("finer").alias("mask"))
            .distinct()
        )

    candidates = (
        reduce(DataFrame.union, buckets).where(size("members") > 1).select("members")
    )
    return candidates.mapInArrow(
        partial(_find_bucket_edges, radius=radius), "a long, b long"
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and the canonical document for each distinct fingerprint."""
    hashed = materialize(
        docs.select(document_key(), simhash(shingle_words).alias("fingerprint"))
    )
    rank = struct(col("document.doc_id").isNull().alias("lacks_id"), "document")
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min(rank).alias("rank")))
    components = connected_components(
        find_hamming_edges(distinct, max_distance, max_bucket)
    )
    members = distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    min_ranks = members.groupBy("component").agg(F.min("rank").alias("first"))
    rank_lookup = components.join(
        materialize(min_ranks), "component"
    ).withColumnRenamed("node", "fingerprint")
    min_rank = coalesce("first", "rank")
    groups = distinct.join(rank_lookup, "fingerprint", "left").select(
        "fingerprint",
        min_rank["document"].alias("leader"),
        (min_rank == col("rank")).alias("leads"),
    )
    return hashed, materialize(groups)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each covering mask over its unset bits, returning signed integers."""
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    refined = {
        mask % 2**64 | submask for submask in build_covering_masks(free_bits, radius)
    }
    return np.array(sorted(refined), np.uint64).view(np.int64).tolist()


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = flatten_to_numpy(batch["members"])
        offsets = get_list_offsets(batch["members"])
        ends = np.repeat(offsets[1:], np.diff(offsets))
        left = np.arange(len(members))
        roots = np.arange(len(members))
        for gap in count(1):
            left = left[left + gap < ends[left]]
            if not len(left):
                break
            differing_bits = (members[left] ^ members[left + gap]).view(np.uint64)
            matches = left[np.bitwise_count(differing_bits) <= radius]
            merge_roots(roots, matches, matches + gap)
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch({"a": members[roots[non_roots]], "b": members[non_roots]})


def _compute_fingerprints(batch: pa.RecordBatch, width: int) -> pa.Array:
    words, offsets = split_on_whitespace(
        pc.ascii_lower(batch["text"]).cast(pa.string())
    )
    word_counts = np.diff(offsets)
    fingerprints = np.zeros(len(batch), np.uint64)

    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < width))
    fingerprints[short_rows] = xxh64(
        pc.binary_join(to_list_array(words, offsets).take(short_rows), " "), HASH_SEED
    )

    long_rows = np.flatnonzero(word_counts >= width)
    if len(long_rows):
        n_shingles = len(words) - width + 1
        shifted = [words.slice(shift, n_shingles) for shift in range(width)]
        row_indices = offsets_to_row_indices(offsets)
        hashes = xxh64(pc.binary_join_element_wise(*shifted, " "), HASH_SEED)
        hashes = hashes[row_indices[:n_shingles] == row_indices[width - 1 :]]
        fingerprints[long_rows] = _majority_bits(
            hashes, word_counts[long_rows] - width + 1
        )
    return pa.array(fingerprints.view(np.int64))


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each row's hashes, counting two bits per pass."""
    starts = sizes_to_offsets(sizes)[:-1]
    majority = np.zeros(len(sizes), np.uint64)
    for bit in np.arange(32, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1 << 32 | 1), starts)
        is_majority = bit_counts.view(np.uint32).reshape(-1, 2) > sizes[:, None] // 2
        majority |= is_majority.astype(np.uint32).view(np.uint64).ravel() << bit
    return majority
