"""Word vectors trained by random indexing (Kanerva et al., 2000), with per-document pooling.

Each word has a fixed sparse *index vector* with a few +1 and -1 entries. Its *context vector* is
the sum of the index vectors of its neighbours across the corpus, so words in similar contexts get
similar vectors. Words are hashed to a fixed number of slots, which bounds the model size regardless
of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from batchlens.llm.arrays import (
    to_list_array,
    flatten_to_numpy,
    offsets_to_row_indices,
    splitmix64,
)
from batchlens.llm.text import TermSplitter, slice_batches, sanitize_text

_NONZEROS_PER_INDEX_VECTOR = 4

# Number of slots packed into each row when shuffling partial sums.
_SLOTS_PER_ROW = 32

# Smoothing prior: pooling adds this many zero vectors so that short texts don't get extreme values.
_PRIOR_WORDS = 5
_NUM_SUMMARY_FEATURES = 5
_DIMENSION_EMPHASIS = 0.25


class WordVectors:
    """Hashed word embeddings, with one unit vector per slot.

    Words are case-sensitive, and a run of punctuation such as ``###`` counts as a word.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._splitter = TermSplitter(keep_marks=True)

    def of(self, word: str) -> np.ndarray:
        return self.vectors[
            _hash_words_to_slots(self._splitter, [word], len(self.vectors))[0][0]
        ]

    @property
    def emphasis(self) -> np.ndarray:
        """Initial feature weights, set so the many vector features don't dominate the summary ones."""
        return np.repeat(
            [_DIMENSION_EMPHASIS, 1.0],
            [2 * self.vectors.shape[1], _NUM_SUMMARY_FEATURES],
        )

    def pool(self, texts: list[str]) -> np.ndarray:
        """Pool each text's word vectors into their mean, standard deviation and five summary features.

        The summary features are the norm of the mean, the log word count, the relative frequency of
        the most common word, the fraction of words that repeat any earlier word, and the fraction
        that repeat the previous word.
        """
        num_slots, dimensions = self.vectors.shape
        slots, offsets = _hash_words_to_slots(self._splitter, texts, num_slots)
        keys = offsets_to_row_indices(offsets) * num_slots + slots
        adjacent_repeats = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] // num_slots, minlength=len(texts)
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        slots = unique_keys % num_slots
        counts = counts.astype(np.float32)
        ranges = pairwise(
            np.searchsorted(unique_keys, np.arange(len(texts) + 1) * num_slots).tolist()
        )

        pooled = np.zeros((len(texts), len(self.emphasis)), np.float32)
        for row, n_words, n_repeats, (start, end) in zip(
            pooled, np.diff(offsets).tolist(), adjacent_repeats, ranges
        ):
            total = n_words + _PRIOR_WORDS
            weights = counts[start:end] / total
            vectors = self.vectors.take(slots[start:end], axis=0)
            mean = row[:dimensions] = weights @ vectors
            row[dimensions:-_NUM_SUMMARY_FEATURES] = np.sqrt(
                np.maximum(weights @ vectors**2 - mean**2, 0)
            )
            repetition = (
                weights.max(initial=0),
                (n_words - len(weights)) / total,
                n_repeats / total,
            )
            row[-_NUM_SUMMARY_FEATURES:] = (
                np.sqrt(mean @ mean),
                np.log1p(n_words),
                *repetition,
            )
        return pooled


def learn_word_vectors(
    docs: DataFrame, slots: int = 1 << 15, dimensions: int = 64, window_size: int = 2
) -> WordVectors:
    """Train word vectors by summing the index vectors of neighbours within ``window_size`` words.

    Each task accumulates a ``slots`` by ``dimensions`` matrix of partial sums, and these are merged
    in a shuffle. The sums are integers, so the result doesn't depend on the partitioning. Only the
    final matrix is collected to the driver.
    """
    if slots % _SLOTS_PER_ROW:
        raise ValueError(f"slots must be a multiple of {_SLOTS_PER_ROW}")
    shape = slots // _SLOTS_PER_ROW, _SLOTS_PER_ROW * dimensions

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = TermSplitter(keep_marks=True)
        sums = np.zeros(slots * dimensions, np.int64)
        entries = _build_index_entries(slots, dimensions)
        for batch in slice_batches(batches):
            word_slots, offsets = _hash_words_to_slots(
                splitter, batch["text"].to_pylist(), slots
            )
            doc_indices = offsets_to_row_indices(offsets)
            for distance in range(1, window_size + 1):
                same_doc = doc_indices[distance:] == doc_indices[:-distance]
                left = word_slots[:-distance][same_doc]
                right = word_slots[distance:][same_doc]
                for targets, neighbours in ((left, right), (right, left)):
                    row_offsets = targets * dimensions
                    for columns, sign in entries:
                        np.add.at(sums, row_offsets + columns[neighbours], sign)
        yield _to_sparse_batch(sums.reshape(shape))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _to_sparse_batch(_to_dense_table(batches, shape))

    schema = "row long, sums array<long>"
    partial_sums = docs.select(sanitize_text()).mapInArrow(compute_partial_sums, schema)
    sums = (
        partial_sums.repartition("row").mapInArrow(merge_partial_sums, schema).toArrow()
    )
    contexts = (
        _to_dense_table(sums.to_batches(), shape)
        .reshape(slots, dimensions)
        .astype(np.float32)
    )

    # Frequent words bias all context vectors in the same direction, so project that component out.
    common_direction = _normalize_vectors(contexts.sum(axis=0))
    vectors = _normalize_vectors(
        contexts - np.outer(contexts @ common_direction, common_direction)
    )
    # Add each word's own index vector to distinguish words with identical contexts.
    for columns, sign in _build_index_entries(slots, dimensions):
        vectors[np.arange(slots), columns] += sign / np.sqrt(_NONZEROS_PER_INDEX_VECTOR)
    return WordVectors(_normalize_vectors(vectors))


def _hash_words_to_slots(
    splitter: TermSplitter, texts: list[str], slots: int
) -> tuple[np.ndarray, np.ndarray]:
    words = splitter.split(texts)
    return (words.hashes() % np.uint64(slots)).astype(np.int64), words.bounds


def _build_index_entries(slots: int, dimensions: int) -> list[tuple[np.ndarray, int]]:
    """Return a (column index per slot, sign) pair for each non-zero entry of the index vectors."""
    columns = splitmix64(np.arange(_NONZEROS_PER_INDEX_VECTOR * slots)) % np.uint64(
        dimensions
    )
    columns = columns.astype(np.int32).reshape(_NONZEROS_PER_INDEX_VECTOR, slots)
    return [(slot_columns, (-1) ** i) for i, slot_columns in enumerate(columns)]


def _to_sparse_batch(table: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(table.any(axis=1))
    offsets = np.arange(len(nonzero_rows) + 1) * table.shape[1]
    return pa.record_batch(
        {
            "row": nonzero_rows,
            "sums": to_list_array(table[nonzero_rows].ravel(), offsets),
        }
    )


def _to_dense_table(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    table = np.zeros(shape, np.int64)
    for batch in batches:
        for row, sums in zip(
            batch["row"].to_numpy(),
            flatten_to_numpy(batch["sums"]).reshape(-1, shape[1]),
        ):
            table[row] += sums
    return table


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
