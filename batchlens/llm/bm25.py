"""A BM25 index with batched search using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchlens.llm.arrays import offsets_to_row_indices, get_run_offsets

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

BLOCK_POSTINGS = 8

# An item matches at this fraction of its threshold, to tolerate floating-point rounding.
_NORMALIZED_THRESHOLD = 1 - 1e-6


class Postings(NamedTuple):
    """One posting per distinct (term, item) pair, sorted by term and item."""

    term: np.ndarray
    item: np.ndarray
    frequency: np.ndarray
    score: np.ndarray


def build_bm25_postings(
    terms: np.ndarray, items: np.ndarray, item_count: int
) -> Postings:
    """Build BM25-scored postings from occurrences of ``terms`` in ``items`` (zero-based ids)."""
    order = np.lexsort((items, terms))
    runs = get_run_offsets(terms[order], items[order])
    term = terms[order[runs[:-1]]]
    item = items[order[runs[:-1]]]
    term_freq = np.diff(runs)
    doc_freq = np.diff(get_run_offsets(term))
    idf = np.repeat(
        np.log1p((item_count - doc_freq + 0.5) / (doc_freq + 0.5)), doc_freq
    )
    relative_length = np.bincount(items)[item] * item_count / max(len(items), 1)
    tf_weight = term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * relative_length))
    return Postings(term, item, term_freq, idf * tf_weight)


class BlockMaxIndex:
    """Inverted index that retrieves all items whose query score meets a per-item threshold.

    Scores are normalized by those thresholds, so a single cutoff applies to all items.
    """

    def __init__(self, postings: Postings, thresholds: np.ndarray):
        list_offsets = get_run_offsets(postings.term)
        list_ids = offsets_to_row_indices(list_offsets)
        self._thresholds = thresholds
        self._past_items = len(thresholds)
        self._terms = pa.array(postings.term[list_offsets[:-1]])
        self._list_bounds = list_offsets
        self._items = postings.item
        self._keys = self._key(list_ids, postings.item)
        self._shares = postings.score / thresholds[postings.item]
        self._list_max = np.maximum.reduceat(self._shares, list_offsets[:-1])

        block_offsets = get_run_offsets(
            list_ids,
            (np.arange(len(list_ids)) - list_offsets[list_ids]) // BLOCK_POSTINGS,
        )
        # Append a sentinel block, outside any posting list, to keep searches in bounds.
        self._block_max = np.append(
            np.maximum.reduceat(self._shares, block_offsets[:-1]), 0
        )
        self._block_last_key = np.append(
            self._keys[block_offsets[1:] - 1], self._key(len(list_offsets), 0)
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 if the term is not indexed."""
        return pc.index_in(pa.array(terms), self._terms).fill_null(-1).to_numpy()

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return (query, item, BM25 score) for all hits, given each query's posting list ids.

        Duplicate (query, list) pairs count once. Each query has one cursor per posting list, and
        all queries advance in lockstep.
        """
        cursors = np.unique(queries * len(self._terms) + list_ids)
        query_ids, list_ids = np.divmod(cursors, max(len(self._terms), 1))
        pos, hits = self._list_bounds[list_ids], []
        while len(query_ids):
            query_ids, list_ids, pos, pivot = self._with_pivots(
                query_ids, list_ids, pos
            )
            if not len(query_ids):
                break
            offsets = get_run_offsets(query_ids)
            group = offsets_to_row_indices(offsets)
            pivots = pivot[offsets[:-1]]
            up_to_pivot = self._items[pos] <= pivot
            upper_bound, skip_to = self._block_bounds(
                list_ids, pos, pivot, up_to_pivot, offsets[:-1]
            )

            # Score the pivot only if the block-max bound meets the threshold; otherwise skip ahead.
            is_candidate = upper_bound >= _NORMALIZED_THRESHOLD
            to_score = np.flatnonzero(up_to_pivot & is_candidate[group])
            norm_scores = np.bincount(
                group[to_score],
                self._share(list_ids[to_score], pivot[to_score]),
                len(pivots),
            )
            matched = np.flatnonzero(norm_scores >= _NORMALIZED_THRESHOLD)
            scores = norm_scores[matched] * self._thresholds[pivots[matched]]
            hits += zip(
                query_ids[offsets[matched]].tolist(),
                pivots[matched].tolist(),
                scores.tolist(),
            )

            target = np.where(is_candidate, pivots + 1, skip_to)[group[up_to_pivot]]
            pos[up_to_pivot] = np.searchsorted(
                self._keys, self._key(list_ids[up_to_pivot], target)
            )
            is_active = pos < self._list_bounds[list_ids + 1]
            query_ids = query_ids[is_active]
            list_ids = list_ids[is_active]
            pos = pos[is_active]
        return hits

    def _key(self, prefix, item):
        return prefix * (self._past_items + 1) + item

    def _with_pivots(
        self, query_ids: np.ndarray, list_ids: np.ndarray, pos: np.ndarray
    ) -> tuple:
        """Return each cursor with its query's pivot, dropping queries that have no pivot.

        The pivot is the first item at which the cumulative list maxima reach the threshold.
        """
        order = np.argsort(self._key(query_ids, self._items[pos]))
        query_ids = query_ids[order]
        list_ids = list_ids[order]
        pos = pos[order]
        offsets = get_run_offsets(query_ids)
        maxima = self._list_max[list_ids]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        cumulative = np.cumsum(maxima)
        meets_threshold = (
            cumulative - np.repeat((cumulative - maxima)[starts], sizes)
            >= _NORMALIZED_THRESHOLD
        )
        pivots = np.minimum.reduceat(
            np.where(meets_threshold, self._items[pos], self._past_items), starts
        )
        pivot = np.repeat(pivots, sizes)
        has_pivot = pivot < self._past_items
        return (
            query_ids[has_pivot],
            list_ids[has_pivot],
            pos[has_pivot],
            pivot[has_pivot],
        )

    def _block_bounds(
        self, list_ids, pos, pivot, up_to_pivot, starts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's block-max bound at its pivot and the next item that may change it."""
        block = np.searchsorted(self._block_last_key, self._key(list_ids, pivot))
        last_item = self._block_last_key[block] - self._key(list_ids, 0)
        contributes = up_to_pivot & (last_item < self._past_items)
        upper_bound = np.add.reduceat(
            np.where(contributes, self._block_max[block], 0), starts
        )
        next_item = np.where(
            up_to_pivot, np.minimum(last_item + 1, self._past_items), self._items[pos]
        )
        return upper_bound, np.minimum.reduceat(next_item, starts)

    def _share(self, list_ids: np.ndarray, items: np.ndarray) -> np.ndarray:
        lookup_keys = self._key(list_ids, items)
        pos = np.minimum(np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1)
        return np.where(self._keys[pos] == lookup_keys, self._shares[pos], 0)
