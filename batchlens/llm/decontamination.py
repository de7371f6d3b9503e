"""Detect and remove training documents contaminated with benchmark items.

Benchmark items are indexed with BM25, using word bigrams as terms. Each document passage is run as
a query, every item that reaches its score threshold becomes a candidate, and candidates are verified
by question and answer overlap. An item's threshold is a lower bound on the score of any passage that
leaks it, so retrieval prunes candidates without introducing false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    substr,
    when,
    xxhash64,
)

from batchlens.llm.arrays import sizes_to_offsets, hash_windows
from batchlens.llm.bm25 import BlockMaxIndex, Postings, build_bm25_postings
from batchlens.llm.tables import document_key, with_document_key
from batchlens.llm.text import TermSplitter, map_texts, sanitize_text
from batchlens.runtime import broadcast_if_small, materialize

# Number of words between passage starts. Each passage is two strides long.
PASSAGE_STRIDE = 64

INDEX_BYTES = 4 << 20

_ITEM_OVERHEAD_BYTES = 16
_LEAK_FIELDS = ("item_id", "bm25_score", "question_overlap", "answer_overlap")
_LEAK_TYPE = pa.struct(zip(_LEAK_FIELDS, [pa.int64(), *3 * [pa.float64()]]))
_LEAKS_DDL = (
    "array<struct<item_id: long, bm25_score: double, "
    "question_overlap: double, answer_overlap: double>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. Words are alphanumeric sequences, compared case-insensitively.

    An item word is *matched* if it is part of an n-gram of length ``match_words`` that also occurs
    in the text. A question or answer shorter than that must occur in full.

    An item has leaked if it shares an n-gram of length ``run_words`` with the text. It has also
    leaked if at least ``min_overlap`` of its question, or of the whole item, is matched and the
    question and answer have at least ``min_words`` matches combined, so a short question only counts
    together with its answer. Items shorter than ``min_words`` must match in full. Items shorter than
    ``match_words`` never match, because the overlap could be coincidental.
    """

    run_words: int = 13
    min_overlap: float = 0.7
    min_words: int = 8
    match_words: int = 4

    def __post_init__(self):
        if not 2 <= self.match_words <= self.run_words:
            raise ValueError("match_words must lie between 2 and run_words")

    def overlaps(self, item: list, question_length: int, text: list) -> tuple | None:
        """Return question and answer overlap ratios (None if empty), or None if there is no leak."""
        matched = np.zeros(len(item), bool)
        text_ngrams = set(_build_ngrams(text, self.match_words))
        for start, ngram in enumerate(_build_ngrams(item, self.match_words)):
            if ngram in text_ngrams:
                matched[start : start + self.match_words] = True
        parts = slice(question_length), slice(question_length, None)
        for part in parts:
            words = tuple(item[part])
            if 0 < len(words) < self.match_words and words in _build_ngrams(
                text, len(words)
            ):
                matched[part] = True

        num_matched = np.count_nonzero(matched)
        if num_matched < min(self.min_words, self.run_words, len(item)):
            return None
        question_overlap, answer_overlap = (
            float(matched[part].mean()) if item[part] else None for part in parts
        )
        meets_min_overlap = (
            max(question_overlap or 0, num_matched / len(item)) >= self.min_overlap
        )
        if meets_min_overlap and num_matched >= min(self.min_words, len(item)):
            return question_overlap, answer_overlap
        shared_ngrams = set(_build_ngrams(item, self.run_words)) & set(
            _build_ngrams(text, self.run_words)
        )
        return (question_overlap, answer_overlap) if shared_ngrams else None

    def fewest_pairs(self, question_length: int, answer_length: int) -> int:
        """Return a lower bound on the number of bigrams an item shares with a text that leaks it."""
        item_length = question_length + answer_length
        min_overlap_words = math.floor(
            self.min_overlap * (question_length or item_length)
        )
        min_matched = max(min(self.min_words, item_length), min_overlap_words)
        num_short_parts = sum(
            0 < length < self.match_words for length in (question_length, answer_length)
        )
        return max(
            1,
            min(
                self.run_words - 1,
                min_matched - min_matched // self.match_words - num_short_parts,
            ),
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule | None = None,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and a sorted ``leaks`` array for each row (empty for clean documents).

    ``items`` has the nullable columns ``item_id``, ``question`` and ``answer``. Each leak contains
    ``item_id``, ``bm25_score``, ``question_overlap`` and ``answer_overlap`` for the document's
    highest-scoring matching passage. Items are sized first, then indexed in shards of about
    ``index_bytes`` of text. Documents are scanned once per shard, and their text is never shuffled.

    Items are deduplicated. Rows with null or duplicate ids are each evaluated on their own text.
    """
    leaks = _scan_for_leaks(docs, items, rule, index_bytes).distinct()
    leaks_by_doc = leaks.groupBy("document").agg(
        sort_array(collect_list("leak")).alias("leaks")
    )
    joined = docs.select(document_key()).join(
        materialize(leaks_by_doc), "document", "left"
    )
    return joined.select("document.doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule | None = None,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, leaving the others unchanged."""
    contaminated = (
        _scan_for_leaks(docs, items, rule, index_bytes).select("document").distinct()
    )
    clean = with_document_key(docs).join(
        broadcast_if_small(contaminated), "document", "left_anti"
    )
    return clean.select("row.*")


def to_question_answer_items(benchmark: DataFrame) -> DataFrame:
    """Convert a table of ``item_id`` and ``text`` into question-answer items.

    The last sentence or line becomes the answer. If there is only one, it becomes the question and
    the answer is empty.
    """
    text = sanitize_text()
    prefix = regexp_extract(text, r"(?s)^.*(?:[.?!:]\s|\n)(?=\S)", 0)
    question = when(prefix == "", text).otherwise(prefix)
    answer = substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _scan_for_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule | None, index_bytes: int
) -> DataFrame:
    text_columns = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = materialize(
        items.select(col("item_id").cast("long"), *text_columns).distinct()
    )
    item_bytes = (
        octet_length("question") + octet_length("answer") + _ITEM_OVERHEAD_BYTES
    )
    num_shards = (items.agg(F.sum(item_bytes)).first()[0] or 0) // index_bytes + 1
    shard_results = []
    for shard in range(num_shards):
        shard_items = items.where(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard
        )
        finder = _LeakFinder(shard_items.toArrow(), rule or LeakRule())
        leaks = map_texts(finder.leaks_in, _LEAKS_DDL, sanitize_text())
        shard_results.append(
            materialize(docs.select(document_key(), explode(leaks).alias("leak")))
        )
    return reduce(DataFrame.union, shard_results)


class _LeakFinder:
    """BM25 index over one shard of items, plus their word hashes for verifying candidates."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule = rule
        self._splitter = TermSplitter(keep_marks=False)
        self._item_ids = items["item_id"].to_pylist()
        qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        self._words, offsets = self._hashed_words(
            [part for pair in qa_pairs for part in pair]
        )
        self._bounds = offsets[::2]
        self._part_sizes = np.diff(offsets).reshape(-1, 2)

        bigrams, item_indices, _ = hash_windows(self._words, self._bounds, 2)
        is_searchable = np.diff(self._bounds)[item_indices] >= rule.match_words
        postings = build_bm25_postings(
            bigrams[is_searchable], item_indices[is_searchable], len(items)
        )
        min_bigrams = np.array(
            [rule.fewest_pairs(*sizes) for sizes in self._part_sizes.tolist()], int
        )
        self._index = BlockMaxIndex(
            postings, _compute_score_lower_bounds(postings, min_bigrams)
        )

    def leaks_in(self, batch: pa.RecordBatch) -> pa.Array:
        words, offsets = self._hashed_words(batch["text"].to_pylist())
        bigrams, doc_indices, positions = hash_windows(words, offsets, 2)
        posting_list_ids = self._index.lists_of(bigrams)
        in_vocab = np.flatnonzero(posting_list_ids >= 0)
        # Passages are identified by start offset. Words past the first stride are in two passages.
        stride_starts = positions[in_vocab] // PASSAGE_STRIDE * PASSAGE_STRIDE
        passage_starts = offsets[doc_indices[in_vocab]] + [
            stride_starts,
            np.maximum(stride_starts - PASSAGE_STRIDE, 0),
        ]
        hits = self._index.search(
            passage_starts.ravel(), np.tile(posting_list_ids[in_vocab], 2)
        )

        leaks = [{} for _ in range(len(batch))]
        for passage_start, item, score in sorted(
            hits, key=lambda hit: (-round(hit[2], 6), hit[0])
        ):
            row = np.searchsorted(offsets, passage_start, side="right") - 1
            if item in leaks[row]:
                continue
            item_words = self._words[
                self._bounds[item] : self._bounds[item + 1]
            ].tolist()
            start = max(passage_start - len(item_words), offsets[row])
            end = min(
                passage_start + 2 * PASSAGE_STRIDE + len(item_words), offsets[row + 1]
            )
            context = words[start:end].tolist()
            if overlaps := self._rule.overlaps(
                item_words, self._part_sizes[item, 0], context
            ):
                leaks[row][item] = self._item_ids[item], round(score, 6), *overlaps
        return pa.array(
            [list(doc_leaks.values()) for doc_leaks in leaks], pa.list_(_LEAK_TYPE)
        )

    def _hashed_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = self._splitter.split([text.casefold() for text in texts])
        return words.hashes(), words.bounds


def _compute_score_lower_bounds(postings: Postings, counts: np.ndarray) -> np.ndarray:
    """Return each item's minimum BM25 score when ``counts`` of its term occurrences match."""
    items = np.repeat(postings.item, postings.frequency)
    weights = np.repeat(postings.score / postings.frequency, postings.frequency)
    weights = weights[np.lexsort((weights, items))]
    offsets = sizes_to_offsets(np.bincount(items, minlength=len(counts)))
    return np.array(
        [
            weights[start:end][:count].sum()
            for (start, end), count in zip(pairwise(offsets), counts)
        ]
    )


def _build_ngrams(words: list, length: int) -> list[tuple]:
    return list(zip(*(words[shift:] for shift in range(length))))
