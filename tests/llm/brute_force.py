"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles if shingle]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_pairs(fingerprints: list[int], radius: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)


def repeated_words(
    docs: list[tuple[int | None, str | None]], width: int
) -> list[set[int]]:
    """Return each row's word positions covered by an n-gram that also occurs under a smaller id."""
    ngrams_by_row, min_doc_id = [], {}
    for doc_id, text in docs:
        words = WORD.findall(text or "") if doc_id is not None else []
        ngrams_by_row.append(
            [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        )
        for ngram in ngrams_by_row[-1]:
            min_doc_id[ngram] = min(min_doc_id.get(ngram, doc_id), doc_id)
    return [
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if min_doc_id[ngram] < doc_id
            for k in range(width)
        }
        for (doc_id, _), ngrams in zip(docs, ngrams_by_row)
    ]
