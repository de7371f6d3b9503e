"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives each block the costs of labelling it boilerplate or content, which
become its source and sink edge capacities. Smoothness edges penalise different labels on blocks
that are adjacent or share a parent. The minimum cut is the lowest-cost labelling of the whole page,
so a two-word paragraph inside an article is kept, while a long sentence surrounded by menus is
dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, xxhash64

from batchlens.llm.html_blocks import (
    BOILERPLATE,
    CONTENT,
    FORM,
    HEADINGS,
    UNMARKED,
    Block,
    read_blocks,
)
from batchlens.llm.min_cut import find_min_cut_source_side
from batchlens.llm.network import sigmoid
from batchlens.llm.text import map_texts, sanitize_text

# Log odds of content per unit of each feature, before any fitting.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "doublings_of_length": 0.75,
    "link_share": -6.0,
    "ends_sentence": 1.0,
    "is_paragraph": 1.0,
    "is_heading": 1.0,
    "claims_copyright": -2.0,
}

# Log odds adjustments for each zone, and for unmarked blocks outside the marked content.
_ZONE_ODDS = {CONTENT: 6.0, BOILERPLATE: -16.0, FORM: -16.0}
_OUTSIDE_ODDS = -7.0

# Unmarked text is penalised unless it is at least this many times as long as the marked content.
_OUTSIDE_RATIO = 5

# Penalties for assigning different labels to adjacent blocks, and to blocks that share an element,
# parent or grandparent.
_ADJACENT_COST = 0.5
_SHARED_ANCESTOR_COSTS = (0.5, 1.2, 0.3)

# Scale factor that converts costs to integer capacities with a precision of 0.01.
_CAPACITY_UNIT = 100

# Strength of L2 regularisation towards the prior, to avoid overfitting to one site's template.
_PRIOR_STRENGTH = 0.5


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Whitespace within a block is collapsed to a single space, and blocks are joined with
    newlines. ``weights`` come from :func:`fit_block_weights` and default to ``PRIOR_WEIGHTS``.

    Malformed HTML is parsed on a best-effort basis. Null or empty pages, and pages with no content,
    produce an empty string. Null and duplicate ids and URLs pass through unchanged.
    """

    def extract(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in batch["text"].to_pylist()]
        )

    text = map_texts(extract, "string", sanitize_text("html"))
    return pages.select("page_id", "url", text.alias("text"))


def extract_page_text(html: str, weights: Sequence[float] | None = None) -> str:
    """Extract the main text from a single HTML page."""
    blocks = read_blocks(html)
    if not blocks:
        return ""
    content_chars, unmarked_chars = (
        sum(len(b.text) for b in blocks if b.zone == z) for z in (CONTENT, UNMARKED)
    )
    unmarked_bias = (
        _OUTSIDE_ODDS if _OUTSIDE_RATIO * content_chars > unmarked_chars else 0.0
    )
    logits = np.array([_extract_features(block) for block in blocks]) @ (
        weights or [*PRIOR_WEIGHTS.values()]
    )
    logits += [_ZONE_ODDS.get(block.zone, unmarked_bias) for block in blocks]
    costs = np.rint(_CAPACITY_UNIT * np.logaddexp(0, [logits, -logits])).astype(int)
    is_content = find_min_cut_source_side(
        *costs.tolist(), _build_smoothness_edges(blocks)
    )
    return "\n".join(block.text for block in compress(blocks, is_content))


def fit_block_weights(pages: DataFrame, max_pages: int = 2000) -> list[float]:
    """Fit the block classifier using semantic markup, such as ``<nav>``, as weak labels.

    The fitted weights help classify pages without such markup. Training samples the ``max_pages``
    page ids with the smallest hashes. Spark counts their blocks by feature vector, so at most a few
    thousand rows are collected. Weights are regularised towards ``PRIOR_WEIGHTS`` and equal the prior
    if there are no labelled blocks.
    """

    def extract_labelled_features(batch: pa.RecordBatch) -> pa.Array:
        rows = [
            [
                (*_extract_features(b), float(b.zone == CONTENT))
                for b in blocks
                if b.zone != UNMARKED
            ]
            for blocks in map(read_blocks, batch["text"].to_pylist())
        ]
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    sampled_ids = (
        pages.select("page_id").distinct().orderBy(xxhash64("page_id")).limit(max_pages)
    )
    blocks = map_texts(
        extract_labelled_features, "array<array<double>>", sanitize_text("html")
    )
    sample = pages.join(broadcast(sampled_ids), "page_id", "left_semi")
    block_counts = (
        sample.select(explode(blocks).alias("block")).groupBy("block").count().collect()
    )

    prior = np.array([*PRIOR_WEIGHTS.values()])
    training_data = np.array(sorted([*block, n] for block, n in block_counts)).reshape(
        -1, len(prior) + 2
    )
    features = training_data[:, :-2]
    labels = training_data[:, -2]
    counts = training_data[:, -1]
    sample_weights = counts / max(counts.sum(), 1)
    penalties = _PRIOR_STRENGTH * np.maximum(sample_weights @ features**2, 1)
    # Use an upper bound on the log loss Hessian so that updates cannot overshoot.
    hessian_bound = (features.T * sample_weights) @ features / 4 + np.diag(penalties)
    weights = prior.copy()
    for _ in range(100):
        gradient = features.T @ (
            sample_weights * (sigmoid(features @ weights) - labels)
        )
        weights -= np.linalg.solve(
            hessian_bound, gradient + penalties * (weights - prior)
        )
    return weights.tolist()


def _extract_features(block: Block) -> tuple[float, ...]:
    """Return the block's feature vector in ``PRIOR_WEIGHTS`` order."""
    return (
        1.0,
        float(min(math.floor(math.log2(len(block.text))), 10)),
        round(block.link_share, 1),
        float(block.text[-1] in '.!?…。"”'),
        float(block.tag in ("p", "blockquote", "pre")),
        float(block.tag in HEADINGS),
        float("©" in block.text),
    )


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to its predecessor and the last block sharing each ancestor."""
    last_by_ancestor: dict[tuple[int, int], int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, round(_CAPACITY_UNIT * _ADJACENT_COST)
        for ancestor, cost in zip(enumerate(block.ancestry), _SHARED_ANCESTOR_COSTS):
            if ancestor in last_by_ancestor:
                yield last_by_ancestor[ancestor], index, round(_CAPACITY_UNIT * cost)
            last_by_ancestor[ancestor] = index
