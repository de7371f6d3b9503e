"""Test embedding deduplication against the full cosine similarity matrix."""

from __future__ import annotations

import numpy as np
import pytest

from batchlens.llm.embedding_dedup import (
    CollisionSearchConfig,
    count_collisions,
    find_embedding_groups,
)
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpus import table
from tests.support import assert_same_rows, rows_of


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    direction = rng.standard_normal(vectors.shape)
    direction = unit(
        direction - (direction * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * direction


def test_collision_count_equals_projections_within_window():
    rng = np.random.default_rng(0)
    for size in (1, 255, 256, 300):
        queries = rng.standard_normal((20, 9))
        points = rng.standard_normal((size, 9))
        expected = (np.abs(queries[:, None] - points) <= 0.8).sum(axis=2)
        assert (count_collisions(queries, points, 0.8) == expected).all()


def test_collision_threshold_prunes_nearly_all_distant_pairs():
    config = CollisionSearchConfig()
    rng = np.random.default_rng(1)
    projections = unit(rng.standard_normal((600, 64))) @ config.directions(
        64, config.projections, 0
    )
    counts = count_collisions(projections[:300], projections[300:], config.half_window)
    assert (counts >= config.min_collisions).mean() < 0.01


@pytest.mark.parametrize(("cosine", "links"), [(0.9301, 1), (0.9299, 0)])
def test_links_pairs_only_above_similarity_threshold(spark, cosine, links):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.standard_normal((1500, 64)))
    vectors = np.vstack([base_vectors, rotate_vectors(base_vectors, cosine, rng)])
    df = table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        "embeddings",
    )
    link_counts = np.array(
        [n_links for _, n_links, _, _ in rows_of(find_embedding_groups(df))]
    )
    assert link_counts.max() == links
    assert (link_counts == links).mean() >= 0.998


def test_groups_clusters_chains_and_duplicates_in_oversized_cells(strained_spark):
    rng = np.random.default_rng(3)
    centres = unit(rng.standard_normal((100, 16)))
    chain = [centres[1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.95, rng))
    cluster = rotate_vectors(np.tile(centres[0], (200, 1)), 0.965, rng)
    vectors = np.vstack(
        [centres, chain, cluster, cluster[:20], 3 * centres[:9]]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 5 == 0) * 1
    ids = rng.permutation(len(vectors)).tolist()

    unit_vectors = unit(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = smallest_reachable(ids, np.argwhere(adjacency))
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (i, n, min_id, i == min_id) for i, n, min_id in zip(ids, degrees, components)
    ]
    df = table(
        strained_spark, zip(ids, vectors.tolist(), labels.tolist()), "embeddings"
    )
    config = CollisionSearchConfig(recall=1 - 1e-8, cell_rows=24)
    assert_same_rows(find_embedding_groups(df, config), expected)


@pytest.mark.parametrize("tables_at_once", [3, 100])
def test_counts_each_link_once_regardless_of_tables_per_pass(spark, tables_at_once):
    rng = np.random.default_rng(4)
    vectors = rotate_vectors(
        np.repeat(unit(rng.standard_normal((42, 32))), 5, axis=0), 0.99, rng
    )
    # The smaller label group needs fewer hash tables, so the final passes skip it.
    rows = [(i, vector, int(i < 10)) for i, vector in enumerate(vectors.tolist())]
    config = CollisionSearchConfig(cell_rows=32, tables_at_once=tables_at_once)
    expected = [(i, 4, i - i % 5, i % 5 == 0) for i in range(len(rows))]
    assert_same_rows(
        find_embedding_groups(table(spark, rows, "embeddings"), config), expected
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(2 * invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(i, 0, i, True) for i, _, _ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (None, [1e-30, 2e-30], 1),
        (None, None, 1),
    ]
    linked = [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
        (None, 0, None, False),
    ]
    assert_same_rows(
        find_embedding_groups(table(spark, rows, "embeddings")), singletons + linked
    )
