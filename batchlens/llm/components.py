"""Connected components of an edge list, using randomised contraction (Bögeholz et al., 2020)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from batchlens.runtime import materialize
from batchlens.sources.scratch import scratch_tables

_EDGES_PER_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another in ``edges`` (``a``, ``b``).

    ``component`` is an arbitrary representative node. Each iteration maps every node to the
    lowest-ranked of itself and its neighbours under a new pseudo-random ordering. This shrinks even
    a path graph by a constant factor, so the number of iterations is logarithmic. High-degree nodes
    are partially aggregated before the shuffle, and the joins are plain equi-joins, so adaptive
    query execution can split skewed partitions.
    """
    spark = edges.sparkSession
    with scratch_tables(spark) as save:
        edges, contractions = materialize(_normalize_edges(edges)), []
        while num_edges := edges.count():
            # Write fewer files as the graph shrinks.
            num_partitions = max(
                num_edges // _EDGES_PER_FILE, spark.sparkContext.defaultParallelism
            )
            mapping = save(
                _find_min_rank_neighbours(edges, order=len(contractions)).coalesce(
                    num_partitions
                )
            )
            contractions.append((mapping, num_partitions))
            remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
                mapping.toDF("b", "new_b"), "b"
            )
            edges = save(
                _normalize_edges(
                    remapped.select("new_a", "new_b").toDF("a", "b")
                ).coalesce(num_partitions)
            )

        components = (contractions.pop()[0] if contractions else edges).toDF(
            "node", "component"
        )
        for mapping, num_partitions in reversed(contractions):
            joined = mapping.join(
                components.toDF("target", "component"), "target", "left"
            )
            component_col = coalesce("component", "target").alias("component")
            components = joined.select("node", component_col).coalesce(num_partitions)
        return materialize(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _find_min_rank_neighbours(edges: DataFrame, order: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(lit(order), endpoint) for endpoint in ("a", "b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("target"),
        least(rank_a, rank_b).alias("rank"),
    )
    return endpoints.groupBy("node").agg(min_by("target", "rank").alias("target"))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` in place, using a task-local union-find.

    ``roots`` maps each element to the smallest member of its set. Emitting one edge from each
    element to its root yields the same components as emitting all pairs.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        a, b = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
