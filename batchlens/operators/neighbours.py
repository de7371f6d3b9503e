"""Approximate nearest neighbours in low dimensions, with cost linear in the number of points.

Points are sorted along a Z-order curve and split into equal-sized blocks, and each block is searched
independently. A single curve can separate nearby points, so the search runs on several randomly
rotated and shifted curves and keeps the closest candidates overall. Blocks are assigned by rank
rather than by position, so dense clusters cannot skew the block sizes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    lit,
    pandas_udf,
    row_number,
    sqrt,
)

from batchlens.functions.columns import integer_divide
from batchlens.operators.ordered import SlicedSeries, row_count
from batchlens.runtime import repartition_by_keys

BLOCK_SIZE = 1024
MIN_BLOCKS = 4
CURVES = 8

_LEVELS = 32


def find_nearest_neighbours(
    points: DataFrame, k: int, block_size: int = BLOCK_SIZE, num_curves: int = CURVES
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each point.

    Takes the columns ``id`` and ``point`` (an array), and returns ``id``, ``rank``, ``neighbour``
    and ``distance``.
    """
    if block_size <= k:
        raise ValueError("a block must hold a point and its neighbours")
    norm = sqrt(aggregate("point", lit(0.0), lambda acc, x: acc + x * x))
    num_points, radius = points.agg(count("*"), F.max(norm)).first()
    # Cap the block count so that each block holds a point and its k neighbours.
    num_blocks = max(
        min(max(num_points // block_size, MIN_BLOCKS), num_points // (k + 1)), 1
    )
    blocks = _partition_into_blocks(
        points, max(num_points, 1), radius or 1.0, num_blocks, num_curves
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, k)

    id_type = points.schema["id"].dataType.simpleString()
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour")
    return (
        repartition_by_keys(blocks, "curve", "block")
        .select("curve", "block", col("id").cast(id_type), "point")
        .groupBy("curve", "block")
        .applyInArrow(search, f"id {id_type}, neighbour {id_type}, distance double")
        .repartition("id")
        .dropDuplicates(["id", "neighbour"])
        .select(
            "id",
            row_number().over(distance_window).alias("rank"),
            "neighbour",
            "distance",
        )
        .where(col("rank") <= k)
    )


def _partition_into_blocks(
    points: DataFrame, num_points: int, radius: float, num_blocks: int, num_curves: int
) -> DataFrame:
    encoded_points = points.withColumn(
        "curve", explode(lit(list(range(num_curves))))
    ).withColumn("place", _curve_position(radius))
    return (
        SlicedSeries.by_range(encoded_points, ["curve"], ["place", "id"])
        .with_preceding(position=row_count())
        .result()
        .withColumn("block", integer_divide(col("position") * num_blocks, num_points))
    )


def _curve_position(radius: float) -> Column:
    @pandas_udf("binary")
    def compute_z_values(points: pd.Series, curve_ids: pd.Series) -> pd.Series:
        z_values = pd.Series(index=points.index, dtype=object)
        for curve_id, group in points.groupby(curve_ids):
            z_values[group.index] = _encode_z_order(
                np.stack(group.to_numpy()) / radius, seed=curve_id
            )
        return z_values

    return compute_z_values("point", "curve")


def _encode_z_order(points: np.ndarray, seed: int) -> list[bytes]:
    """Return Z-order (Morton) codes for points in the unit ball, after a random rotation and shift."""
    rng = np.random.default_rng(seed)
    dimensions = points.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    normalized = (points @ rotation + rng.uniform(1, 3, dimensions)) / 4
    quantized = (normalized * 2**_LEVELS).astype(np.int64)
    bits = (quantized[:, None, :] >> np.arange(_LEVELS - 1, -1, -1)[None, :, None]) & 1
    return [row.tobytes() for row in np.packbits(bits.reshape(len(points), -1), axis=1)]


def _search_block(block: pa.Table, k: int) -> pa.Table:
    points = np.stack(block["point"].to_numpy())
    k = min(k, len(points) - 1)
    # Rank candidates with a matrix product for speed, then compute the returned distances directly.
    centred = points - points.mean(axis=0)
    scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(scores, np.inf)
    neighbour_indices = np.argpartition(scores, max(k - 1, 0), axis=1)[:, :k].ravel()
    query_indices = np.repeat(np.arange(len(points)), k)
    return pa.table(
        {
            "id": block["id"].take(query_indices),
            "neighbour": block["id"].take(neighbour_indices),
            "distance": np.linalg.norm(
                points[query_indices] - points[neighbour_indices], axis=1
            ),
        }
    )
