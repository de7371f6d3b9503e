"""Dynamic time warping (DTW) distance between the pH curves of a product's consecutive batches.

The DTW cost matrix is split into tiles of bounded size. Typical batches fit in a single tile. For a
phase that was never closed, the tiles are computed one anti-diagonal per pass, each from the
borders of its neighbours, so no task has to hold the whole curve in memory.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    element_at,
    first,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from batchlens.functions.clock import MINUTE, period_index
from batchlens.functions.columns import integer_divide
from batchlens.functions.naming import extract_product_code
from batchlens.operators.cultivation import get_production_readings
from batchlens.operators.ordered import SlicedSeries, last_row, row_count
from batchlens.operators.twins import select_sensors
from batchlens.runtime import materialize, repartition_by_keys
from batchlens.schemas import BATCH_KEY, READINGS
from batchlens.sources.store import TableStore

SLOT_SECONDS = 5 * MINUTE
TILE_POINTS = 16_384

_PREVIOUS_KEY = ["previous_unit_id", "previous_batch_id"]
_PAIR_KEY = [*BATCH_KEY, *_PREVIOUS_KEY, "last_row", "last_column"]


def distances_to_previous(
    batch_readings: DataFrame, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Compute the DTW distance from each batch to the previous batch of the same product.

    ``batch_readings`` holds one sensor's readings; a batch's curve is their five-minute means.
    """
    points = materialize(
        batch_readings.groupBy(
            *BATCH_KEY, period_index("ts", SLOT_SECONDS).alias("slot")
        ).agg(F.min("ts").alias("ts"), avg("value").alias("value"))
    )
    chunks = materialize(_split_curves(points, tile_points))
    row_chunks = chunks.toDF(*BATCH_KEY, "row", "down")
    column_chunks = chunks.toDF(*_PREVIOUS_KEY, "column", "across")
    null_border = lit(None).cast("array<double>")
    tiles = _pair_consecutive_batches(points, tile_points).withColumns(
        {"row": lit(0), "column": lit(0), "top": null_border, "left": null_border}
    )
    is_last_tile = (col("row") == col("last_row")) & (
        col("column") == col("last_column")
    )
    distance = element_at("bottom", -1).alias("distance")
    results = []
    while True:
        tiles = tiles.join(row_chunks, [*BATCH_KEY, "row"]).join(
            column_chunks, [*_PREVIOUS_KEY, "column"]
        )
        filled_tiles = materialize(
            repartition_by_keys(tiles, *BATCH_KEY, "row")
            .withColumn("borders", _fill_tiles("down", "across", "top", "left"))
            .select(*_PAIR_KEY, "row", "column", "borders.*")
        )
        results.append(
            filled_tiles.where(is_last_tile).select(
                *BATCH_KEY, *_PREVIOUS_KEY, distance
            )
        )
        if filled_tiles.where(~is_last_tile).isEmpty():
            return reduce(DataFrame.union, results)
        tiles = _next_diagonal(filled_tiles)


def _split_curves(points: DataFrame, tile_points: int) -> DataFrame:
    return (
        SlicedSeries.by_time(points, BATCH_KEY, "ts")
        .with_preceding(position=row_count())
        .result()
        .groupBy(*BATCH_KEY, integer_divide("position", tile_points).alias("piece"))
        .agg(
            sort_array(collect_list(struct("position", "value"))).value.alias("values")
        )
    )


def _pair_consecutive_batches(points: DataFrame, tile_points: int) -> DataFrame:
    order_by = ["first_ts", *BATCH_KEY]
    batches = points.groupBy(*BATCH_KEY, extract_product_code().alias("product")).agg(
        F.min("ts").alias("first_ts"),
        integer_divide(count("*") - 1, tile_points).alias("last_piece"),
    )
    return (
        SlicedSeries.by_range(batches, ["product"], order_by)
        .with_preceding(previous=last_row(*order_by, "last_piece"))
        .result()
        .where(col("previous").isNotNull())
        .select(
            *BATCH_KEY,
            "previous.unit_id",
            "previous.batch_id",
            "last_piece",
            "previous.last_piece",
        )
        .toDF(*_PAIR_KEY)
    )


def _next_diagonal(filled_tiles: DataFrame) -> DataFrame:
    row, column = col("row"), col("column")
    tiles_below = filled_tiles.withColumns({"row": row + 1, "top": col("bottom")})
    tiles_right = filled_tiles.withColumns({"column": column + 1, "left": col("right")})
    return (
        tiles_below.unionByName(tiles_right, allowMissingColumns=True)
        .where((row <= col("last_row")) & (column <= col("last_column")))
        .groupBy(*_PAIR_KEY, "row", "column")
        .agg(*(first(side, ignorenulls=True).alias(side) for side in ("top", "left")))
    )


def _fill_tiles(*columns: str) -> Column:
    @pandas_udf("bottom array<double>, right array<double>")
    def fill_udf(
        down: pd.Series, across: pd.Series, top: pd.Series, left: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(_fill_tile, down, across, top, left), columns=["bottom", "right"]
        )

    return fill_udf(*columns)


def _fill_tile(
    down: np.ndarray,
    across: np.ndarray,
    top: np.ndarray | None,
    left: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the minimum costs on a tile's bottom and right borders from its top and left.

    ``top`` and the bottom border start one cell before the tile's first column. Horizontal steps
    only add the current row's costs, so each row vectorises as a cumulative minimum. Tall tiles
    are transposed to reduce the number of loop iterations.
    """
    if top is None:
        top = np.full(len(across) + 1, np.inf)
        top[0] = 0.0 if left is None else np.inf
    if left is None:
        left = np.full(len(down), np.inf)
    if len(down) > len(across):
        right, bottom = _fill_tile(
            across, down, np.concatenate((top[:1], left)), top[1:]
        )
        return np.concatenate((left[-1:], bottom)), right[1:]
    min_costs, right = top, np.empty(len(down))
    for index, value in enumerate(down):
        prefix_sums = np.concatenate(([0.0], np.cumsum(np.abs(across - value))))
        entry_costs = np.minimum(min_costs[:-1], min_costs[1:]) - prefix_sums[:-1]
        min_costs = prefix_sums + np.minimum.accumulate(
            np.concatenate(([left[index]], entry_costs))
        )
        right[index] = min_costs[-1]
    return min_costs, right


def batch_warping_distance(
    spark: SparkSession, table_dir: str, sensor: str = "ph1"
) -> DataFrame:
    """Return each batch's DTW distance to its predecessor, allowing for different growth rates.

    ``distance`` sums the absolute differences along the optimal warping path, with no band
    constraint or normalisation. A product's first batch has no row.
    """
    store = TableStore(spark, table_dir)
    readings = select_sensors(store.read(READINGS), sensor)
    return distances_to_previous(get_production_readings(store, readings))
