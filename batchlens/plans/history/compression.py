"""Lossy compression of the sensor history: linear interpolation approximates dropped readings."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from batchlens.functions.clock import MINUTE, seconds_between, add_seconds
from batchlens.functions.columns import integer_divide
from batchlens.functions.naming import lookup_by_sensor_type, get_sensor_type
from batchlens.operators.cultivation import finite_readings
from batchlens.operators.ordered import SlicedSeries, max_of, row_count
from batchlens.operators.twins import select_sensors
from batchlens.plant import SENSORS
from batchlens.runtime import materialize, repartition_by_keys
from batchlens.schemas import READINGS, SERIES_KEY, Table
from batchlens.sources.store import TableStore

MAX_ERROR = {"temp": 0.25, "ph": 0.05}
# A gap longer than this starts a new session. Interpolation never spans sessions.
MAX_STEP_SECONDS = 10 * MINUTE
# Sessions are split into chunks of at most this many readings.
READINGS_PER_CHUNK = 2048

ARCHIVED_READINGS = Table("archived_readings", READINGS.ddl, time_column="ts")

_STEPS_PER_BLOCK = 32


def thin_readings(
    readings: DataFrame, max_error: Mapping[str, float] = MAX_ERROR
) -> DataFrame:
    """Keep the fewest finite readings per chunk that approximate it within ``max_error``.

    Chunks are assigned by position within a session, so the result is independent of
    configuration and day boundaries.
    """

    @pandas_udf("array<int>")
    def simplify_udf(
        seconds: pd.Series, values: pd.Series, tolerances: pd.Series
    ) -> pd.Series:
        return pd.Series(map(_simplify_curve, seconds, values, tolerances))

    tolerance = lookup_by_sensor_type(max_error, get_sensor_type())
    chunk_key = [*SERIES_KEY, "opened", "piece"]
    return (
        repartition_by_keys(
            _assign_chunks(finite_readings(select_sensors(readings, *SENSORS))),
            *chunk_key,
        )
        .groupBy(*chunk_key)
        .agg(sort_array(collect_list(struct("ts", "seconds", "value"))).alias("points"))
        .withColumn(
            "kept", explode(simplify_udf("points.seconds", "points.value", tolerance))
        )
        .select(*SERIES_KEY, get("points", "kept").alias("point"))
        .select(*SERIES_KEY, "point.ts", "point.value")
    )


def _assign_chunks(readings: DataFrame) -> DataFrame:
    """Add the session start (``opened``), elapsed ``seconds`` and chunk index (``piece``)."""
    numbered = SlicedSeries.by_time(readings, SERIES_KEY, "ts").with_preceding(
        place=row_count(), previous=max_of("ts")
    )
    is_new_session = coalesce(
        col("ts") > add_seconds("previous", MAX_STEP_SECONDS), lit(True)
    )
    start_marker = when(is_new_session, struct("place", "ts"))
    session_start = coalesce(start_marker, "first")
    return (
        SlicedSeries.by_time(materialize(numbered.result()), SERIES_KEY, "ts")
        .with_preceding(first=max_of(start_marker))
        .result()
        .select(
            *READINGS.schema.names,
            session_start["ts"].alias("opened"),
            seconds_between(session_start["ts"], "ts").alias("seconds"),
            integer_divide(
                col("place") - session_start["place"], READINGS_PER_CHUNK
            ).alias("piece"),
        )
    )


def _simplify_curve(
    seconds: np.ndarray, values: np.ndarray, error: float
) -> np.ndarray:
    """Return the indices of a shortest path from first to last point, by breadth-first search."""
    reachable = _reachability_matrix(seconds, values, error)
    visited = np.arange(len(values)) == 0
    levels = [np.array([0])]
    while not visited[-1]:
        frontier = reachable[levels[-1]].any(axis=0) & ~visited
        visited |= frontier
        levels.append(np.flatnonzero(frontier))
    path = [len(values) - 1]
    for level in reversed(levels[:-1]):
        path.append(level[reachable[level, path[-1]].argmax()])
    return np.array(path[::-1], np.int32)


def _reachability_matrix(
    seconds: np.ndarray, values: np.ndarray, error: float
) -> np.ndarray:
    """Mark the point pairs whose connecting line is within ``error`` of all intermediate points.

    Each intermediate point narrows the range of feasible slopes. The scan is vectorised over all
    start points, and a start point is dropped once its range is empty.
    """
    size = len(values)
    reachable = np.eye(size, size + _STEPS_PER_BLOCK, k=1, dtype=bool)
    starts = np.arange(size - 1)[:, None]
    offsets = np.arange(1, _STEPS_PER_BLOCK + 1)
    min_slope, max_slope = -np.inf, np.inf
    while len(starts):
        ends = np.minimum(starts + offsets, size - 1)
        dt = seconds[ends] - seconds[starts]
        dy = values[ends] - values[starts]
        min_slope = np.maximum(
            min_slope, np.maximum.accumulate((dy - error) / dt, axis=1)
        )
        max_slope = np.minimum(
            max_slope, np.minimum.accumulate((dy + error) / dt, axis=1)
        )
        reachable[starts, starts + offsets] |= (min_slope <= dy / dt) & (
            dy / dt <= max_slope
        )
        is_active = (min_slope[:, -1] <= max_slope[:, -1]) & (ends[:, -1] < size - 1)
        starts = starts[is_active]
        min_slope = min_slope[is_active, -1:]
        max_slope = max_slope[is_active, -1:]
        offsets = offsets + _STEPS_PER_BLOCK
    return reachable[:, :size]


def compress_readings(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the compressed history to an archive table and return it.

    Interpolating the archive restores temperatures within 0.25 degrees and pH within 0.05. The
    readings on both sides of every outage are kept, so no segment spans an outage.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    return store.save(ARCHIVED_READINGS, thin_readings(store.read(READINGS)))
