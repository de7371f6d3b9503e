"""Downsample time series to a chart's pixel width while preserving peaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from batchlens.functions.clock import MINUTE, period_index
from batchlens.functions.columns import integer_divide
from batchlens.runtime import broadcast_if_small, materialize


def downsample_m4(
    df: DataFrame, keys: Sequence[str], value_col: str, num_pixels: int
) -> DataFrame:
    """Return the first, last, minimum and maximum of ``value_col`` per series and pixel column (M4).

    A line through these four points covers the same pixels as a line through all points. ``date``
    must be truncated to the minute. Each series' time range is split evenly into ``num_pixels`` bins.
    """
    minute = period_index("date", MINUTE).alias("minute")
    points = materialize(df.select(*keys, "date", value_col, minute))
    time_ranges = points.groupBy(*keys).agg(
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute")
    )
    num_minutes = col("last_minute") - col("first_minute") + 1
    pixel = integer_divide(
        (col("minute") - col("first_minute")) * num_pixels, num_minutes
    )
    return (
        points.join(broadcast_if_small(time_ranges), list(keys))
        .groupBy(*keys, pixel.cast("int").alias("pixel"))
        .agg(
            count("*").alias("point_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            min_by(value_col, "date").alias(f"first_{value_col}"),
            max_by(value_col, "date").alias(f"last_{value_col}"),
            F.min(value_col).alias(f"min_{value_col}"),
            F.max(value_col).alias(f"max_{value_col}"),
        )
    )
