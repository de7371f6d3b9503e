"""Resampling of sensor series to minute, hourly and daily grains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    try_divide,
    when,
)

from batchlens.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    period_window,
    seconds_between,
    add_seconds,
)
from batchlens.functions.columns import clamp, finite_or_null
from batchlens.operators.cultivation import finite_readings
from batchlens.operators.ordered import IS_OWN_SLICE, slice_window, slice_with_overlap
from batchlens.operators.twins import compute_minute_means, select_sensors
from batchlens.plant import SENSOR_TYPES, SENSORS, twins_of
from batchlens.schemas import READINGS, SERIES_KEY, Table
from batchlens.sources.store import TableStore, read_table

MAX_BRIDGE_SECONDS = 10 * MINUTE

MINUTE_READINGS = Table(
    "minute_readings",
    "unit_id bigint, date timestamp_ntz, temp1 double, temp2 double, ph1 double, ph2 double, "
    "temp_difference double, ph_difference double, reading_count bigint",
    time_column="date",
)
_ROLLUP_DDL = (
    "unit_id bigint, sensor string, period_start timestamp_ntz, reading_count bigint, "
    "missing_count bigint, min_value double, max_value double, mean_value double, "
    "closing_value double, value_sum double"
)
HOURLY_READINGS = Table("hourly_readings", _ROLLUP_DDL, time_column="period_start")
DAILY_READINGS = Table("daily_readings", _ROLLUP_DDL)


def pivot_sensors(readings: DataFrame) -> DataFrame:
    """Pivot to one row per unit and minute, with four sensor means and both twin differences."""
    differences = {
        f"{name}_difference": col(twins_of(name)[1]) - col(twins_of(name)[0])
        for name in SENSOR_TYPES
    }
    means = compute_minute_means(select_sensors(readings, *SENSORS))
    return MINUTE_READINGS.conform(means.withColumns(differences))


def as_rollup(readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-reading aggregate that ``roll_up`` can merge."""
    finite_value = finite_or_null("value")
    return readings.select(
        *SERIES_KEY,
        col("ts").alias("period_start"),
        lit(1).alias("reading_count"),
        finite_value.isNull().cast("int").alias("missing_count"),
        *(
            finite_value.alias(name)
            for name in ("min_value", "max_value", "closing_value", "value_sum")
        ),
    )


def roll_up(aggregates: DataFrame, period_seconds: int) -> DataFrame:
    """Roll up aggregates to a coarser time grain."""
    finite_count = F.sum("reading_count") - F.sum("missing_count")
    closing_ts = when(col("closing_value").isNotNull(), col("period_start"))
    return (
        aggregates.groupBy(
            *SERIES_KEY,
            period_window("period_start", period_seconds).start.alias("period"),
        )
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("missing_count").alias("missing_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            try_divide(F.sum("value_sum"), finite_count).alias("mean_value"),
            max_by("closing_value", closing_ts).alias("closing_value"),
            F.sum("value_sum").alias("value_sum"),
        )
        .withColumnRenamed("period", "period_start")
    )


def interpolate_minutes(
    readings: DataFrame, max_gap_seconds: int = MAX_BRIDGE_SECONDS
) -> DataFrame:
    """Resample each series to whole minutes, interpolating gaps of up to ``max_gap_seconds``."""
    window = slice_window(SERIES_KEY, "ts")
    ts = col("ts")
    value = col("value")
    grid_ts = col("grid_ts")
    next_ts = col("next_ts")
    next_value = col("next_value")
    fill_end_ts = when(next_ts <= add_seconds(ts, max_gap_seconds), next_ts).otherwise(
        ts
    )
    minutes = sequence(period_index(ts, MINUTE), period_index(fill_end_ts, MINUTE))
    interpolated = value + (next_value - value) * col("age_seconds") / seconds_between(
        ts, next_ts
    )
    clamped = clamp(interpolated, least(value, next_value), greatest(value, next_value))
    return (
        slice_with_overlap(finite_readings(readings), "ts", after=max_gap_seconds)
        .withColumns(
            {"next_ts": lead(ts).over(window), "next_value": lead(value).over(window)}
        )
        .where(IS_OWN_SLICE)
        .withColumn("minute", explode(minutes))
        .withColumn("grid_ts", period_start("minute", MINUTE))
        .where((grid_ts == ts) | ((grid_ts > ts) & (grid_ts < next_ts)))
        .withColumn("age_seconds", seconds_between(ts, grid_ts))
        .select(
            *SERIES_KEY,
            grid_ts,
            when(grid_ts == ts, value).otherwise(clamped).alias("linear_value"),
            value.alias("held_value"),
            "age_seconds",
        )
    )


def minute_wide_table(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four sensors as a wide table, so analyses can avoid join fan-out.

    The table has one row per unit and nearest minute with a finite reading. Multiple readings of a
    sensor in the same minute are averaged.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    return store.save(MINUTE_READINGS, pivot_sensors(store.read(READINGS)))


def reading_rollups(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly and daily rollups of every sensor, deriving the daily from the hourly.

    Both are returned, distinguished by ``grain``. ``missing_count`` counts non-finite readings,
    which are excluded from the value columns.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    hourly = store.save(HOURLY_READINGS, roll_up(as_rollup(store.read(READINGS)), HOUR))
    daily = store.save(DAILY_READINGS, roll_up(hourly, DAY))
    return (
        hourly.select(lit("hour").alias("grain"), "*")
        .union(daily.select(lit("day"), "*"))
        .drop("value_sum")
    )


def minute_grid_interpolation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Resample every sensor to whole minutes, filling short gaps but not long outages.

    Gaps of up to ten minutes are filled. ``linear_value`` is linearly interpolated, while
    ``held_value`` forward-fills the last reading, which is ``age_seconds`` old.
    """
    return interpolate_minutes(read_table(spark, table_dir, READINGS))
