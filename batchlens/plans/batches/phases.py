"""Per-phase sensor statistics, coverage and limit excursions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    stddev_samp,
    when,
)

from batchlens.functions.clock import MINUTE, interval_to_seconds, period_index
from batchlens.functions.columns import is_finite
from batchlens.functions.naming import lookup_by_sensor_type, get_sensor_type
from batchlens.operators.cultivation import (
    SPAN_KEY,
    finite_readings,
    expand_spans_to_phases,
    filter_phases_by_name,
    join_readings_to_spans,
)
from batchlens.operators.groups import aggregate_with_median
from batchlens.operators.ordered import SlicedSeries, max_of, row_count
from batchlens.operators.runs import find_runs
from batchlens.operators.twins import select_sensors
from batchlens.plant import LOWER_LIMITS, SENSORS, UPPER_LIMITS
from batchlens.schemas import BATCH_PHASE, READINGS
from batchlens.sources.store import read_tables

_SPAN_SENSOR_KEY = [*SPAN_KEY, "sensor"]


def profile_phases(readings_df: DataFrame, phases_df: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, median, max, first and last value per phase and sensor."""
    aggregates = [
        count("*").alias("reading_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        min_by("value", "ts").alias("opening_value"),
        max_by("value", "ts").alias("closing_value"),
    ]
    span_readings_df = join_readings_to_spans(finite_readings(readings_df), phases_df)
    span_stats_df = aggregate_with_median(
        span_readings_df, _SPAN_SENSOR_KEY, aggregates, "value", "median_value"
    )
    statistics = ("mean", "stddev", "min", "median", "max", "opening", "closing")
    return expand_spans_to_phases(span_stats_df, phases_df).select(
        "phase_id", "sensor", "reading_count", *(f"{name}_value" for name in statistics)
    )


def measure_coverage(readings_df: DataFrame, phases_df: DataFrame) -> DataFrame:
    """Compute each sensor's data coverage for every phase with a positive duration."""
    phases_df = phases_df.where(col("start_date") < col("end_date"))
    previous_ts = col("previous.ts")
    same_minute = period_index("ts", MINUTE).eqNullSafe(
        period_index(previous_ts, MINUTE)
    )
    span_readings_df = join_readings_to_spans(readings_df, phases_df)
    finite_series = SlicedSeries.by_time(
        finite_readings(span_readings_df).drop("value"), _SPAN_SENSOR_KEY, "ts"
    )
    finite_stats_df = finite_series.aggregate_steps(
        finite_count=row_count(),
        covered_minutes=row_count(~same_minute),
        longest_step=max_of(col("ts") - coalesce(previous_ts, "start_date")),
        last_ts=max_of("ts"),
    )
    missing_counts_df = (
        span_readings_df.where(~is_finite("value")).groupBy(*_SPAN_SENSOR_KEY).count()
    )
    count_cols = ["finite_count", "missing_count", "covered_minutes"]
    total_minutes = (
        period_index("end_date", MINUTE) - period_index("start_date", MINUTE) + 1
    )
    trailing_gap = col("end_date") - coalesce("last_ts", "start_date")
    return (
        phases_df.withColumn("sensor", explode(lit(list(SENSORS))))
        .join(finite_stats_df, _SPAN_SENSOR_KEY, "left")
        .join(
            missing_counts_df.withColumnRenamed("count", "missing_count"),
            _SPAN_SENSOR_KEY,
            "left",
        )
        .fillna(0, count_cols)
        .select(
            col("id").alias("phase_id"),
            "sensor",
            *count_cols,
            (col("covered_minutes") / total_minutes).alias("coverage"),
            interval_to_seconds(greatest("longest_step", trailing_gap)).alias(
                "longest_silence_seconds"
            ),
        )
    )


def find_excursions(
    readings_df: DataFrame,
    phases_df: DataFrame,
    lower_limits: Mapping[str, float] = LOWER_LIMITS,
    upper_limits: Mapping[str, float] = UPPER_LIMITS,
) -> DataFrame:
    """Find each phase's maximal runs of readings all above or all below the operating range."""
    side = when(
        col("value") < lookup_by_sensor_type(lower_limits, get_sensor_type()), "low"
    ).when(
        col("value") > lookup_by_sensor_type(upper_limits, get_sensor_type()), "high"
    )
    span_readings_df = join_readings_to_spans(
        finite_readings(select_sensors(readings_df, *SENSORS)), phases_df
    )
    runs_df = find_runs(
        span_readings_df,
        _SPAN_SENSOR_KEY,
        "ts",
        state=side,
        value="value",
        keep=col("state").isNotNull(),
        expected_rows=readings_df.count(),
    )
    peak = when(col("state") == "low", col("run_min")).otherwise(col("run_max"))
    return expand_spans_to_phases(runs_df, phases_df).select(
        "phase_id",
        "sensor",
        col("run_start").alias("start_ts"),
        "unit_id",
        col("run_end").alias("end_ts"),
        col("state").alias("side"),
        col("run_length").alias("reading_count"),
        peak.alias("peak_value"),
    )


def phase_sensor_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute sensor statistics for every phase, including preparation and holds.

    Returns one row per phase record and sensor with finite readings. Uses the exact median and the
    sample standard deviation.
    """
    return profile_phases(*read_tables(spark, table_dir, READINGS, BATCH_PHASE))


def cultivation_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute sensor coverage per cultivation, which indicates how reliable its means are.

    Every cultivation gets a row for each of the four sensors. ``coverage`` is the fraction of its
    clock minutes with a finite reading. Leading and trailing gaps are also counted.
    """
    readings_df, phases_df = read_tables(spark, table_dir, READINGS, BATCH_PHASE)
    return measure_coverage(readings_df, filter_phases_by_name(phases_df))


def limit_excursions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the intervals of each cultivation in which a sensor was outside its operating range.

    An excursion ends when a reading is back in range or on the opposite ``side``; an outage
    doesn't end it. ``peak_value`` is its most extreme reading.
    """
    readings_df, phases_df = read_tables(spark, table_dir, READINGS, BATCH_PHASE)
    return find_excursions(readings_df, filter_phases_by_name(phases_df))
