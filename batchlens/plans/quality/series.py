"""Detect faults in a single sensor's time series: outages, stuck values and spikes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array, transform, zeroifnull

from batchlens.functions.clock import MICROSECOND, MINUTE, seconds_between, add_seconds
from batchlens.functions.naming import lookup_by_sensor_type, get_sensor_type
from batchlens.operators.cultivation import finite_readings
from batchlens.operators.intervals import join_intervals
from batchlens.operators.ordered import SlicedSeries, max_of
from batchlens.operators.runs import find_runs
from batchlens.operators.twins import select_sensors
from batchlens.plant import MAX_GAP_SECONDS, SENSORS
from batchlens.runtime import materialize
from batchlens.schemas import READING_KEY, READINGS, SERIES_KEY
from batchlens.sources.store import read_table

# The sensors of a unit stop and restart within this time of each other.
CLOCK_SKEW_SECONDS = 30

MIN_STUCK_READINGS = 10
MAX_STUCK_STEP_SECONDS = 10 * MINUTE

# A spike's distance from the rolling median exceeds both SPIKE_DEVIATIONS * MAD and SPIKE_FLOOR.
SPIKE_NEIGHBOURS = 5
SPIKE_DEVIATIONS = 6
SPIKE_FLOOR = {"temp": 1.2, "ph": 0.2}


def find_gaps(readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Find gaps in each sensor's finite readings and count the unit's other readings in each."""
    finite = finite_readings(readings).select(READING_KEY)
    gaps = materialize(
        SlicedSeries.by_time(finite, SERIES_KEY, "ts")
        .with_preceding(gap_start=max_of("ts"))
        .result()
        .where(col("ts") > add_seconds("gap_start", max_gap_seconds))
        .select(*SERIES_KEY, "gap_start", col("ts").alias("gap_end"))
    )
    margin = CLOCK_SKEW_SECONDS + MICROSECOND
    trimmed_gaps = gaps.withColumns(
        {
            "start_date": add_seconds("gap_start", margin),
            "end_date": add_seconds("gap_end", -margin),
        }
    )
    counts = (
        join_intervals(finite.drop("sensor"), trimmed_gaps)
        .groupBy(*gaps.columns)
        .count()
    )
    return gaps.join(counts, gaps.columns, "left").select(
        *gaps.columns,
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        zeroifnull("count").alias("other_readings"),
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find runs in which a sensor repeatedly reported the same finite value."""
    runs = find_runs(
        finite_readings(readings),
        SERIES_KEY,
        "ts",
        state="value",
        value="value",
        max_step_seconds=MAX_STUCK_STEP_SECONDS,
        keep=col("run_length") >= min_readings,
        expected_rows=readings.count(),
    )
    return runs.select(
        *SERIES_KEY,
        col("run_start").alias("start_ts"),
        col("run_end").alias("end_ts"),
        col("run_length").alias("reading_count"),
        col("state").alias("stuck_value"),
    )


def find_spikes(
    readings: DataFrame, min_deviation: Mapping[str, float] = SPIKE_FLOOR
) -> DataFrame:
    """Find spikes with a Hampel filter and return the rolling median as a replacement value."""

    def array_median(values: Column | str) -> Column:
        return sort_array(values)[SPIKE_NEIGHBOURS]

    median = col("local_median")
    abs_deviation = F.abs(col("value") - median)
    window_deviations = transform("around", lambda value: F.abs(value - median))
    return (
        SlicedSeries.by_time(
            finite_readings(select_sensors(readings, *SENSORS)), SERIES_KEY, "ts"
        )
        .neighbourhoods("value", SPIKE_NEIGHBOURS, "around")
        .withColumn("local_median", array_median("around"))
        .where(abs_deviation > lookup_by_sensor_type(min_deviation, get_sensor_type()))
        .withColumn("local_mad", array_median(window_deviations))
        .where(abs_deviation > SPIKE_DEVIATIONS * col("local_mad"))
        .select(*READING_KEY, "value", "local_median", "local_mad")
    )


def logging_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return all sensor outages. ``other_readings`` is 0 for a unit-wide outage.

    An outage is a gap of more than three minutes between finite readings, so a run of missing
    values also counts.
    """
    return find_gaps(read_table(spark, table_dir, READINGS))


def stuck_sensor_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the runs in which a probe was stuck at a constant value.

    A run has ten or more identical readings with no gap longer than ten minutes. Missing values
    are ignored.
    """
    return find_stuck_runs(read_table(spark, table_dir, READINGS))


def reading_spikes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return isolated spikes and dropouts, each with a replacement value.

    Each reading is compared with the five on either side. ``local_median`` is the replacement
    value, and ``local_mad`` is the window's median absolute deviation (MAD).
    """
    return find_spikes(read_table(spark, table_dir, READINGS))
