"""Filters and derived columns that the reports apply to the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from batchlens.functions import clock
from batchlens.functions.columns import nan_to_null
from batchlens.functions.naming import is_idle, is_test
from batchlens.operators.cultivation import filter_batches_by_id, filter_phases_by_name
from batchlens.operators.twins import select_sensors
from batchlens.plans.twins.differences import DEFAULT_BATCH_ID
from batchlens.plant import CULTIVATION
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, READING_KEY, READINGS
from batchlens.sources.formats import BATCH_FILE
from batchlens.sources.store import read_table


def project_rename(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rename the stored batch columns to the batch file headers, for comparison with an export."""
    renamed_cols = [
        col(field.column).alias(field.header) for field in BATCH_FILE.fields
    ]
    return read_table(spark, table_dir, BATCH_INFO).select("unit_id", *renamed_cols)


def select_sensor(
    spark: SparkSession, table_dir: str, sensor: str = "temp1"
) -> DataFrame:
    """Return one sensor's time series across all units."""
    series = select_sensors(read_table(spark, table_dir, READINGS), sensor)
    return series.select("unit_id", "ts", nan_to_null("value").alias("value"))


def filter_phase(
    spark: SparkSession, table_dir: str, phase: str = CULTIVATION
) -> DataFrame:
    """Return the phase rows whose name exactly matches ``phase``."""
    return filter_phases_by_name(read_table(spark, table_dir, BATCH_PHASE), phase)


def filter_named_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the batch rows, excluding idle periods."""
    return read_table(spark, table_dir, BATCH_INFO).where(~is_idle())


def filter_test_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the batch rows that have an ID, excluding test runs."""
    return read_table(spark, table_dir, BATCH_INFO).where(~is_test())


def filter_batch_id(
    spark: SparkSession, table_dir: str, batch_id: str = DEFAULT_BATCH_ID
) -> DataFrame:
    """Return the batch rows whose ID exactly matches ``batch_id``, across all units."""
    return filter_batches_by_id(read_table(spark, table_dir, BATCH_INFO), batch_id)


def phase_duration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each phase's duration in whole seconds."""
    duration = clock.whole_seconds_between("start_date", "end_date")
    return read_table(spark, table_dir, BATCH_PHASE).select(
        "id", duration.alias("duration_seconds")
    )


def format_duration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Format each phase's duration as it appears in the summary report."""
    formatted = clock.duration_text("duration_seconds")
    return phase_duration(spark, table_dir).select("id", formatted.alias("duration"))


def _reading_times(
    spark: SparkSession, table_dir: str, derived_col: Column
) -> DataFrame:
    return read_table(spark, table_dir, READINGS).select(*READING_KEY, derived_col)


def shift_timestamp(
    spark: SparkSession, table_dir: str, seconds: float = 30.0
) -> DataFrame:
    """Shift each reading's timestamp by ``seconds``.

    Adding 30 seconds before truncating rounds to the nearest minute.
    """
    return _reading_times(
        spark, table_dir, clock.add_seconds("ts", seconds).alias("shifted_ts")
    )


def truncate_minute(spark: SparkSession, table_dir: str) -> DataFrame:
    """Truncate each reading's timestamp to the minute."""
    return _reading_times(
        spark, table_dir, clock.truncate_time("ts", clock.MINUTE).alias("minute")
    )


def nearest_minute(spark: SparkSession, table_dir: str) -> DataFrame:
    """Round each reading's timestamp to the nearest minute, the join key for twin readings."""
    return _reading_times(spark, table_dir, clock.round_to_minute("ts").alias("date"))
