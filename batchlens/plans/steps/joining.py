"""Joins and aggregations used to build the summary report and the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from batchlens.functions.columns import nan_to_null
from batchlens.operators.cultivation import SPAN_KEY, assign_phases
from batchlens.operators.intervals import join_intervals
from batchlens.operators.twins import (
    select_sensors,
    join_twin_readings,
    split_twin_readings,
)
from batchlens.plans.batches.summary import (
    combine_sensors,
    production_aggregates,
    value_column,
)
from batchlens.plans.twins.differences import (
    differences_in_windows,
    merged_differences,
    production_windows,
)
from batchlens.schemas import (
    BATCH_INFO,
    BATCH_KEY,
    BATCH_PHASE,
    READING_KEY,
    READINGS,
    TWIN_KEY,
)
from batchlens.sources.store import TableStore, read_table, read_tables


def join_batch_phase(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join each batch row to the phases that start within its time range."""
    batch_phases = assign_phases(
        *read_tables(spark, table_dir, BATCH_INFO, BATCH_PHASE)
    )
    return batch_phases.select("batch_row_id", "phase_id", *BATCH_KEY, "batch_phase")


def join_phase_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join each phase to the readings within its time range."""
    readings, phases = read_tables(spark, table_dir, READINGS, BATCH_PHASE)
    joined = join_intervals(
        readings, phases.select(col("id").alias("phase_id"), *SPAN_KEY)
    )
    return joined.select("phase_id", *READING_KEY, nan_to_null("value").alias("value"))


def avg_per_batch(
    spark: SparkSession, table_dir: str, sensor: str = "temp1", aggregate: str = "avg"
) -> DataFrame:
    """Return a sensor's mean, maximum or sum per production batch and exact cultivation duration.

    ``batch_duration`` is truncated to whole seconds, so two rows of a batch may share the value.
    """
    aggregates = production_aggregates(TableStore(spark, table_dir), exact_length=True)
    return select_sensors(aggregates, sensor).select(
        *BATCH_KEY,
        col("batch_duration").cast("long"),
        col(value_column(aggregate)).alias(f"{aggregate}_{sensor}"),
    )


def join_sensor_averages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the unformatted report by joining the four sensors' means on the batch key only."""
    averages = production_aggregates(TableStore(spark, table_dir), exact_length=True)
    whole_seconds = col("batch_duration").cast("long")
    return combine_sensors(averages).withColumn("batch_duration", whole_seconds)


def _load_twin_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    return join_twin_readings(
        *split_twin_readings(read_table(spark, table_dir, READINGS))
    )


def join_nearest_minute(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join twin sensor readings on the nearest minute, including readings outside any batch."""
    return _load_twin_pairs(spark, table_dir).select(*TWIN_KEY, "date", "ts1", "ts2")


def value_difference(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the values of each twin reading pair and their difference (sensor 2 - sensor 1)."""
    value_cols = [
        nan_to_null(name).alias(name) for name in ("value1", "value2", "difference")
    ]
    return _load_twin_pairs(spark, table_dir).select(*TWIN_KEY, "date", *value_cols)


def semi_join_production(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the twin differences for production batch rows only."""
    store = TableStore(spark, table_dir)
    return differences_in_windows(store.read(READINGS), production_windows(store))


def join_difference_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join the temperature and pH differences of production batches by minute."""
    store = TableStore(spark, table_dir)
    return merged_differences(store.read(READINGS), production_windows(store))


def sort_by_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sort the production differences by batch and date for plotting."""
    return semi_join_production(spark, table_dir).orderBy(*BATCH_KEY, "date")
