"""Readings tagged with their batch and phase, so downstream queries can avoid a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from batchlens.functions.clock import whole_seconds_between
from batchlens.functions.columns import nan_to_null
from batchlens.operators.intervals import with_innermost_intervals
from batchlens.plant import CULTIVATION
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, READING_KEY, READINGS, Table
from batchlens.sources.store import TableStore

TAGGED_READINGS = Table(
    "tagged_readings",
    f"{READINGS.ddl}, batch_row_id bigint, batch_id string, phase_id bigint, "
    "seconds_in_phase bigint, in_cultivation boolean",
    time_column="ts",
)


def tag_readings(
    readings: DataFrame, batches: DataFrame, phases: DataFrame
) -> DataFrame:
    """Return exactly one row per reading, with the latest-starting batch and phase containing it."""
    is_cultivation = (col("batch_phase") == CULTIVATION).alias("cultivates")
    phases = phases.select("*", is_cultivation).drop("batch_phase")
    tagged = with_innermost_intervals(readings, {"batch": batches, "phase": phases})
    return tagged.select(
        *READING_KEY,
        nan_to_null("value").alias("value"),
        col("batch.id").alias("batch_row_id"),
        "batch.batch_id",
        col("phase.id").alias("phase_id"),
        whole_seconds_between("phase.start_date", "ts").alias("seconds_in_phase"),
        coalesce("phase.cultivates", lit(False)).alias("in_cultivation"),
    )


def readings_in_context(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every reading with the batch and phase active at its timestamp.

    Batch and phase are looked up independently, and are null where no record contains the reading.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    tables = map(store.read, (READINGS, BATCH_INFO, BATCH_PHASE))
    return store.save(TAGGED_READINGS, tag_readings(*tables))
