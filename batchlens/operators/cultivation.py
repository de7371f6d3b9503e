"""Joins between batches, phases and readings, which are related only by unit and time.

A phase belongs to every batch row that contains its start. A reading belongs to every phase that
contains it, even after the batch has ended. All bounds are inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from batchlens.functions.columns import is_finite
from batchlens.functions.naming import is_production
from batchlens.operators.intervals import (
    join_interval_union,
    join_intervals,
    with_innermost_intervals,
)
from batchlens.plant import CULTIVATION
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, READINGS
from batchlens.sources.store import TableStore

SPAN_KEY = ["unit_id", "start_date", "end_date"]


def filter_production_batches(batch_info: DataFrame) -> DataFrame:
    """Return production batch rows, excluding idle time and test runs."""
    return batch_info.where(is_production())


def filter_batches_by_id(batch_info: DataFrame, batch_id: str) -> DataFrame:
    return batch_info.where(col("batch_id") == batch_id)


def filter_phases_by_name(
    batch_phase: DataFrame, phase_name: str = CULTIVATION
) -> DataFrame:
    return batch_phase.where(col("batch_phase") == phase_name)


def finite_readings(readings: DataFrame) -> DataFrame:
    return readings.where(is_finite("value"))


def assign_phases(
    batches: DataFrame, phases: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each phase to every batch row that contains its start time.

    Phase columns keep their names, except that ``id`` becomes ``phase_id``. The batch side adds
    ``batch_row_id``, ``batch_id``, ``batch_start`` and ``batch_end``.
    """
    phases = phases.withColumnsRenamed(
        {"id": "phase_id", "start_date": "phase_start", "end_date": "phase_end"}
    )
    batches = batches.withColumnRenamed("id", "batch_row_id")
    return (
        join_intervals(phases, batches, time="phase_start", how=how, many_points=False)
        .withColumnsRenamed({"start_date": "batch_start", "end_date": "batch_end"})
        .withColumnsRenamed({"phase_start": "start_date", "phase_end": "end_date"})
    )


def get_batch_spans(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Return the distinct phase spans per batch id, with the batch-phase match count as ``pairings``.

    Duplicates are aggregated before the join to avoid fan-out: m copies of a batch row and n copies
    of its phase produce one row instead of m * n.
    """
    batch_counts = batches.groupBy(*SPAN_KEY, "batch_id").agg(
        count("*").alias("batch_copies")
    )
    phase_counts = phases.groupBy(*SPAN_KEY).agg(count("*").alias("phase_copies"))
    return (
        assign_phases(batch_counts, phase_counts)
        .groupBy(*SPAN_KEY, "batch_id")
        .agg(F.sum(col("batch_copies") * col("phase_copies")).alias("pairings"))
    )


def join_readings_to_spans(readings: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each reading to the ``start_date`` and ``end_date`` of every distinct span containing it.

    Aggregate on ``SPAN_KEY`` before joining the results back to rows that share a span.
    """
    return join_intervals(readings, spans.select(SPAN_KEY).distinct())


def expand_spans_to_phases(span_results: DataFrame, phases: DataFrame) -> DataFrame:
    """Join results keyed by ``SPAN_KEY`` to every phase with that span, adding ``phase_id``."""
    return span_results.join(
        phases.select(col("id").alias("phase_id"), *SPAN_KEY), SPAN_KEY
    )


def owned_readings(
    readings: DataFrame, batches: DataFrame, phases: DataFrame
) -> DataFrame:
    """Return the finite readings within the phases of each ``batch_id``, once per batch."""
    spans = get_batch_spans(batches, phases)
    return join_interval_union(finite_readings(readings), spans, owner=["batch_id"])


def with_cultivation_flag(
    df: DataFrame, batch_phase: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether ``date`` is within any cultivation phase of the unit."""
    phases = filter_phases_by_name(batch_phase).select("id", *SPAN_KEY)
    joined = with_innermost_intervals(df, {flag_col: phases}, time="date")
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def get_production_spans(store: TableStore, phase_name: str = CULTIVATION) -> DataFrame:
    """Return :func:`get_batch_spans` for the production batches in ``store``."""
    batches = store.read(BATCH_INFO)
    phases = store.read(BATCH_PHASE)
    return get_batch_spans(
        filter_production_batches(batches), filter_phases_by_name(phases, phase_name)
    )


def get_production_readings(
    store: TableStore, readings: DataFrame | None = None
) -> DataFrame:
    """Return the cultivation readings of production batches, using the stored readings by default."""
    return owned_readings(
        store.read(READINGS) if readings is None else readings,
        filter_production_batches(store.read(BATCH_INFO)),
        filter_phases_by_name(store.read(BATCH_PHASE)),
    )
