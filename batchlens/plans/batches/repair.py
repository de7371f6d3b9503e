"""Repair proposals for batch and phase records, for manual review. No data is modified.

=================  ================================================================================
``duplicate``      Remove the row: it duplicates an earlier one.
``undated``        Remove the row: both bounds are null.
``reversed``       Swap its bounds.
``missing_start``  Set its start to the last candidate bound before its end.
``open_end``       Set its end to the first candidate bound after its start. An end is open if it is
                   null or long after the unit's last reading.
``overlap``        Set its end to the start of the next row.
``lost``           Add a row: for logged time between batch rows, or for a period at cultivation
                   temperature that no phase covers.
=================  ================================================================================

Candidate bounds are the known bounds of batch rows and, for phases, also those of other phases.
Around a long gap in a unit's readings, the time logging resumes is a candidate start only, and the
time it stops is a candidate end only. ``evidence`` identifies the source of each proposal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from batchlens.functions.clock import DAY, HOUR, add_seconds
from batchlens.operators.cultivation import SPAN_KEY
from batchlens.operators.intervals import join_intervals
from batchlens.operators.ordered import SlicedSeries, max_of, min_of
from batchlens.operators.runs import find_runs
from batchlens.operators.twins import compute_minute_means
from batchlens.operators.versions import with_duplicate_flag
from batchlens.plant import CULTIVATION, IDLE_BATCH_ID, LOWER_LIMITS
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, READINGS
from batchlens.sources.store import read_tables

OPEN_END_SECONDS = 7 * DAY
LONG_GAP_SECONDS = 6 * HOUR

# Proposing a missing record requires this many logged minutes, with no gap above the maximum step.
MIN_MISSING_INTERVAL_MINUTES = {BATCH_INFO.name: 5, BATCH_PHASE.name: 30}
MAX_MISSING_INTERVAL_STEP_SECONDS = HOUR

_TIMELINE_KEY = ["table_name", "unit_id"]
_OUTPUT_COLUMNS = [
    *_TIMELINE_KEY,
    "id",
    "label",
    "finding",
    "start_date",
    "end_date",
    "proposed_start",
    "proposed_end",
    "evidence",
]


def propose_repairs(
    readings: DataFrame, batches: DataFrame, phases: DataFrame
) -> DataFrame:
    """Return one proposal per invalid row (first finding only) and per missing row (null id)."""
    is_warm = (greatest("temp1", "temp2") >= LOWER_LIMITS["temp"]).alias("is_warm")
    minutes = materialize(
        compute_minute_means(readings).select("unit_id", "date", is_warm)
    )
    sessions = materialize(
        find_runs(minutes, ["unit_id"], "date", lit(True), "is_warm", LONG_GAP_SECONDS)
    )
    records = materialize(_diagnose(_as_records(batches, phases), sessions))
    is_removed = coalesce(col("finding").isin("duplicate", "undated"), lit(False))
    removed = records.where(is_removed).drop("proposed_start", "proposed_end")
    repaired = materialize(
        _trim_overlaps(_fill_missing_bounds(records.where(~is_removed), sessions))
    )
    return (
        repaired.dropna(subset="finding")
        .unionByName(removed, allowMissingColumns=True)
        .unionByName(_find_missing_batches(minutes, repaired), allowMissingColumns=True)
        .unionByName(
            _find_missing_cultivations(minutes, repaired), allowMissingColumns=True
        )
        .select(_OUTPUT_COLUMNS)
    )


def _as_records(batches: DataFrame, phases: DataFrame) -> DataFrame:
    def normalize(df: DataFrame, table_name: str, label_col: str) -> DataFrame:
        table_name_col = lit(table_name).alias("table_name")
        return df.select(table_name_col, "id", *SPAN_KEY, col(label_col).alias("label"))

    batch_records = normalize(batches, BATCH_INFO.name, "batch_id")
    return batch_records.union(normalize(phases, BATCH_PHASE.name, "batch_phase"))


def _diagnose(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """Run the checks that don't depend on adjacent intervals. Unknown bounds become null."""
    start = col("start_date")
    end = col("end_date")
    records = with_duplicate_flag(
        records, ["table_name", *SPAN_KEY, "label"], ["table_name", "id"]
    )
    open_end_cutoffs = sessions.groupBy("unit_id").agg(
        add_seconds(F.max("run_end"), OPEN_END_SECONDS).alias("horizon")
    )
    is_open = end.isNull() | col("horizon").between(start, end)
    finding = (
        when(col("is_copy"), "duplicate")
        .when(start.isNull() & end.isNull(), "undated")
        .when(start > end, "reversed")
        .when(start.isNull(), "missing_start")
        .when(is_open, "open_end")
    )
    diagnosis = {
        "finding": finding,
        "proposed_start": when(start > end, end).otherwise(start),
        "proposed_end": when(start > end, start).when(is_open, None).otherwise(end),
        "evidence": lit("own_record"),
    }
    joined = records.join(broadcast_if_small(open_end_cutoffs), "unit_id", "left")
    return joined.withColumns(diagnosis).select(_OUTPUT_COLUMNS)


def _candidate_bounds(records: DataFrame, sessions: DataFrame) -> DataFrame:
    def explode_bounds(
        df: DataFrame, start: str, end: str, tables: Column, source: str
    ) -> DataFrame:
        return (
            df.select("*", posexplode(array(start, end)).alias("side", "time"))
            .withColumn("table_name", explode(tables))
            .select(*_TIMELINE_KEY, "time", "side", lit(source).alias("source"))
        )

    def select_source(side: int) -> Column:
        is_eligible = (col("side") == side) | (col("source") == "neighbour")
        return F.min(when(is_eligible, col("source")))

    both_tables = lit([BATCH_INFO.name, BATCH_PHASE.name])
    target_tables = when(col("table_name") == BATCH_INFO.name, both_tables).otherwise(
        array("table_name")
    )
    return (
        explode_bounds(
            records, "proposed_start", "proposed_end", target_tables, "neighbour"
        )
        .union(
            explode_bounds(sessions, "run_start", "run_end", both_tables, "readings")
        )
        .dropna(subset="time")
        .groupBy(*_TIMELINE_KEY, "time")
        .agg(
            select_source(0).alias("start_source"), select_source(1).alias("end_source")
        )
    )


def _fill_missing_bounds(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fill each missing bound with the candidate adjacent to the known bound (also a candidate)."""

    def build_candidate(source_col: str) -> Column:
        return when(
            col(source_col).isNotNull(), struct("time", col(source_col).alias("source"))
        )

    adjacent = (
        SlicedSeries.by_time(
            materialize(_candidate_bounds(records, sessions)), _TIMELINE_KEY, "time"
        )
        .with_preceding(earlier=max_of(build_candidate("start_source")))
        .backwards()
        .with_preceding(later=min_of(build_candidate("end_source")))
        .result()
    )
    start = col("proposed_start")
    end = col("proposed_end")
    evidence = (
        when(start.isNull(), col("earlier.source"))
        .when(end.isNull(), col("later.source"))
        .otherwise(col("evidence"))
    )
    filled_bounds = {
        "proposed_start": coalesce(start, "earlier.time"),
        "proposed_end": coalesce(end, "later.time"),
        "evidence": evidence,
    }
    keyed = records.withColumn("time", coalesce(start, end))
    return (
        keyed.join(adjacent, [*_TIMELINE_KEY, "time"])
        .withColumns(filled_bounds)
        .select(_OUTPUT_COLUMNS)
    )


def _trim_overlaps(records: DataFrame) -> DataFrame:
    """Trim intervals that end within the next one. Nesting may be intentional, so it is kept."""
    start = col("proposed_start")
    end = col("proposed_end")
    next_start = col("next.proposed_start")
    next_end = col("next.proposed_end")
    overlaps = (start < next_start) & (next_start < end) & (end <= next_end)
    trimmed = {
        "finding": coalesce("finding", when(overlaps, "overlap")),
        "proposed_end": when(overlaps, next_start).otherwise(end),
        "evidence": when(overlaps, "neighbour").otherwise(col("evidence")),
    }
    return (
        SlicedSeries.by_range(
            records, _TIMELINE_KEY, ["proposed_start", "proposed_end", "id"]
        )
        .backwards()
        .with_preceding(next=min_of(struct(start, end)))
        .result()
        .withColumns(trimmed)
        .select(_OUTPUT_COLUMNS)
    )


def _uncovered_runs(
    minutes: DataFrame, records: DataFrame, table_name: str, condition: Column
) -> DataFrame:
    """Find long runs of minutes that meet ``condition`` outside a table's repaired intervals."""
    intervals = records.where(col("table_name") == table_name)
    intervals = intervals.select("unit_id", "proposed_start", "proposed_end").toDF(
        *SPAN_KEY
    )
    uncovered = join_intervals(minutes, intervals, time="date", how="left_anti")
    flagged = minutes.join(
        uncovered.select("unit_id", "date", condition.alias("counts")),
        ["unit_id", "date"],
        "left",
    )
    is_long_run = col("state") & (
        col("run_length") >= MIN_MISSING_INTERVAL_MINUTES[table_name]
    )
    runs = find_runs(
        flagged,
        ["unit_id"],
        "date",
        "counts",
        "is_warm",
        MAX_MISSING_INTERVAL_STEP_SECONDS,
        keep=is_long_run,
    )
    return runs.select(
        lit(table_name).alias("table_name"),
        "unit_id",
        lit("lost").alias("finding"),
        col("run_start").alias("proposed_start"),
        col("run_end").alias("proposed_end"),
        lit("readings").alias("evidence"),
        col("run_max").alias("was_warm"),
        "run_length",
    )


def _find_missing_batches(minutes: DataFrame, records: DataFrame) -> DataFrame:
    """Propose missing batch rows: idle for short or cold runs, otherwise with an unknown id."""
    is_batch = col("was_warm") & (
        col("run_length") >= 2 * MIN_MISSING_INTERVAL_MINUTES[BATCH_PHASE.name]
    )
    runs = _uncovered_runs(minutes, records, BATCH_INFO.name, lit(True))
    return runs.withColumn("label", when(~is_batch, IDLE_BATCH_ID))


def _find_missing_cultivations(minutes: DataFrame, records: DataFrame) -> DataFrame:
    minutes_with_temp = minutes.dropna(subset="is_warm")
    runs = _uncovered_runs(minutes_with_temp, records, BATCH_PHASE.name, col("is_warm"))
    return runs.withColumn("label", lit(CULTIVATION))


def repair_batch_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Propose corrections for missing, reversed, overlapping or open batch and phase intervals."""
    return propose_repairs(
        *read_tables(spark, table_dir, READINGS, BATCH_INFO, BATCH_PHASE)
    )
