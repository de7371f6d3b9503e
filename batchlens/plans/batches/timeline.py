"""Data quality checks and aggregates for batch and phase records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from batchlens.functions.clock import (
    DAY,
    interval_to_seconds,
    period_index,
    period_start,
    seconds_between,
    whole_seconds_between,
)
from batchlens.functions.naming import is_idle, is_test
from batchlens.operators.cultivation import SPAN_KEY, assign_phases
from batchlens.operators.ordered import SlicedSeries, max_of
from batchlens.operators.versions import with_duplicate_flag
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, READINGS
from batchlens.sources.store import read_table, read_tables

# Unit activities in priority order. Where records overlap, the first listed takes precedence.
ACTIVITIES = ("production", "test", "idle")


def describe_assignments(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Left join each phase to every batch row whose interval contains the phase's start."""
    assigned = materialize(assign_phases(batches, phases, how="left"))
    match_counts = assigned.groupBy("phase_id").agg(
        count("batch_row_id").alias("batch_matches")
    )
    return assigned.join(broadcast_if_small(match_counts), "phase_id").select(
        "phase_id",
        "batch_row_id",
        "unit_id",
        "batch_id",
        "batch_phase",
        whole_seconds_between("start_date", "end_date").alias("duration_seconds"),
        "batch_matches",
        (col("end_date") > col("batch_end")).alias("overruns"),
    )


def audit_timeline(batches: DataFrame) -> DataFrame:
    """Report invalid bounds, duplicates, overlaps and gaps per unit, with each row's first finding.

    ``reach`` is the latest end among the preceding valid rows. A row that starts before it
    overlaps, and a row that starts after it leaves a gap.
    """
    start = col("start_date")
    end = col("end_date")
    max_prev_end = col("reach")
    bounds_error = when(start.isNull() | end.isNull(), "null_bound").when(
        start > end, "reversed"
    )
    bounds_findings = batches.select("id", "unit_id", bounds_error.alias("finding"))

    valid_batches = with_duplicate_flag(
        batches.where(start <= end), [*SPAN_KEY, "batch_id"], ["id"]
    )
    finding = (
        when(col("is_copy"), "duplicate")
        .when(start < max_prev_end, "overlap")
        .when(start > max_prev_end, "gap")
    )
    duration = when(finding == "gap", seconds_between(max_prev_end, start)).when(
        finding == "overlap", seconds_between(start, least(max_prev_end, end))
    )
    sequence_findings = (
        SlicedSeries.by_range(
            valid_batches, ["unit_id"], ["start_date", "end_date", "id"]
        )
        .with_preceding(reach=max_of(end))
        .result()
        .select(
            "id", "unit_id", finding.alias("finding"), duration.alias("length_seconds")
        )
    )
    return sequence_findings.unionByName(
        bounds_findings, allowMissingColumns=True
    ).dropna(subset="finding")


def daily_utilization(batches: DataFrame, readings: DataFrame) -> DataFrame:
    """Sum the seconds of each activity per unit and day, within the unit's logged time range.

    Intervals are split at midnight and converted to start and end events. A running count per day
    then determines the activity between consecutive events.
    """
    day_key = ["unit_id", "day"]
    events = [
        struct(col(bound).alias("instant"), lit(delta).alias("change"))
        for bound, delta in (("start_date", 1), ("end_date", -1))
    ]

    def sum_for_activity(value_col: str, activity: str) -> Column:
        return F.sum(when(col("activity") == activity, col(value_col)))

    window = Window.partitionBy(*day_key).orderBy("instant")
    current_activity = coalesce(
        *(when(F.sum(name).over(window) > 0, name) for name in ACTIVITIES)
    )
    duration = lead("instant").over(window) - col("instant")
    return (
        _split_intervals_by_day(batches, readings)
        .select(*day_key, "activity", inline(array(*events)))
        .groupBy(*day_key, "instant")
        .agg(*(sum_for_activity("change", name).alias(name) for name in ACTIVITIES))
        .select(*day_key, current_activity.alias("activity"), duration.alias("length"))
        .dropna(subset="activity")
        .groupBy("unit_id", period_start("day", DAY).cast("date").alias("calendar_day"))
        .agg(
            *(
                zeroifnull(interval_to_seconds(sum_for_activity("length", name))).alias(
                    f"{name}_seconds"
                )
                for name in ACTIVITIES
            )
        )
    )


def _split_intervals_by_day(batches: DataFrame, readings: DataFrame) -> DataFrame:
    def clip_intervals(
        intervals: DataFrame, start: Column | str, end: Column | str
    ) -> DataFrame:
        start = greatest("start_date", start)
        end = least("end_date", end)
        return intervals.where(start < end).withColumns(
            {"start_date": start, "end_date": end}
        )

    logged_ranges = readings.groupBy("unit_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    activity = when(is_idle(), "idle").when(is_test(), "test").otherwise("production")
    bounded = batches.dropna(subset=SPAN_KEY).join(
        broadcast_if_small(logged_ranges), "unit_id"
    )
    days = sequence(period_index("start_date", DAY), period_index("end_date", DAY))
    per_day = (
        clip_intervals(bounded, "first", "last")
        .select(*SPAN_KEY, activity.alias("activity"))
        .distinct()
        .withColumn("day", explode(days))
    )
    return clip_intervals(
        per_day, period_start("day", DAY), period_start(col("day") + 1, DAY)
    )


def batch_phase_assignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Match phases to batches, reporting orphans, multiple matches and overruns.

    ``batch_matches`` is 0 for an orphan and above 1 for a phase that matches several batch rows.
    ``overruns`` indicates whether the phase ends after the matched batch row.
    """
    return describe_assignments(*read_tables(spark, table_dir, BATCH_INFO, BATCH_PHASE))


def batch_timeline_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report invalid, duplicate and overlapping batch rows, and the gaps between rows.

    ``finding`` is ``null_bound``, ``reversed``, ``duplicate``, ``overlap`` or ``gap``. The last two
    are reported on the later row, with their ``length_seconds``.
    """
    return audit_timeline(read_table(spark, table_dir, BATCH_INFO))


def unit_daily_utilization(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return production, test and idle time per unit and day.

    Overlapping time is counted once, prioritising production, then test, then idle. A batch that
    is still running counts up to its unit's last reading.
    """
    return daily_utilization(*read_tables(spark, table_dir, BATCH_INFO, READINGS))
