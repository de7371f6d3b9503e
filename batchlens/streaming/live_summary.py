"""Cultivation means per production batch, updated incrementally from readings and corrections.

Corrected values can't simply be subtracted from a running sum: one extreme value would cause
permanent precision loss. Instead, changed days are re-aggregated from their readings, and the
affected batches from their daily sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.clock import DAY, period_window
from batchlens.functions.messages import MESSAGE_ORDER, invalid_reason
from batchlens.operators.cultivation import (
    owned_readings,
    filter_phases_by_name,
    filter_production_batches,
)
from batchlens.operators.twins import pivot_by_sensor
from batchlens.operators.versions import filter_new_rows, get_rows_to_upsert
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import (
    BATCH_INFO,
    BATCH_KEY,
    BATCH_PHASE,
    BATCH_SENSOR_KEY,
    READING_FEED,
    READING_KEY,
    Table,
)
from batchlens.sources.store import Commit, TableStore
from batchlens.streaming.runner import (
    REJECTED_MESSAGES,
    run_until_caught_up,
    reject_messages,
    start_stream,
    append_or_upsert,
)

LAST_MESSAGES = Table(
    "last_messages", READING_FEED.ddl, tuple(READING_KEY), "ts", "day"
)
BATCH_DAYS = Table(
    "batch_days",
    "unit_id bigint, batch_id string, sensor string, day timestamp_ntz, "
    "reading_count bigint, value_sum double",
    key=(*BATCH_SENSOR_KEY, "day"),
    time_column="day",
)
LIVE_SUMMARY = Table(
    "live_batch_summary",
    "unit_id bigint, batch_id string, reading_count bigint, "
    "avg_temp1 double, avg_temp2 double, avg_ph1 double, avg_ph2 double, "
    "first_day timestamp_ntz, last_day timestamp_ntz",
    key=tuple(BATCH_KEY),
)


def start_batch_summary(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the summary table using the store's batch and phase tables."""
    store.create(REJECTED_MESSAGES, LAST_MESSAGES, BATCH_DAYS, LIVE_SUMMARY)
    return start_stream("batch_summary", feed, store, _process_micro_batch, every)


def _process_micro_batch(messages: DataFrame, commit: Commit) -> None:
    store = commit.store
    valid = reject_messages(messages, invalid_reason(), commit)
    scope = store.scope(valid, "ts")
    if not scope.days:
        return
    stored = store.read(LAST_MESSAGES, scope)
    changed = materialize(get_rows_to_upsert(valid, stored, READING_KEY, MESSAGE_ORDER))
    append_or_upsert(changed, LAST_MESSAGES, commit)

    daily_sums = materialize(_sum_changed_days(changed, stored, store))
    commit.upsert(BATCH_DAYS, daily_sums)
    stored_summaries = store.read(LIVE_SUMMARY, scope).join(
        daily_sums, BATCH_KEY, "left_semi"
    )
    stored_sums = store.read(
        BATCH_DAYS, store.scope(stored_summaries, "first_day", "last_day")
    )
    unchanged = filter_new_rows(
        stored_sums.join(daily_sums, BATCH_KEY, "left_semi"), daily_sums, BATCH_DAYS.key
    )
    commit.upsert(LIVE_SUMMARY, _summarise(daily_sums.unionByName(unchanged)))


def _sum_changed_days(
    changed: DataFrame, stored: DataFrame, store: TableStore
) -> DataFrame:
    day = period_window("ts", DAY).start.alias("day")
    readings = (
        filter_new_rows(stored, changed, READING_KEY)
        .unionByName(changed.drop("is_new"))
        .select(*READING_KEY, "value", day)
        .join(
            changed.select("unit_id", day).distinct(), ["unit_id", "day"], "left_semi"
        )
    )
    # Skip intervals that ended before the changed days: they are most of the history and can't match.
    phases = _filter_relevant_intervals(
        filter_phases_by_name(store.read(BATCH_PHASE)), changed, "ts"
    )
    batches = _filter_relevant_intervals(
        filter_production_batches(store.read(BATCH_INFO)), phases, "start_date"
    )
    return (
        owned_readings(readings, batches, phases)
        .groupBy(*BATCH_DAYS.key)
        .agg(F.count("*").alias("reading_count"), F.sum("value").alias("value_sum"))
    )


def _filter_relevant_intervals(
    intervals: DataFrame, rows: DataFrame, time_col: str
) -> DataFrame:
    """Return the intervals that end on or after the day of their unit's earliest row."""
    first_days = rows.groupBy("unit_id").agg(
        F.min(time_col).cast("date").alias("first_day")
    )
    joined = intervals.join(broadcast_if_small(first_days), "unit_id")
    return joined.where(col("end_date").cast("date") >= col("first_day")).drop(
        "first_day"
    )


def _summarise(daily_sums: DataFrame) -> DataFrame:
    count = F.sum("reading_count").alias("reading_count")
    mean = (F.sum("value_sum") / F.sum("reading_count")).alias("value")
    date_bounds = F.min("first_day").alias("first_day"), F.max("last_day").alias(
        "last_day"
    )
    return (
        daily_sums.withColumns({"first_day": col("day"), "last_day": col("day")})
        .groupBy(*BATCH_SENSOR_KEY)
        .agg(count, mean, *date_bounds)
        .groupBy(*BATCH_KEY)
        .agg(count, *pivot_by_sensor(F.max, "avg_{}"), *date_bounds)
    )


def stream_batch_summary(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the entire feed and return the live summary table.

    A batch appears with its first reading. A sensor's mean is null until that sensor has a reading.
    """
    store = run_until_caught_up(spark, table_dir, output_dir, start_batch_summary)
    return store.read(LIVE_SUMMARY).drop("first_day", "last_day")
