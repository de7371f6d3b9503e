"""Sliding window statistics and logging sessions for each sensor in the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.clock import add_seconds
from batchlens.functions.messages import live_rejection_reason
from batchlens.operators.runs import find_runs, merge_runs
from batchlens.plant import MAX_GAP_SECONDS
from batchlens.runtime import materialize
from batchlens.schemas import READING_KEY, READINGS, SERIES_KEY, Table
from batchlens.sources.store import Commit, TableStore
from batchlens.streaming.runner import (
    REJECTED_MESSAGES,
    run_until_caught_up,
    deduplicate_with_state,
    reject_messages,
    start_stream,
)

WINDOW_LENGTH = "15 minutes"
WINDOW_STEP = "5 minutes"

SEEN_VALUES = Table("seen_values", READINGS.ddl, (*READING_KEY, "value"), "ts", "day")
SLIDING_WINDOWS = Table(
    "sliding_windows",
    "unit_id bigint, sensor string, window_start timestamp_ntz, reading_count bigint, "
    "mean_value double, min_value double, max_value double, value_sum double",
    key=(*SERIES_KEY, "window_start"),
    time_column="window_start",
    period="day",
)

SEEN_TIMES = Table(
    "seen_times",
    "unit_id bigint, sensor string, ts timestamp_ntz",
    key=tuple(READING_KEY),
    time_column="ts",
    period="day",
)
# Partition by session end, so the sessions that new readings can affect are in recent partitions.
LOGGING_SESSIONS = Table(
    "logging_sessions",
    "unit_id bigint, sensor string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "reading_count bigint",
    key=(*SERIES_KEY, "session_start"),
    time_column="session_end",
)
_RUN_COLUMNS = [*SERIES_KEY, "run_start", "run_end", "run_length"]


def start_sliding_statistics(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain count, mean, min and max per sliding window. Resent values are deduplicated."""
    store.create(REJECTED_MESSAGES, SEEN_VALUES, SLIDING_WINDOWS)
    return start_stream("sliding_statistics", feed, store, _update_windows, every)


def _update_windows(messages: DataFrame, commit: Commit) -> None:
    new_readings = deduplicate_with_state(
        reject_messages(messages, live_rejection_reason(), commit), SEEN_VALUES, commit
    )
    increments = new_readings.select(
        *SERIES_KEY,
        window("ts", WINDOW_LENGTH, WINDOW_STEP).start.alias("window_start"),
        lit(1).alias("reading_count"),
        *(col("value").alias(name) for name in ("min_value", "max_value", "value_sum")),
    )
    key = list(SLIDING_WINDOWS.key)
    stored = commit.store.read(
        SLIDING_WINDOWS, commit.store.scope(increments, "window_start")
    )
    windows = (
        stored.join(increments.hint("merge"), key, "left_semi")
        .unionByName(increments, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("value_sum").alias("value_sum"),
        )
        .withColumn("mean_value", col("value_sum") / col("reading_count"))
    )
    commit.upsert(SLIDING_WINDOWS, windows)


def start_logging_sessions(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per continuous sensor session. A late reading may merge two sessions."""
    store.create(REJECTED_MESSAGES, SEEN_TIMES, LOGGING_SESSIONS)
    return start_stream("logging_sessions", feed, store, _update_sessions, every)


def _update_sessions(messages: DataFrame, commit: Commit) -> None:
    new_readings = deduplicate_with_state(
        reject_messages(messages, live_rejection_reason(), commit), SEEN_TIMES, commit
    )
    runs = find_runs(new_readings, SERIES_KEY, "ts", lit(True), lit(0), MAX_GAP_SECONDS)
    runs = materialize(runs.select(_RUN_COLUMNS))
    bounds = runs.groupBy(*SERIES_KEY).agg(
        add_seconds(F.min("run_start"), -MAX_GAP_SECONDS).alias("earliest"),
        add_seconds(F.max("run_end"), MAX_GAP_SECONDS).alias("latest"),
    )
    overlaps_bounds = (col("session_end") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    recent = commit.store.read(
        LOGGING_SESSIONS, commit.store.scope_since(bounds, "earliest")
    )
    candidates = LOGGING_SESSIONS.conform(
        recent.join(bounds, SERIES_KEY).where(overlaps_bounds)
    )
    merged = merge_runs(runs.union(candidates), SERIES_KEY, MAX_GAP_SECONDS)
    commit.upsert(
        LOGGING_SESSIONS, merged.toDF(*candidates.columns), replacing=candidates
    )


def stream_sliding_statistics(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the entire feed and return the sliding windows table.

    Windows last 15 minutes and slide by 5 minutes. Only messages received within an hour after
    their event time are included.
    """
    store = run_until_caught_up(spark, table_dir, output_dir, start_sliding_statistics)
    return store.read(SLIDING_WINDOWS).drop("value_sum")


def stream_logging_sessions(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the entire feed and return the logging sessions table.

    A session ends when a sensor has no on-time message for more than three minutes.
    """
    return run_until_caught_up(
        spark, table_dir, output_dir, start_logging_sessions
    ).read(LOGGING_SESSIONS)
