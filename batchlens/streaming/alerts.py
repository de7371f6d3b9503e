"""Alerts that open when twin sensors disagree in the live feed and clear when they reconverge.

Only minutes above the tolerance or below the clear threshold affect alert state. An alert is a run
of minutes above the tolerance, cleared by the next minute below the clear threshold. New messages
can change any minute, so each series is replayed from its earliest affected minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.clock import MINUTE, round_to_minute, add_seconds
from batchlens.functions.messages import live_rejection_reason
from batchlens.functions.naming import lookup_by_sensor_type, get_sensor_type
from batchlens.operators.ordered import SlicedSeries, max_of
from batchlens.operators.runs import find_runs
from batchlens.operators.twins import minute_differences
from batchlens.plant import TWIN_TOLERANCE
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import READING_FEED, TWIN_KEY, Table
from batchlens.sources.store import Commit, TableStore
from batchlens.streaming.runner import (
    REJECTED_MESSAGES,
    run_until_caught_up,
    deduplicate_with_state,
    reject_messages,
    start_stream,
)

# Hysteresis: an alert clears below this fraction of the tolerance, to prevent flapping.
CLEAR_THRESHOLD_RATIO = 0.5

SEEN_MESSAGES = Table("seen_messages", READING_FEED.ddl, ("message_id",), "ts", "day")
# Alerts are partitioned by the month they cleared, with open alerts in the last partition.
ALERTS = Table(
    "disagreement_alerts",
    "unit_id bigint, sensor_type string, raised_at timestamp_ntz, cleared_at timestamp_ntz, "
    "max_abs_difference double, peaked_at timestamp_ntz",
    key=(*TWIN_KEY, "raised_at"),
    time_column="cleared_at",
)


def start_disagreement_alerts(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per alert, updating it as the alert peaks and clears."""
    store.create(REJECTED_MESSAGES, SEEN_MESSAGES, ALERTS)
    return start_stream("disagreement_alerts", feed, store, _process_micro_batch, every)


def _process_micro_batch(messages: DataFrame, commit: Commit) -> None:
    new_messages = deduplicate_with_state(
        reject_messages(messages, live_rejection_reason(), commit),
        SEEN_MESSAGES,
        commit,
    )
    changed_series = new_messages.groupBy(
        "unit_id", get_sensor_type().alias("sensor_type")
    ).agg(round_to_minute(F.min("ts")).alias("replay_from"))
    was_cleared = coalesce(col("cleared_at") < col("replay_from"), lit(False))
    recent = commit.store.read(
        ALERTS, commit.store.scope_since(changed_series, "replay_from")
    )
    affected = recent.join(changed_series, TWIN_KEY).where(~was_cleared)

    # If an alert's peak is unaffected, one row summarises its history, however long it has been open.
    # If the peak may change, the alert is replayed from its start.
    peak_unaffected = col("peaked_at") < col("replay_from")
    peak = struct(
        col("max_abs_difference").alias("size"), col("peaked_at").alias("date")
    )
    retained_peaks = affected.where(peak_unaffected).select(
        *TWIN_KEY, "raised_at", peak
    )
    replay_starts = materialize(
        changed_series.union(
            affected.where(~peak_unaffected).select(*TWIN_KEY, "raised_at")
        )
        .groupBy(*TWIN_KEY)
        .agg(F.min("replay_from").alias("replay_from"))
    )
    minutes = _replayed_minutes(replay_starts, new_messages, commit.store).union(
        retained_peaks
    )
    commit.upsert(ALERTS, _build_alerts(minutes), replacing=affected)


def _replayed_minutes(
    replay_starts: DataFrame, new_messages: DataFrame, store: TableStore
) -> DataFrame:
    messages = (
        store.read(
            SEEN_MESSAGES,
            store.scope_since(replay_starts, add_seconds("replay_from", -MINUTE)),
        )
        .unionByName(new_messages)
        .withColumn("sensor_type", get_sensor_type())
        .join(broadcast_if_small(replay_starts), TWIN_KEY)
        .where(round_to_minute("ts") >= col("replay_from"))
    )
    peak = struct(F.abs("difference").alias("size"), "date")
    return minute_differences(messages).select(*TWIN_KEY, "date", peak.alias("peak"))


def _build_alerts(minutes: DataFrame) -> DataFrame:
    abs_diff = col("peak.size")
    tolerance = lookup_by_sensor_type(TWIN_TOLERANCE)
    outside_deadband = minutes.where(
        ~abs_diff.between(CLEAR_THRESHOLD_RATIO * tolerance, tolerance)
    )
    runs = materialize(
        find_runs(outside_deadband, TWIN_KEY, "date", abs_diff > tolerance, "peak")
    )
    is_alert = col("state")
    raised_at = when(is_alert, col("run_start")).otherwise(col("previous_start"))
    return (
        SlicedSeries.by_time(runs, TWIN_KEY, "run_start")
        .with_preceding(previous_start=max_of("run_start"))
        .result()
        .groupBy(*TWIN_KEY, raised_at.alias("raised_at"))
        .agg(
            F.min(when(~is_alert, col("run_start"))).alias("cleared_at"),
            F.max("run_max").size.alias("max_abs_difference"),
            F.max("run_max").date.alias("peaked_at"),
        )
        .dropna(subset="raised_at")
    )


def stream_disagreement_alerts(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the entire feed and return the alerts table.

    ``cleared_at`` is null while an alert is open. Missing data never clears an alert.
    """
    store = run_until_caught_up(spark, table_dir, output_dir, start_disagreement_alerts)
    return store.read(ALERTS).drop("peaked_at")
