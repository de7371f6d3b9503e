"""Twin sensor differences from the live feed, computed once both readings of a minute arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.clock import MINUTE, minute_key, add_seconds
from batchlens.functions.messages import MESSAGE_ORDER, live_rejection_reason
from batchlens.operators.twins import join_twin_readings, split_twin_readings
from batchlens.operators.versions import filter_new_rows, get_rows_to_upsert
from batchlens.runtime import materialize
from batchlens.schemas import READING_FEED, READING_KEY, TWIN_KEY, Table
from batchlens.sources.store import Commit, TableStore
from batchlens.streaming.runner import (
    REJECTED_MESSAGES,
    run_until_caught_up,
    reject_messages,
    start_stream,
    append_or_upsert,
)

FIRST_MESSAGES = Table(
    "first_messages", READING_FEED.ddl, tuple(READING_KEY), "ts", "day"
)
LIVE_PAIRS = Table(
    "live_pairs",
    "unit_id bigint, sensor_type string, ts1 timestamp_ntz, ts2 timestamp_ntz, "
    "date timestamp_ntz, difference double",
    key=(*TWIN_KEY, "ts1", "ts2"),
    time_column="date",
    period="day",
)


def start_sensor_difference(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append pairs of on-time readings, using the first message received for each reading key.

    If that message reaches the stream out of order, the reading's pairs are updated.
    """
    store.create(REJECTED_MESSAGES, FIRST_MESSAGES, LIVE_PAIRS)
    return start_stream("sensor_difference", feed, store, _process_micro_batch, every)


def _process_micro_batch(messages: DataFrame, commit: Commit) -> None:
    valid = reject_messages(messages, live_rejection_reason(), commit)
    minute = minute_key("ts").alias("minute")
    scope = commit.store.scope(
        valid, add_seconds("ts", -MINUTE), add_seconds("ts", MINUTE)
    )
    stored = (
        commit.store.read(FIRST_MESSAGES, scope)
        .select("*", minute)
        .join(
            valid.select("unit_id", minute).distinct(),
            ["unit_id", "minute"],
            "left_semi",
        )
        .drop("minute")
    )
    changed = materialize(
        get_rows_to_upsert(valid, stored, READING_KEY, MESSAGE_ORDER, keep="first")
    )
    append_or_upsert(changed, FIRST_MESSAGES, commit)

    # is_new is true for inserted readings, false for updated ones and null for unchanged ones.
    readings = changed.unionByName(
        filter_new_rows(stored, changed, READING_KEY), allowMissingColumns=True
    )
    pairs = join_twin_readings(*split_twin_readings(readings)).withColumn(
        "is_new", greatest("is_new1", "is_new2")
    )
    pairs = materialize(
        pairs.select(*LIVE_PAIRS.schema.names, "is_new").dropna(subset="is_new")
    )
    append_or_upsert(pairs, LIVE_PAIRS, commit)


def stream_sensor_difference(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the entire feed and return the live pairs table.

    Only messages received within an hour after their event time are included; the rest are stored
    with a rejection reason.
    """
    return run_until_caught_up(
        spark, table_dir, output_dir, start_sensor_difference
    ).read(LIVE_PAIRS)
