"""A live table of each sensor's latest reading and the time its last message was received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.messages import MESSAGE_ORDER, is_valid_message
from batchlens.schemas import SERIES_KEY, Table
from batchlens.sources.store import Commit, TableStore
from batchlens.streaming.runner import run_until_caught_up, start_stream

SENSOR_STATUS = Table(
    "sensor_status",
    "unit_id bigint, sensor string, latest_ts timestamp_ntz, latest_value double, "
    "message_id bigint, last_heard_at timestamp_ntz",
    key=tuple(SERIES_KEY),
)


def start_sensor_status(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the status table. Uses Spark's state store, as state is only one row per sensor."""
    store.create(SENSOR_STATUS)
    latest = F.max(struct("ts", *MESSAGE_ORDER, "value"))
    status = (
        feed.where(is_valid_message())
        .groupBy(*SERIES_KEY)
        .agg(
            latest.ts.alias("latest_ts"),
            latest.value.alias("latest_value"),
            latest.message_id.alias("message_id"),
            F.max("received_at").alias("last_heard_at"),
        )
    )
    return start_stream(
        "sensor_status",
        status,
        store,
        _process_micro_batch,
        every,
        output_mode="update",
    )


def _process_micro_batch(changed: DataFrame, commit: Commit) -> None:
    commit.upsert(SENSOR_STATUS, changed)


def stream_sensor_status(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the entire feed and return the status table.

    A backlog of old readings advances ``last_heard_at`` without changing the latest reading.
    """
    return run_until_caught_up(spark, table_dir, output_dir, start_sensor_status).read(
        SENSOR_STATUS
    )
