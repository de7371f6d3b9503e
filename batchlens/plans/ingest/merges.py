"""Merge jobs that, unlike the strict loader, recover valid lines and upsert corrected rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from batchlens.functions.columns import nan_to_null
from batchlens.functions.messages import MESSAGE_ORDER, invalid_reason, is_valid_message
from batchlens.functions.naming import is_idle
from batchlens.operators.versions import filter_new_rows, deduplicate_by_key
from batchlens.plans.ingest.diagnostics import find_invalid_cells
from batchlens.plans.ingest.screening import (
    QUARANTINED_FILES,
    accepted_rows,
    refused_files,
    screen_files,
)
from batchlens.runtime import materialize, run_concurrently
from batchlens.schemas import (
    BATCH_INFO,
    INBOX_FILES,
    READING_FEED,
    READING_KEY,
    READINGS,
    Table,
)
from batchlens.sources.formats import BATCH_FILE, LINE_ORDER, SENSOR_FILE, sensor_lines
from batchlens.sources.store import TableStore

QUARANTINED_LINES = Table(
    "quarantined_lines",
    "file_id bigint, line_no bigint, column_name string, problem string, cell string",
    key=("file_id", "line_no", "column_name"),
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages", f"{READING_FEED.ddl}, reason string", key=("message_id",)
)

# Feed readings store their source message's metadata so older messages can't undo a correction.
FEED_READINGS = READINGS.extended(
    "received_at timestamp_ntz, message_id bigint, outcome string"
)

_VERSION_DDL = (
    "unit_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, batch_id string, "
    "arrived_at timestamp_ntz, file_id bigint, line_no bigint, id bigint"
)
# Nulls sort first, so file lines always take precedence over stored rows, which only have an id.
_VERSION_ORDER = [*LINE_ORDER, "id"]
CURRENT_BATCHES = Table(
    "current_batches", f"{_VERSION_DDL}, versions bigint", key=("unit_id", "start_date")
)
UNDATED_BATCHES = Table("undated_batches", _VERSION_DDL)
MERGED_BATCH_SOURCES = Table("merged_batch_sources", "file_id bigint, id bigint")


def load_valid_lines(files: DataFrame, store: TableStore) -> None:
    """Insert the first valid line for each new reading key and quarantine invalid cells."""
    store.create(SENSOR_FILE.table, QUARANTINED_LINES)
    lines = materialize(sensor_lines(files))
    valid = lines.where(col("ts").isNotNull() & col("value").isNotNull())
    valid = valid.select(*READING_KEY, *LINE_ORDER, "value")
    deduped = deduplicate_by_key(valid, READING_KEY, LINE_ORDER, keep="first")
    new_rows = filter_new_rows(
        deduped, store.read(READINGS, store.scope(valid, "ts")), READING_KEY
    )
    with store.commit() as commit:
        commit.append(SENSOR_FILE.table, new_rows)
        commit.append_absent(QUARANTINED_LINES, find_invalid_cells(lines, SENSOR_FILE))


def merge_feed(feed: DataFrame, store: TableStore) -> None:
    """Upsert the latest valid message for each reading key and quarantine invalid messages."""
    store.create(FEED_READINGS, QUARANTINED_MESSAGES)
    valid = feed.where(is_valid_message())
    stored = store.read(FEED_READINGS, store.scope(valid, "ts")).select(
        *READING_KEY, struct("value", *MESSAGE_ORDER, "outcome").alias("stored")
    )
    stored_version = struct(
        *(col(f"stored.{name}").alias(name) for name in MESSAGE_ORDER)
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored.value") != col("value"), "updated")
        .otherwise(col("stored.outcome"))
    )
    changes = (
        deduplicate_by_key(valid, READING_KEY, MESSAGE_ORDER)
        .join(stored.hint("merge"), READING_KEY, "left")
        .where(struct(*MESSAGE_ORDER) > stored_version)
        .withColumn("outcome", outcome)
    )
    invalid = (
        feed.where(~is_valid_message())
        .distinct()
        .withColumn("reason", invalid_reason())
    )
    with store.commit() as commit:
        commit.upsert(FEED_READINGS, changes)
        commit.append_absent(QUARANTINED_MESSAGES, invalid)


def merge_batch_versions(files: DataFrame, store: TableStore) -> None:
    """Merge stored batch rows and batch files into one current record per unit and start date.

    The merge is incremental: previously merged rows and files are skipped.
    """
    store.create(
        CURRENT_BATCHES, UNDATED_BATCHES, MERGED_BATCH_SOURCES, QUARANTINED_FILES
    )
    merged_sources = store.read(MERGED_BATCH_SOURCES)
    new_files = filter_new_rows(
        files.where(BATCH_FILE.matches()), merged_sources, ["file_id"]
    )
    new_rows = filter_new_rows(store.read(BATCH_INFO), merged_sources, ["id"])
    screened = materialize(screen_files(new_files, BATCH_FILE))
    stored_versions = new_rows.withColumn("batch_id", when(~is_idle(), col("batch_id")))
    versions = UNDATED_BATCHES.conform(stored_versions).union(
        UNDATED_BATCHES.conform(accepted_rows(screened))
    )
    has_start = col("start_date").isNotNull()
    current = _latest_versions(versions.where(has_start), store.read(CURRENT_BATCHES))
    sources = MERGED_BATCH_SOURCES.conform(screened).union(
        MERGED_BATCH_SOURCES.conform(new_rows)
    )
    with store.commit() as commit:
        writes = [
            partial(commit.upsert, CURRENT_BATCHES, current),
            partial(commit.append, UNDATED_BATCHES, versions.where(~has_start)),
            partial(commit.append, MERGED_BATCH_SOURCES, sources),
            partial(
                commit.append_absent,
                QUARANTINED_FILES,
                refused_files(new_files, screened),
            ),
        ]
        run_concurrently(store.spark, writes)


def _latest_versions(versions: DataFrame, current: DataFrame) -> DataFrame:
    key_cols = list(CURRENT_BATCHES.key)
    latest_version = F.max(struct(*_VERSION_ORDER, "end_date", "batch_id"))
    return (
        versions.withColumn("versions", lit(1))
        .unionByName(current.join(versions, key_cols, "left_semi"))
        .groupBy(*key_cols)
        .agg(latest_version.alias("winner"), F.sum("versions").alias("versions"))
        .select(*key_cols, "winner.*", "versions")
    )


def salvage_sensor_files(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid lines from all sensor files in the inbox and return the inserted readings.

    Existing readings are never updated. If files share a key, the earliest file takes precedence.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    load_valid_lines(store.read(INBOX_FILES), store)
    inserted = store.read(SENSOR_FILE.table).where(col("file_id").isNotNull())
    return inserted.withColumn("value", nan_to_null("value"))


def upsert_feed_readings(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the live feed into the readings and return every reading with its merge outcome.

    ``outcome`` is ``inserted``, ``updated`` or ``kept``. The most recently received message sets a
    reading's value, regardless of how late it arrived.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    merge_feed(store.read(READING_FEED), store)
    return store.read(FEED_READINGS).select(
        *READING_KEY,
        nan_to_null("value").alias("value"),
        coalesce("outcome", lit("kept")).alias("outcome"),
    )


def upsert_batch_info(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return one current record per batch interval, so resent files add no duplicates.

    Intervals are keyed by unit and start date. The latest file line overrides earlier lines and
    stored rows. ``origin`` is the source of the current record and ``versions`` its version count.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    merge_batch_versions(store.read(INBOX_FILES), store)
    origin = when(col("file_id").isNull(), "stored").otherwise("file")
    return store.read(CURRENT_BATCHES).select(
        "unit_id",
        "start_date",
        "end_date",
        "batch_id",
        origin.alias("origin"),
        "versions",
    )
