"""Shared streaming helpers: the file source, exactly-once commits and message rejection."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators.versions import filter_new_rows
from batchlens.runtime import materialize
from batchlens.schemas import READING_FEED, Table
from batchlens.sources.folders import Folder
from batchlens.sources.store import Commit, TableStore

MAX_BYTES_PER_MICRO_BATCH = 16 * 1024**3

REJECTED_MESSAGES = Table("set_aside_messages", f"{READING_FEED.ddl}, reason string")


def read_stream(
    spark: SparkSession, source_dir: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files from ``source_dir`` using its declared schema."""
    if not Folder(spark, source_dir).exists(f"{table.name}.parquet"):
        raise FileNotFoundError(f"there is no {table.name}.parquet in {source_dir}")
    reader = spark.readStream.schema(table.ddl)
    if max_files is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_MICRO_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{source_dir}/{{{table.name}.parquet}}")


def start_stream(
    name: str,
    source: DataFrame,
    store: TableStore,
    process_micro_batch: Callable[[DataFrame, Commit], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_micro_batch`` with one commit per micro-batch.

    The commit id includes the micro-batch id, so a committed micro-batch is skipped if Spark replays
    it after a restart. If ``every`` sets a trigger interval, such as ``"1 minute"``, the query keeps
    running; otherwise it stops after processing all available data.
    """
    checkpoint = Folder(store.spark, f"{store.location}/streams/{name}")

    def commit_once(rows: DataFrame, micro_batch_id: int) -> None:
        # Restarting without the checkpoint resets micro-batch ids to 0, but assigns a new query id.
        commit_id = f"{json.loads(checkpoint.read('metadata'))['id']}-{micro_batch_id}"
        if not store.has_commit(commit_id):
            with store.commit(commit_id) as commit:
                process_micro_batch(rows, commit)
        elif output_mode != "append":
            # Stateful operators save their state only when their output is consumed.
            rows.write.format("noop").mode("append").save()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        source.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.location)
        .trigger(**trigger)
        .foreachBatch(commit_once)
        .start()
    )


def run_until_caught_up(
    spark: SparkSession,
    table_dir: str,
    output_dir: str | None,
    start_query: Callable[[DataFrame, TableStore], StreamingQuery],
) -> TableStore:
    """Run a query until it has processed the entire feed, and return its output store."""
    store = TableStore(spark, table_dir).writing_to(output_dir)
    start_query(read_stream(spark, table_dir, READING_FEED), store).awaitTermination()
    return store


def reject_messages(messages: DataFrame, reason: Column, commit: Commit) -> DataFrame:
    """Append messages with a non-null ``reason`` to ``REJECTED_MESSAGES`` and return the rest."""
    messages = messages.withColumn("reason", reason)
    commit.append(REJECTED_MESSAGES, messages.where(col("reason").isNotNull()))
    return messages.where(col("reason").isNull()).drop("reason")


def deduplicate_with_state(
    rows: DataFrame, state_table: Table, commit: Commit
) -> DataFrame:
    """Deduplicate ``rows`` against ``state_table``, then record and return the new rows."""
    stored = commit.store.read(
        state_table, commit.store.scope(rows, state_table.time_column)
    )
    new_rows = materialize(
        filter_new_rows(state_table.conform(rows).distinct(), stored, state_table.key)
    )
    commit.append(state_table, new_rows)
    return new_rows


def append_or_upsert(rows: DataFrame, table: Table, commit: Commit) -> None:
    """Append if every row is flagged ``is_new``, avoiding partition rewrites; otherwise upsert."""
    write = commit.append if rows.where(~col("is_new")).isEmpty() else commit.upsert
    write(table, rows)
