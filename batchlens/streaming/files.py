"""Streaming ingestion of sensor files, with later exports overwriting earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.columns import nan_to_null
from batchlens.operators.versions import get_rows_to_upsert
from batchlens.plans.ingest.screening import (
    QUARANTINED_FILES,
    accepted_rows,
    refused_files,
    screen_files,
)
from batchlens.runtime import materialize, output_folder
from batchlens.schemas import INBOX_FILES, READING_KEY
from batchlens.sources.formats import FILE_ORDER, SENSOR_FILE
from batchlens.sources.store import Commit, TableStore
from batchlens.streaming.runner import read_stream, start_stream, append_or_upsert

EXPORTED_READINGS = SENSOR_FILE.table.extended("arrived_at timestamp_ntz")


def start_file_ingest(
    files: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert readings from accepted sensor files; the latest file to arrive takes precedence."""
    store.create(EXPORTED_READINGS, QUARANTINED_FILES)
    return start_stream("sensor_files", files, store, _process_micro_batch, every)


def _process_micro_batch(files: DataFrame, commit: Commit) -> None:
    validated = materialize(screen_files(files, SENSOR_FILE))
    incoming = EXPORTED_READINGS.conform(accepted_rows(validated))
    stored = commit.store.read(EXPORTED_READINGS, commit.store.scope(incoming, "ts"))
    changed = materialize(get_rows_to_upsert(incoming, stored, READING_KEY, FILE_ORDER))
    append_or_upsert(changed, EXPORTED_READINGS, commit)
    commit.append_absent(QUARANTINED_FILES, refused_files(files, validated))


def stream_ingest_sensor_files(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the inbox into a separate readings table and return that table.

    Unlike the batch loader, this accepts overlapping files. ``file_id`` identifies each value's
    source file.
    """
    store = TableStore(spark, output_folder(spark, output_dir))
    start_file_ingest(
        read_stream(spark, table_dir, INBOX_FILES), store
    ).awaitTermination()
    return store.read(SENSOR_FILE.table).withColumn("value", nan_to_null("value"))
