"""Streaming results must be independent of input order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from batchlens.catalog import QUERIES_BY_SUBJECT
from batchlens.runtime import run_concurrently
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, INBOX_FILES, READING_FEED
from batchlens.sources.store import Commit, TableStore, read_table
from batchlens.streaming import alerts, live_summary, pairs, windows
from batchlens.streaming.runner import REJECTED_MESSAGES, read_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    minute,
    rows_of,
)


def write_source_file(source_dir: Path, table_name: str, rows: pa.Table) -> None:
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(rows, table_dir / f"{file_index}.parquet")
    os.utime(table_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)


class Feed:
    """Writes test messages to a file source and runs a streaming query on them."""

    def __init__(self, spark, base_dir: Path, query):
        self.source = base_dir / "source"
        self.output = str(base_dir / "output")
        self.run = partial(query, spark, str(self.source), self.output)
        self._sent = 0

    def send(self, *messages: tuple, unit_id: int = 1) -> Feed:
        """Write (sensor, event minute, value, received minute) messages to a new source file."""
        rows = [
            (
                message_id,
                unit_id,
                sensor,
                minute(event_minute),
                float(value),
                minute(received_minute),
            )
            for message_id, (sensor, event_minute, value, received_minute) in enumerate(
                messages, self._sent
            )
        ]
        self._sent += len(rows)
        write_source_file(
            self.source, READING_FEED.name, make_arrow_table(rows, READING_FEED.ddl)
        )
        return self


def test_results_are_independent_of_order_batching_restarts_and_replays(
    spark, awkward_dir, tmp_path
):
    source_dir = tmp_path / "source"
    for name in ("batch_info", "batch_phase"):
        write_source_file(
            source_dir, name, pq.read_table(f"{awkward_dir}/{name}.parquet")
        )
    queries = QUERIES_BY_SUBJECT["streaming"]
    jobs = [
        partial(query_fn, spark, str(source_dir), str(tmp_path / query_fn.__name__))
        for query_fn in queries
    ]

    # The edge-case tables are shuffled, so each of the three splits spans the full time range.
    for split_index in range(3):
        for table in (READING_FEED, INBOX_FILES):
            rows = pq.read_table(f"{awkward_dir}/{table.name}.parquet")
            write_source_file(source_dir, table.name, rows[split_index::3])
        results = run_concurrently(spark, jobs)
        if split_index == 1:
            # Simulate each stream crashing after its table writes but before the checkpoint commit.
            for commit_file in list(tmp_path.glob("*/streams/*/commits/*1*")):
                commit_file.unlink()

    for query, result_df in zip(queries, results):
        assert_same_rows(result_df, run_sql_definition(awkward_dir, query.__name__))


def test_failed_micro_batch_is_fully_reprocessed(spark, tmp_path, monkeypatch):
    harness = Feed(spark, tmp_path, windows.stream_sliding_statistics)
    harness.send(
        ("ph1", 122, 7, 122),
        ("ph1", 122, 7, 123),
        ("ph1", 122, 8, 124),
        ("ph1", 0, 9, 124),
    )

    def failing_upsert(*_):
        raise ConnectionError("the cluster is gone")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Commit, "upsert", failing_upsert)
        harness.run()

    expected = [
        (1, "ph1", minute(start), 2, 7.5, 7.0, 8.0) for start in (110, 115, 120)
    ]
    assert_same_rows(harness.run(), expected)
    rejected_df = read_table(spark, harness.output, REJECTED_MESSAGES)
    assert rows_of(rejected_df.select("reason")) == [("late",)]


def test_late_message_merges_two_sessions_in_running_stream(spark, tmp_path):
    harness = Feed(spark, tmp_path, windows.stream_logging_sessions)
    store = TableStore(spark, harness.output)
    harness.send(("ph1", 357, 7, 357), ("ph1", 363, 7, 363)).send(("ph1", 357, 7, 364))
    source_df = read_stream(spark, str(harness.source), READING_FEED, max_files=1)
    stream = windows.start_logging_sessions(source_df, store, every="0 seconds")
    try:
        stream.processAllAvailable()
        assert store.read(windows.LOGGING_SESSIONS).count() == 2
    finally:
        stream.stop()

    merged_df = harness.send(("ph1", 360, 7, 400)).run()
    assert rows_of(merged_df) == [(1, "ph1", minute(357), minute(363), 3)]


def test_pair_is_updated_when_earliest_message_is_processed_last(spark, tmp_path):
    harness = Feed(spark, tmp_path, pairs.stream_sensor_difference)
    harness.send(("ph1", -0.25, 7, 5), ("ph2", 0.25, 7.5, 1))
    assert rows_of(harness.run().select("date", "difference")) == [(minute(0), 0.5)]
    harness.send(("ph1", -0.25, 6, 0), ("ph2", 0.25, 9, 2))
    assert rows_of(harness.run().select("date", "difference")) == [(minute(0), 1.5)]


def test_alert_stays_open_between_thresholds_and_updates_on_late_messages(
    spark, tmp_path
):
    harness = Feed(spark, tmp_path, alerts.stream_disagreement_alerts)

    def send_and_collect_alerts(*differences: tuple[int, float]) -> list[tuple]:
        for ts, difference in differences:
            harness.send(("temp1", ts, 30, ts), ("temp2", ts, 30 + difference, ts))
        return sorted(rows_of(harness.run().drop("unit_id", "sensor_type")))

    assert send_and_collect_alerts((0, 0), (1, 1), (3, -2), (4, 0.5)) == [
        (minute(1), None, 2.0)
    ]
    assert send_and_collect_alerts((5000, 1), (5001, 0.25)) == [
        (minute(1), minute(5001), 2.0)
    ]
    # A second pair of messages averages the peak difference to zero, which closes the alert.
    assert send_and_collect_alerts((3, 2)) == [
        (minute(1), minute(3), 1.0),
        (minute(5000), minute(5001), 1.0),
    ]
    assert send_and_collect_alerts((1, -1)) == [(minute(5000), minute(5001), 1.0)]


def test_corrected_outlier_does_not_affect_summary(spark, tmp_path):
    harness = Feed(spark, tmp_path, live_summary.stream_batch_summary)
    interval_ddl = (
        "id bigint, unit_id bigint, start_date timestamp_ntz, end_date timestamp_ntz"
    )
    for name, column, label in [
        ("info", "id", "KV1"),
        ("phase", "phase", "cultivation"),
    ]:
        rows = make_arrow_table(
            [(1, 1, minute(0), minute(99), label)],
            f"{interval_ddl}, batch_{column} string",
        )
        write_source_file(harness.source, f"batch_{name}", rows)

    harness.send(("ph1", 1, 7, 1), ("ph1", 2, 1e300, 2), ("ph1", 70, 7, 70)).run()
    corrected_df = harness.send(("ph1", 2, 4, 9000)).run()
    assert rows_of(corrected_df) == [(1, "KV1", 3, None, None, 6.0, None)]
