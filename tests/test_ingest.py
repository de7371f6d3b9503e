"""Test ingestion from directories on disk. Malformed input files are synthetic."""

from __future__ import annotations

import math
import os

import pytest

from batchlens.plans import application
from batchlens.plans.batches import refresh
from batchlens.plans.ingest import merges
from batchlens.schemas import BATCH_INFO, INBOX_FILES, READING_FEED, READINGS
from batchlens.sources.store import Commit, TableStore, read_table
from tests.deliveries import SINGLE_UNIT_FILES, write_delivery
from tests.support import (
    assert_same_rows,
    parse_time,
    run_sql_definition,
    make_df,
    rows_of,
)


def test_single_unit_pipeline_end_to_end(spark, tmp_path):
    inbox = write_delivery(tmp_path / "in box", SINGLE_UNIT_FILES)
    table_dir = str(tmp_path / "my tables")
    results_dir = str(tmp_path / "results")
    for _ in range(2):
        application.run_application(spark, inbox, table_dir, results_dir, unit_id=5)
        overview = application.results_overview(spark, results_dir)
        assert rows_of(overview) == [
            (5, "007", "1 days 01:01:01", 30.5, 30.5, None, 7.25, 2)
        ]

    stored_df = (
        read_table(spark, table_dir, READINGS)
        .where("sensor = 'ph1'")
        .select("ts", "value")
    )
    assert_same_rows(
        stored_df, [(parse_time("02:10"), 7.0), (parse_time("02:11"), math.nan)]
    )


def test_failed_stage_skips_downstream_stages(spark, tmp_path):
    results_dir = tmp_path / "results"
    with pytest.raises(application.StageFailed, match="load"):
        application.run_application(
            spark, str(tmp_path / "absent"), str(tmp_path), str(results_dir)
        )
    assert not results_dir.exists()


@pytest.mark.parametrize(
    ("query", "side_table"),
    [
        (merges.salvage_sensor_files, merges.QUARANTINED_LINES),
        (merges.upsert_feed_readings, merges.QUARANTINED_MESSAGES),
        (merges.upsert_batch_info, merges.UNDATED_BATCHES),
        (refresh.refresh_batch_summary, READINGS),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, query, side_table):
    row_counts = []
    for _ in range(2):
        result = query(spark, awkward_dir, str(tmp_path))
        row_counts.append(read_table(spark, str(tmp_path), side_table).count())
    assert_same_rows(result, run_sql_definition(awkward_dir, query.__name__))
    assert row_counts[0] == row_counts[1] > 0


def test_out_of_order_message_does_not_overwrite_correction(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for message_id, value, received_at in [(2, 7.5, "09:00"), (1, 7.0, "01:01")]:
        message = (
            message_id,
            1,
            "ph1",
            parse_time("01:00"),
            value,
            parse_time(received_at),
        )
        merges.merge_feed(make_df(spark, [message], READING_FEED.ddl), store)
    assert rows_of(store.read(READINGS)) == [(1, "ph1", parse_time("01:00"), 7.5)]


def test_refresh_upserts_only_batches_with_new_readings(spark, small_dir, monkeypatch):
    original_upsert, row_counts = Commit.upsert, []

    def count_and_upsert(commit, table, rows):
        row_counts.append(rows.count())
        original_upsert(commit, table, rows)

    monkeypatch.setattr(Commit, "upsert", count_and_upsert)
    refreshed_df = refresh.refresh_batch_summary(spark, small_dir)
    assert (
        0
        < sum(row_counts)
        == refreshed_df.where("added_count > 0").count()
        < refreshed_df.count()
    )
