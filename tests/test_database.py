"""Test database reads and writes using the embedded Derby database that ships with Spark."""

from __future__ import annotations

import pytest
from batchlens.schemas import BATCH_INFO
from batchlens.sources.database import Database, open_database
from batchlens.sources.store import read_table
from tests.support import assert_same_rows, parse_time


@pytest.fixture
def database(spark):
    with open_database(spark) as db:
        yield db


def test_task_retry_after_commit_does_not_insert_duplicates(
    spark, database, small_dir, monkeypatch
):
    batches_df = read_table(spark, small_dir, BATCH_INFO)
    original_insert = Database.insert

    def insert_with_simulated_retry(self, table, rows, together):
        if not self.count(table.name):
            original_insert(self, table, batches_df.limit(2), together)
            rows = batches_df
        original_insert(self, table, rows, ["unit_id"])

    monkeypatch.setattr(Database, "insert", insert_with_simulated_retry)
    database.insert_absent(BATCH_INFO, batches_df)
    assert_same_rows(database.read(BATCH_INFO), batches_df)
