"""Tests for table storage: plain Parquet compatibility, atomic commits and partition pruning."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from batchlens.schemas import READINGS, Table
from batchlens.sources.folders import Folder
from batchlens.sources.store import BUCKETS_SETTING, TableStore
from tests.support import assert_same_rows, parse_time, make_df, write_tables

MARCH, APRIL, LATER = (
    (1, "ph1", parse_time(time_str), 7.0) for time_str in ("02:30", "30:00", "50:00")
)
OTHER_UNIT_ROW = (2, *APRIL[1:])


@pytest.fixture
def store(spark, tmp_path):
    source_store = TableStore(spark, write_tables(tmp_path / "given", readings=[MARCH]))
    return source_store.writing_to(str(tmp_path / "own"))


def make_readings_df(store, *rows):
    return make_df(store.spark, rows, READINGS.ddl)


def with_value(row, value):
    return (*row[:3], value)


def append(store, *rows):
    with store.commit() as commit:
        commit.append(READINGS, make_readings_df(store, *rows))


def test_reading_missing_table_raises_until_created(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="readings"):
        store.read(READINGS)
    store.create(READINGS)
    store.create(READINGS)
    assert store.read(READINGS).isEmpty()
    assert (
        spark.read.parquet(str(tmp_path / "readings.parquet")).dtypes
        == make_readings_df(store).dtypes
    )


def test_writing_to_separate_location_leaves_source_tables_unchanged(
    spark, store, tmp_path
):
    append(store, APRIL)
    assert_same_rows(TableStore(spark, store.location).read(READINGS), [MARCH, APRIL])
    assert_same_rows(TableStore(spark, str(tmp_path / "given")).read(READINGS), [MARCH])


def test_externally_written_table_can_be_modified_in_place(spark, tmp_path):
    store = TableStore(spark, write_tables(tmp_path, readings=[MARCH]))
    append(store, APRIL)
    assert_same_rows(store.read(READINGS), [MARCH, APRIL])


def test_failed_commit_is_rolled_back(store):
    with pytest.raises(RuntimeError), store.commit("first") as commit:
        commit.append(READINGS, make_readings_df(store, APRIL))
        assert_same_rows(store.read(READINGS), [MARCH])
        raise RuntimeError("stopped")
    with store.commit("second") as commit:
        commit.append(READINGS, make_readings_df(store, LATER))
    assert_same_rows(store.read(READINGS), [MARCH, LATER])
    assert (store.has_commit("first"), store.has_commit("second")) == (False, True)


@pytest.mark.parametrize("renames", [0, 1, 3])
def test_commit_interrupted_during_renames_is_recovered(
    spark, store, monkeypatch, renames
):
    append(store, APRIL)
    corrected_rows = [with_value(MARCH, 1.0), with_value(APRIL, 2.0)]
    original_rename = Folder.rename
    renamed_paths = []

    def failing_rename(folder, source, target):
        if folder.exists("_pending"):
            if len(renamed_paths) == renames:
                raise ConnectionError("the cluster is gone")
            renamed_paths.append(source)
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", failing_rename)
        with store.commit("correction") as commit:
            commit.upsert(READINGS, make_readings_df(store, *corrected_rows))

    reopened_store = TableStore(spark, store.location)
    assert reopened_store.has_commit("correction")
    assert_same_rows(reopened_store.read(READINGS), corrected_rows)


def test_concurrent_writer_that_commits_last_fails(store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.append(READINGS, make_readings_df(store, APRIL))
        append(store, APRIL)
    assert_same_rows(store.read(READINGS), [MARCH, APRIL])


def test_any_parquet_reader_sees_upserts_deletions_and_added_columns(
    spark, store, tmp_path
):
    extended_table = READINGS.extended("file_id bigint")
    with store.commit() as commit:
        commit.upsert(
            READINGS,
            make_readings_df(store, with_value(MARCH, 1.0), APRIL, OTHER_UNIT_ROW),
        )
    with store.commit() as commit:
        commit.append(extended_table, make_df(spark, [(*LATER, 9)], extended_table.ddl))
    files_before = {
        path for path in store.read(READINGS).inputFiles() if "part-" in path
    }
    with store.commit() as commit:
        corrected_df = make_readings_df(store, with_value(APRIL, 2.0))
        commit.upsert(
            READINGS, corrected_df, replacing=make_readings_df(store, MARCH, APRIL)
        )

    expected = [(*with_value(APRIL, 2.0), None), (*LATER, 9), (*OTHER_UNIT_ROW, None)]
    table_dir = tmp_path / "own" / "readings.parquet"
    columns = extended_table.schema.names
    assert_same_rows(store.read(extended_table), expected)
    assert_same_rows(spark.read.parquet(str(table_dir)).select(columns), expected)
    assert_same_rows(
        pq.read_table(table_dir, columns=columns[:4]), [row[:4] for row in expected]
    )
    assert len(files_before & set(store.read(READINGS).inputFiles())) == 1


def test_save_overwrites_derived_table(store, tmp_path):
    derived_table = Table("derived", READINGS.ddl, time_column="ts")
    assert_same_rows(
        store.save(derived_table, make_readings_df(store, MARCH, APRIL)), [MARCH, APRIL]
    )
    assert_same_rows(store.save(derived_table, make_readings_df(store, LATER)), [LATER])

    assert (
        store.writing_to(str(tmp_path / "on_top"))
        .save(derived_table, make_readings_df(store))
        .isEmpty()
    )
    with pytest.raises(ValueError, match="has a key"):
        store.save(READINGS, make_readings_df(store))


def test_scoped_read_prunes_partitions(spark, store):
    append(store, APRIL, LATER, OTHER_UNIT_ROW)
    # The first write fixes the bucket count, regardless of later session settings.
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "3")
    store = TableStore(session, store.location)
    april_df = make_readings_df(store, APRIL)

    scoped_df = store.read(READINGS, store.scope(april_df, "ts"))
    assert_same_rows(scoped_df, [APRIL])
    assert len(scoped_df.inputFiles()) == 1
    assert_same_rows(
        store.read(READINGS, store.scope_since(april_df, "ts")), [APRIL, LATER]
    )
    assert store.read(READINGS, store.scope(make_readings_df(store), "ts")).isEmpty()
