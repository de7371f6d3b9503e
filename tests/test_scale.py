"""Test query plan and runtime properties that matter only on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from batchlens import runtime
from batchlens.catalog import QUERIES
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, READINGS
from batchlens.sources.database import open_database
from batchlens.sources.store import TableStore
from tests.support import rows_of


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def all_plans_of(small_dir, capsys, monkeypatch):
    """Return a function that captures the plans of a query's result and all its checkpoints."""
    original_checkpoint = DataFrame.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", explain_and_checkpoint)
    return lambda name, session: get_query_plan(
        QUERIES[name](session, small_dir), capsys
    )


def make_fake_cluster_session(conf: dict[str, str]):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context, folders=checkpoint_dirs)


@pytest.mark.parametrize("name", ["join_phase_readings"])
def test_interval_join_scans_readings_once(spark, all_plans_of, name):
    assert all_plans_of(name, spark).count("readings.parquet") == 1


@pytest.mark.parametrize("name", ["logging_gaps"])
def test_no_broadcast_or_cartesian_joins_above_size_limit(
    strained_spark, all_plans_of, name
):
    plans = all_plans_of(name, strained_spark)
    assert "Broadcast" not in plans and "CartesianProduct" not in plans


@pytest.mark.parametrize(
    "name",
    ["rolling_difference", "nearest_reading_difference", "minute_grid_interpolation"],
)
def test_windows_are_partitioned_by_slice(spark, small_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, small_dir), capsys)
    windows = re.findall(r"windowspecdefinition\([^)]*", plan)
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    "name", ["stuck_sensor_runs", "limit_excursions", "disagreement_episodes"]
)
def test_runs_are_filtered_before_aggregation(spark, all_plans_of, name):
    groupings = re.findall(r"Keys \[\d+\]: .*\b_run#.*", all_plans_of(name, spark))
    assert groupings and all("_final_in" in keys for keys in groupings)


def test_stuck_runs_partition_count_scales_with_input_size(
    spark, small_dir, all_plans_of, monkeypatch
):
    reading_count = TableStore(spark, small_dir).read(READINGS).count()
    monkeypatch.setattr("batchlens.operators.runs._TASK_ROWS", reading_count // 300)
    plans = all_plans_of("stuck_sensor_runs", spark)
    [num_partitions] = re.findall(r"hashpartitioning\(.*_slice#\d+, (\d+)\)", plans)
    assert int(num_partitions) >= 300


def test_utilization_prunes_readings_columns_to_unit_and_timestamp(spark, all_plans_of):
    plans = all_plans_of("unit_daily_utilization", spark)
    assert plans.count("readings.parquet") == 1
    assert "ReadSchema: struct<unit_id:bigint,ts:timestamp_ntz>" in plans


def test_sort_order_holds_across_partitions(strained_spark, small_dir):
    rows = rows_of(QUERIES["sort_by_date"](strained_spark, small_dir))
    keys = [(unit, batch, date) for _, unit, batch, _, date, _ in rows]
    assert keys == sorted(keys)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs://names/shared/"}
    )
    assert runtime.output_folder(session).startswith("hdfs://names/shared/batchlens-")
    assert session.folders == ["hdfs://names/shared/"]


def test_cluster_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_fake_cluster_session({}))
    with pytest.raises(RuntimeError, match="database.url"), open_database(
        make_fake_cluster_session({})
    ):
        pass
