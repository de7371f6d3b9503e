"""Tests for the command-line interface. The file with a decimal comma is synthetic."""

from __future__ import annotations

import os

import pytest

from batchlens.catalog import QUERIES
from batchlens.cli import main
from batchlens.schemas import READINGS
from batchlens.sources.store import read_table
from batchlens.streaming.status import SENSOR_STATUS
from tests.support import assert_same_rows, parse_time, run_sql_definition, rows_of


def test_list_describes_every_query(capsys):
    main(["list"])
    listed = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    ]
    assert listed == list(QUERIES)


def test_quarantined_file_can_be_exported_fixed_and_reloaded(spark, tmp_path):
    inbox, table_dir, export_dir = (
        tmp_path / name for name in ("inbox", "tables", "desk")
    )
    inbox.mkdir()
    (inbox / "400E_PH1.csv").write_text("timestamp\tvalue\n2024-03-31 02:30:00\t6,5\n")
    main(["load", "--input", str(inbox), "--tables", str(table_dir), "--unit", "8"])
    main(["export-quarantine", "--tables", str(table_dir), "--output", str(export_dir)])

    [quarantined_file] = export_dir.rglob("400E_PH1.csv")
    quarantined_file.write_text(quarantined_file.read_text().replace(",", "."))
    main(["load", "--input", str(export_dir), "--tables", str(table_dir)])
    assert rows_of(read_table(spark, str(table_dir), READINGS)) == [
        (8, "ph1", parse_time("02:30"), 6.5)
    ]


def test_watch_upserts_reading_from_later_export(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table_dir = str(tmp_path / "tables")
    for arrival_time, value in enumerate([6.5, 7.0], start=1_700_000_000):
        export_file = inbox / "unit_id=3" / str(arrival_time) / "400E_PH1.csv"
        export_file.parent.mkdir(parents=True)
        export_file.write_text(f"timestamp\tvalue\n2024-03-31 02:30:00\t{value}\n")
        os.utime(export_file, (arrival_time, arrival_time))
        main(["watch", "--input", str(inbox), "--tables", table_dir])
        assert rows_of(read_table(spark, table_dir, READINGS)) == [
            (3, "ph1", parse_time("02:30"), value)
        ]


def test_query_takes_parameters_and_saves_its_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    command = ["query", "filter_phase", "--tables", small_dir, "--save", output_path]
    main([*command, "--set", "phase=preparation"])
    assert rows_of(
        spark.read.parquet(output_path).select("batch_phase").distinct()
    ) == [("preparation",)]
    with pytest.raises(SystemExit, match="colour"):
        main([*command, "--set", "colour=red"])


def test_stream_processes_available_data_and_exits(spark, small_dir, tmp_path):
    path_args = [
        "--source",
        small_dir,
        "--tables",
        small_dir,
        "--output",
        str(tmp_path),
    ]
    main(["stream", "sensor_status", *path_args])
    status_df = read_table(spark, str(tmp_path), SENSOR_STATUS)
    assert_same_rows(status_df, run_sql_definition(small_dir, "stream_sensor_status"))
