"""Validation reports for incoming files, with enough detail for senders to fix the errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from batchlens.runtime import materialize
from batchlens.schemas import INBOX_FILES, READING_KEY, READINGS
from batchlens.sources.formats import (
    FILE_FORMATS,
    FILE_ORDER,
    SENSOR_FILE,
    FileFormat,
    parse_lines,
    sensor_lines,
)
from batchlens.sources.store import TableStore, read_table


def find_invalid_cells(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return one row per cell in the parsed lines that fails validation."""
    findings = [
        struct(
            lit(field.header).alias("column_name"),
            col(field.problem).alias("problem"),
            col(field.cell).alias("cell"),
        )
        for field in file_format.fields
    ]
    cells = lines.select("file_id", "line_no", inline(array(*findings)))
    return cells.where(col("problem").isNotNull())


def check_files(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the invalid cells in all files of a format, skipping files for unknown sensors."""
    lines = parse_lines(files, file_format)
    if file_format is SENSOR_FILE:
        lines = lines.where(col("sensor").isNotNull())
    return find_invalid_cells(lines, file_format)


def delivered_keys(files: DataFrame) -> DataFrame:
    """Return each reading key in the files with its line count, file count and first file id."""
    return (
        sensor_lines(files)
        .groupBy(*READING_KEY, *FILE_ORDER)
        .count()
        .where(col("ts").isNotNull())
        .groupBy(*READING_KEY)
        .agg(
            F.sum("count").alias("line_count"),
            count("*").alias("file_count"),
            F.min(struct(*FILE_ORDER)).file_id.alias("first_file_id"),
        )
    )


def find_conflicting_keys(
    incoming_keys: DataFrame, stored_readings: DataFrame
) -> DataFrame:
    """Return the incoming keys that appear on multiple lines or already exist in the store."""
    stored_keys = stored_readings.select(
        *READING_KEY, lit(True).alias("already_stored")
    )
    return (
        incoming_keys.join(stored_keys.hint("merge"), READING_KEY, "left")
        .fillna({"already_stored": False})
        .where((col("line_count") > 1) | col("already_stored"))
    )


def offending_file_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report every cell in the inbox that would cause its file to be rejected. Nothing is loaded.

    ``problem`` is ``absent_column`` (reported on line 1), ``missing``, ``bad_time``, ``bad_number``
    or ``too_long``. Line numbers match those shown in a text editor.
    """
    files = read_table(spark, table_dir, INBOX_FILES)
    return reduce(
        DataFrame.union,
        (check_files(files, file_format) for file_format in FILE_FORMATS),
    )


def duplicate_reading_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report incoming reading keys duplicated within a file, across files or in the store.

    Timestamps are compared after parsing. Lines are counted even if their file would be rejected
    for another reason.
    """
    store = TableStore(spark, table_dir)
    incoming_keys = materialize(delivered_keys(store.read(INBOX_FILES)))
    return find_conflicting_keys(
        incoming_keys, store.read(READINGS, store.scope(incoming_keys, "ts"))
    )
