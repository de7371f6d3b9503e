"""Dry runs of the individual ingestion steps on the inbox: file parsing and validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from batchlens.functions.cells import parse_sensor_from_filename
from batchlens.functions.columns import nan_to_null
from batchlens.plans.ingest.loader import last_row_id, number_rows, refuse_taken_keys
from batchlens.plans.ingest.screening import accepted_rows, screen_files
from batchlens.runtime import materialize
from batchlens.schemas import INBOX_FILES, READING_KEY
from batchlens.sources.formats import (
    BATCH_FILE,
    FILE_FORMATS,
    PHASE_FILE,
    SENSOR_FILE,
    FileFormat,
    is_data_line,
    parse_lines,
)
from batchlens.sources.store import TableStore, read_table

_LINE_KEY = ["file_id", "line_no"]


def _data_lines(
    spark: SparkSession, table_dir: str, file_format: FileFormat
) -> DataFrame:
    return parse_lines(read_table(spark, table_dir, INBOX_FILES), file_format).where(
        is_data_line()
    )


def sensor_from_filename(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse the sensor from each sensor file's name suffix; unknown sensors become null."""
    files = read_table(spark, table_dir, INBOX_FILES).where(SENSOR_FILE.matches())
    return files.select(
        "file_id", "file_name", parse_sensor_from_filename().alias("sensor")
    )


def scan_sensor_tsv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse timestamps and values from sensor files with a full header; null if unparseable."""
    lines = _data_lines(spark, table_dir, SENSOR_FILE)
    return lines.select(*_LINE_KEY, "ts", nan_to_null("value").alias("value"))


def scan_batch_info(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse time ranges and IDs from batch files with a full header; null if unparseable.

    IDs over the length limit are returned unchanged; use ``check_batch_id_length`` to find them.
    """
    lines = _data_lines(spark, table_dir, BATCH_FILE)
    return lines.select(
        *_LINE_KEY, "start_date", "end_date", col("batch_id_cell").alias("batch_id")
    )


def scan_batch_phase(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse time ranges and names from phase files with a full header; null if unparseable."""
    lines = _data_lines(spark, table_dir, PHASE_FILE)
    return lines.select(*_LINE_KEY, "start_date", "end_date", "batch_phase")


def normalize_missing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count blank cells and null tokens such as ``NA`` per file and required column."""

    def unpivot_cells(file_format: FileFormat) -> DataFrame:
        headers, cell_cols = zip(
            *((field.header, field.cell) for field in file_format.fields)
        )
        cells_by_header = map_from_arrays(lit(list(headers)), array(*cell_cols))
        lines = _data_lines(spark, table_dir, file_format)
        return lines.select(
            "file_id", explode(cells_by_header).alias("column_name", "cell")
        )

    missing_count = count_if(col("cell").isNull())
    return (
        reduce(DataFrame.union, map(unpivot_cells, FILE_FORMATS))
        .groupBy("file_id", "column_name")
        .agg(count("*").alias("cell_count"), missing_count.alias("missing_count"))
    )


def coerce_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each sensor line's raw and typed values, and whether both casts succeeded."""
    cast_failed = arrays_overlap(
        SENSOR_FILE.problems(), lit(["bad_time", "bad_number"])
    )
    return _data_lines(spark, table_dir, SENSOR_FILE).select(
        *_LINE_KEY,
        "ts_cell",
        "ts",
        "value_cell",
        nan_to_null("value").alias("value"),
        (~coalesce(cast_failed, lit(False))).alias("converts"),
    )


def check_not_null(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return sensor lines missing a timestamp (rejects the file) or a value (loads as NaN)."""
    ts_is_null = col("ts_cell").isNull()
    value_is_null = col("value_cell").isNull()
    lines = _data_lines(spark, table_dir, SENSOR_FILE).where(ts_is_null | value_is_null)
    return lines.select(
        *_LINE_KEY, ts_is_null.alias("lacks_time"), value_is_null.alias("lacks_value")
    )


def check_batch_id_length(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the batch file lines whose ID exceeds the length limit."""
    lines = _data_lines(spark, table_dir, BATCH_FILE).where(
        col("batch_id_problem") == "too_long"
    )
    return lines.select(*_LINE_KEY, col("batch_id_cell").alias("batch_id"))


def check_unique_timestamp(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the sensor files that a load would reject for duplicate reading keys."""
    store = TableStore(spark, table_dir)
    screened = materialize(screen_files(store.read(INBOX_FILES), SENSOR_FILE))
    has_duplicate_key = col("status").isin("repeated_key", "key_exists")
    return (
        refuse_taken_keys(screened, store)
        .where(has_duplicate_key)
        .select("file_id", "status")
    )


def assign_row_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the row ID that a load would assign to each line of the valid batch files."""
    store = TableStore(spark, table_dir)
    screened = materialize(screen_files(store.read(INBOX_FILES), BATCH_FILE))
    return number_rows(screened, last_row_id(store, BATCH_FILE.table)).select(
        *_LINE_KEY, "id"
    )


def union_sensor_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Union the readings of all well-formed sensor files, regardless of column layout."""
    rows = accepted_rows(
        screen_files(read_table(spark, table_dir, INBOX_FILES), SENSOR_FILE)
    )
    return rows.select(*READING_KEY, nan_to_null("value").alias("value"), "file_id")
