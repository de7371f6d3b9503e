"""Parse raw strings from input files into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, when

from batchlens.functions.columns import ColumnOrName, as_column

# Missing-value markers written by data loggers and spreadsheets.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# File name suffixes that identify the sensor.
SENSOR_FILE_SUFFIXES = ("Temp1", "Temp2", "PH1", "PH2")

# Validate the format first: Spark's casts also accept padding, time zones, bare dates and keywords.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)
_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def null_if_missing(cell: ColumnOrName) -> Column:
    return when(~as_column(cell).isin(*MISSING_TOKENS), as_column(cell))


def parse_time(cell: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` as TIMESTAMP_NTZ, returning null if invalid."""
    return when(
        as_column(cell).rlike(_TIMESTAMP_PATTERN),
        as_column(cell).try_cast("timestamp_ntz"),
    )


def parse_number(cell: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double, returning null for anything else."""
    return when(
        as_column(cell).rlike(_NUMBER_PATTERN), as_column(cell).try_cast("double")
    )


def parse_sensor_from_filename(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the sensor from a file name like ``400E_0101_PH2.csv``, or null if unknown."""
    stem = regexp_replace(file_name, r"\.[^.]*\z", "")
    suffix = substring_index(stem, "_", -1)
    return when(suffix.isin(*SENSOR_FILE_SUFFIXES), lower(suffix))
