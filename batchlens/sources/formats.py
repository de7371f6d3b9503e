"""Definitions and parsers for the three tab-separated input file formats.

Columns are resolved by header name per file, which Spark's CSV reader can't do across files with
different layouts. Cells are neither quoted nor trimmed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    col,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    when,
)

from batchlens.functions.cells import (
    null_if_missing,
    parse_number,
    parse_time,
    parse_sensor_from_filename,
)
from batchlens.plant import MAX_BATCH_ID_LENGTH
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, READINGS, Table

FILE_ORDER = ["arrived_at", "file_id"]
LINE_ORDER = [*FILE_ORDER, "line_no"]

_FILE_COLUMNS = ("file_id", "unit_id", "arrived_at", "sensor")


@dataclass(frozen=True)
class CellType:
    """A cell converter and the error code to report when it returns null."""

    convert: Callable[[Column], Column]
    failure: str | None = None


def _number_or_nan(cell: Column) -> Column:
    return when(cell.isNull(), float("nan")).otherwise(parse_number(cell))


def _parse_batch_id(cell: Column) -> Column:
    return when(length(cell) <= MAX_BATCH_ID_LENGTH, cell)


TIME = CellType(parse_time, "bad_time")
NUMBER = CellType(_number_or_nan, "bad_number")
BATCH_ID = CellType(_parse_batch_id, "too_long")
TEXT = CellType(lambda cell: cell)


@dataclass(frozen=True)
class Field:
    """A column that a file must have, mapping its header name to a target table column."""

    header: str
    column: str
    cell_type: CellType
    required: bool = False

    @property
    def cell(self) -> str:
        return f"{self.column}_cell"

    @property
    def problem(self) -> str:
        return f"{self.column}_problem"

    def problem_of(self, cell: Column, parsed_value: Column) -> Column:
        """Return the validation error code for a cell and its parsed value, or null if valid."""
        missing_error = lit("missing" if self.required else None).cast("string")
        return when(cell.isNull(), missing_error).when(
            parsed_value.isNull(), lit(self.cell_type.failure)
        )


@dataclass(frozen=True)
class FileFormat:
    """Maps files matching ``pattern`` (an exact name or ``prefix*``) to a target ``table``."""

    pattern: str
    table: Table
    fields: tuple[Field, ...]

    def matches(self) -> Column:
        return name_matches(self.pattern)

    def problems(self) -> Column:
        """Return an array of a parsed line's error codes, with null for each valid field."""
        return array(*(field.problem for field in self.fields))


# File names and header names as exported by the loggers and the batch system. Loaded rows
# include the source file_id for lineage.
_INTERVAL_FIELDS = (
    Field("StartDate", "start_date", TIME),
    Field("EndDate", "end_date", TIME),
)
SENSOR_FILE = FileFormat(
    "400E*",
    READINGS.extended("file_id bigint"),
    (Field("timestamp", "ts", TIME, required=True), Field("value", "value", NUMBER)),
)
BATCH_FILE = FileFormat(
    "batch_info.csv",
    BATCH_INFO.extended("file_id bigint"),
    (*_INTERVAL_FIELDS, Field("BatchID", "batch_id", BATCH_ID)),
)
PHASE_FILE = FileFormat(
    "batch_phase.csv",
    BATCH_PHASE.extended("file_id bigint"),
    (*_INTERVAL_FIELDS, Field("BatchPhase", "batch_phase", TEXT)),
)
FILE_FORMATS = (SENSOR_FILE, BATCH_FILE, PHASE_FILE)


def name_matches(pattern: str) -> Column:
    file_name = col("file_name")
    return (
        file_name.startswith(pattern[:-1])
        if pattern.endswith("*")
        else file_name == pattern
    )


def is_data_line() -> Column:
    return col("line_no") > 1


def parse_lines(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse each matching file into one row for the header and one per non-empty data line.

    Each row has ``file_id``, ``unit_id``, ``arrived_at``, ``sensor`` and ``line_no``, plus three
    columns per field: the typed value, the raw ``cell`` text (null if missing) and the ``problem``
    error code. If the header lacks a field, it is flagged ``absent_column`` and the file's data
    lines are dropped. Missing numbers become NaN.
    """
    fields = file_format.fields
    lines = (
        _split_files(files, file_format)
        # With an inner explode, Spark would infer a non-empty filter that runs the split twice more.
        .select("*", posexplode_outer("lines").alias("line_index", "line"))
        .withColumns(
            {"line_no": col("line_index").cast("long") + 1, "cells": _cells("line")}
        )
        .where(~is_data_line() | ((col("line") != "") & (array_min("positions") > 0)))
    )
    cells, values, errors = {}, {}, {}
    for index, field in enumerate(fields):
        position = col("positions")[index]
        cell = col(field.cell)
        cells[field.cell] = when(is_data_line(), _cell_at(col("cells"), position))
        values[field.column] = field.cell_type.convert(cell)
        header_error = when(~is_data_line(), when(position == 0, "absent_column"))
        errors[field.problem] = header_error.otherwise(
            field.problem_of(cell, col(field.column))
        )
    return (
        lines.withColumns(cells)
        .withColumns(values)
        .withColumns(errors)
        .select("unit_id", "sensor", *LINE_ORDER, *values, *cells, *errors)
    )


def parse_files(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Like :func:`parse_lines`, but return one row per file so validation needs no shuffle.

    ``rows`` holds the ``line_no`` and typed values of each data line, and ``problems`` holds the
    distinct error codes for the whole file.
    """
    fields = file_format.fields
    positions = col("positions")

    def tokenize_line(line: Column, index: Column) -> Column:
        cells = when(line != "", _cells(line)).alias("cells")
        return struct((index.cast("long") + 1).alias("line_no"), cells)

    def extract_cells(line: Column) -> Column:
        raw_cells = (
            _cell_at(line.cells, positions[i]).alias(f.cell)
            for i, f in enumerate(fields)
        )
        return struct(line.line_no.alias("line_no"), *raw_cells)

    def convert_cells(line: Column) -> Column:
        values = (f.cell_type.convert(line[f.cell]).alias(f.column) for f in fields)
        row = struct(line.line_no.alias("line_no"), *values)
        return struct(line.alias("texts"), row.alias("row"))

    def get_line_errors(line: Column) -> Column:
        return array(
            *(f.problem_of(line.texts[f.cell], line.row[f.column]) for f in fields)
        )

    has_valid_header = array_min(positions) > 0
    lines = transform(
        when(has_valid_header, col("lines")).otherwise(array()), tokenize_line
    )
    data_lines = F.filter(
        lines, lambda line: (line.line_no > 1) & line.cells.isNotNull()
    )
    parsed_lines = transform(transform(data_lines, extract_cells), convert_cells)
    errors = array_distinct(flatten(transform("parsed", get_line_errors)))
    return (
        _split_files(files, file_format)
        # Exploding a one-element array parses each file once, however many filters use the result.
        .withColumn("parsed", explode(array(parsed_lines)))
        .withColumn(
            "problems", when(has_valid_header, errors).otherwise(lit(["absent_column"]))
        )
        .select(*_FILE_COLUMNS, "problems", col("parsed.row").alias("rows"))
    )


def sensor_lines(files: DataFrame) -> DataFrame:
    """Return all data lines, valid or not, from files with a known sensor and a complete header."""
    return parse_lines(files, SENSOR_FILE).where(
        is_data_line() & col("sensor").isNotNull()
    )


def _split_files(files: DataFrame, file_format: FileFormat) -> DataFrame:
    return (
        files.where(file_format.matches())
        .withColumn("sensor", parse_sensor_from_filename())
        .select(
            *_FILE_COLUMNS,
            array(*map(_header_position, file_format.fields)).alias("positions"),
            split(replace("file_text", lit("\r\n"), lit("\n")), "\n").alias("lines"),
        )
    )


def _cell_at(cells: Column, position: Column) -> Column:
    return null_if_missing(get(cells, (position - 1).cast("int")))


def _cells(line: Column | str) -> Column:
    return split(line, "\t")


def _header_position(field: Field) -> Column:
    """Return a field's 1-based header position, or 0 if absent. Ignores any byte order mark."""
    header = regexp_extract("file_text", r"\A\x{FEFF}?([^\n]*?)(\r?\n|\z)", 1)
    return array_position(_cells(header), field.header)
