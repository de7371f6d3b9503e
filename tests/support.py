"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from batchlens import schemas
from batchlens.definitions import expand_sql

SOURCE_TABLES = (
    schemas.READINGS,
    schemas.BATCH_INFO,
    schemas.BATCH_PHASE,
    schemas.INBOX_FILES,
    schemas.READING_FEED,
    schemas.BATCH_LABELS,
)

# DST starts on this day in the test session's time zone: clocks jump from 02:00 to 03:00.
MIDNIGHT = datetime(2024, 3, 31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def parse_time(time_str: str) -> datetime:
    """Parse a time such as ``02:15`` or ``26:15:29.5`` as an offset from ``MIDNIGHT``."""
    hours, minutes, seconds = (*map(float, time_str.split(":")), 0)[:3]
    return MIDNIGHT + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def minute(number: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=float(number))


def make_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    fields = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def write_tables(table_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all source tables as Parquet. Tables omitted from ``rows`` are written empty."""
    table_dir.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        data = make_arrow_table(rows.pop(table.name, []), table.ddl)
        pq.write_table(data, table_dir / f"{table.name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(table_dir)


def run_sql(table_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, expanding any library definitions it references."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SOURCE_TABLES:
            connection.register(
                table.name, pq.read_table(f"{table_dir}/{table.name}.parquet")
            )
        return connection.sql(expand_sql(statement)).to_arrow_table()


def run_sql_definition(table_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_sql(table_dir, f"-- uses: {name}\nSELECT * FROM {name}")


def to_pandas(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats within tolerance."""
    actual, expected = (
        sorted(rows_of(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"got {actual_row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    # The small offset keeps values with few decimal places away from rounding boundaries.
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    floats = [
        f"{round(cell + 1.2345e-7, 6) + 0.0:f}"
        for cell in row
        if isinstance(cell, float)
    ]
    return non_floats, floats, [cell is None for cell in row]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or (math.isnan(a) and math.isnan(b))
    return a == b
