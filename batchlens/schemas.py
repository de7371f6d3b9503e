"""Input table definitions. All timestamps are wall-clock times without a time zone."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    ``key`` identifies a row for upserts. Tables whose key includes ``unit_id`` are partitioned by
    unit bucket. Tables with a ``time_column`` are partitioned by unit bucket and ``period``.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    time_column: str | None = None
    period: Literal["day", "month"] = "month"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with null."""
        input_columns = set(df.columns)
        columns = []
        for field in self.schema:
            column = col(field.name) if field.name in input_columns else lit(None)
            columns.append(column.cast(field.dataType.simpleString()).alias(field.name))
        return df.select(columns)

    def extended(self, ddl: str) -> Table:
        """Return a copy with additional columns, which are null in rows written without them."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")

    def widened(self, stored_schema: StructType) -> Table:
        """Return this table merged with ``stored_schema``, as other jobs may have added columns."""
        extra_fields = StructType(
            [field for field in stored_schema if field.name not in self.schema.names]
        )
        return self.extended(extra_fields.toDDL()) if len(extra_fields) else self


SERIES_KEY = ["unit_id", "sensor"]
READING_KEY = ["unit_id", "sensor", "ts"]
TWIN_KEY = ["unit_id", "sensor_type"]
BATCH_KEY = ["unit_id", "batch_id"]
BATCH_SENSOR_KEY = ["unit_id", "batch_id", "sensor"]

READINGS = Table(
    "readings",
    "unit_id bigint, sensor string, ts timestamp_ntz, value double",
    key=tuple(READING_KEY),
    time_column="ts",
)
BATCH_INFO = Table(
    "batch_info",
    "id bigint, unit_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, batch_id string",
    key=("id",),
)
BATCH_PHASE = Table(
    "batch_phase",
    "id bigint, unit_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, "
    "batch_phase string",
    key=("id",),
)
INBOX_FILES = Table(
    "inbox_files",
    "file_id bigint, delivery_id bigint, unit_id bigint, file_name string, "
    "arrived_at timestamp_ntz, file_text string",
    key=("file_id",),
)
READING_FEED = Table(
    "reading_feed",
    "message_id bigint, unit_id bigint, sensor string, ts timestamp_ntz, value double, "
    "received_at timestamp_ntz",
)
BATCH_LABELS = Table(
    "batch_labels",
    "label_id bigint, unit_id bigint, batch_id string, probe_fault boolean, yield_g_l double, "
    "held_out boolean",
    key=("label_id",),
)
