"""A directory of plain Parquet tables supporting reads, appends and upserts::

    readings.parquet/_common_metadata
    readings.parquet/unit_bucket=3/partition_date=2024-03-01/part-....parquet
    batch_info.parquet/part-....parquet

Any Parquet reader sees a table's current rows. An append adds files, and an upsert rewrites the
affected partitions. An externally written table, in any layout, is read as is and migrated to this
layout on its first write. Only one job may write to a location at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from batchlens.functions.columns import ColumnOrName
from batchlens.operators.versions import filter_new_rows
from batchlens.runtime import materialize, output_folder
from batchlens.schemas import Table
from batchlens.sources.folders import Folder
from batchlens.sources.partitions import BUCKET, PERIOD, Scope, partition_columns
from batchlens.sources.staging import StagedWrite, finish_pending_write

BUCKETS_SETTING = "spark.batchlens.unitBuckets"
DEFAULT_BUCKETS = 8

# Parquet's standard schema file, which lets readers infer the schema even of an empty table.
_SCHEMA_FILE = "_common_metadata"
_BUCKETS_FILE = "_unit_buckets"


class TableStore:
    """The tables at one location. Reads of missing tables fall back to ``source``, if given."""

    def __init__(
        self, spark: SparkSession, location: str, source: TableStore | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location
        self._source = source
        finish_pending_write(self.folder)

    @property
    def buckets(self) -> int:
        """The number of unit buckets, fixed by the first write to the location."""
        if self.folder.exists(_BUCKETS_FILE):
            return int(self.folder.read(_BUCKETS_FILE))
        return int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    def writing_to(self, location: str | None = None) -> TableStore:
        """Return a copy-on-write store that reads these tables and writes to ``location``."""
        target = TableStore(
            self.spark, output_folder(self.spark, location), source=self
        )
        return self if target.location == self.location else target

    def exists(self, table: Table) -> bool:
        return self._holder(table) is not None

    def is_laid_out(self, table: Table) -> bool:
        """Return whether the table exists at this location in the store's partition layout."""
        return self.folder.exists(f"{table.name}.parquet/{_SCHEMA_FILE}")

    def create(self, *tables: Table) -> None:
        """Create each missing table as an empty table with its declared schema."""
        if not self.folder.exists(_BUCKETS_FILE):
            self.folder.write(_BUCKETS_FILE, str(self.buckets).encode())
        for table in tables:
            if not self.exists(table):
                self.folder.write(
                    f"{table.name}.parquet/{_SCHEMA_FILE}", _schema_file(table)
                )

    def lay_out(self, table: Table) -> None:
        """Migrate an external table to this layout before its first write, preserving all data.

        Afterwards, scoped reads prune partitions and appends only add new files.
        """
        if not self.is_laid_out(table):
            with self.commit() as commit:
                widened_table = table.widened(self.stored_schema(table))
                commit.replace(widened_table, self.read(widened_table))

    def scope(
        self, rows: DataFrame, start: ColumnOrName, end: ColumnOrName | None = None
    ) -> Scope:
        """Build a scope for the units in ``rows`` at ``start``, or from ``start`` to ``end``."""
        return Scope.of(rows, start, start if end is None else end, self.buckets)

    def scope_since(self, rows: DataFrame, start: ColumnOrName) -> Scope:
        """Build an open-ended scope for the units in ``rows``, each from its ``start`` time."""
        return self.scope(rows, start, lit(None))

    def read(self, table: Table, scope: Scope | None = None) -> DataFrame:
        """Read the table. A scoped read may include out-of-scope rows from the scanned partitions."""
        if (owner := self._holder(table)) is None:
            raise FileNotFoundError(
                f"there is no table {table.name} in {self.location}"
            )
        if scope is None:
            return owner.read_folders(table, [""]).select(table.schema.names)
        can_prune = owner.is_laid_out(table) and owner.buckets == scope.buckets
        rows = owner.read_folders(
            table, owner._touched(table, scope) if can_prune else [""]
        )
        return rows.where(scope.bounding_box(table, rows.columns)).select(
            table.schema.names
        )

    def read_folders(self, table: Table, partitions: list[str]) -> DataFrame:
        """Read the given partition directories without listing files in the others."""
        if not partitions:
            return table.conform(self.spark.range(0).limit(0))
        root = f"{self.location}/{table.name}.parquet"
        reader = self.spark.read.schema(table.ddl)
        if partitions == [""]:
            return reader.parquet(root)
        return reader.option("basePath", root).parquet(
            *(f"{root}/{name}" for name in partitions)
        )

    def stored_schema(self, table: Table) -> StructType:
        """Return the stored schema, which may have more columns than ``table`` declares."""
        owner = self._holder(table)
        path = f"{table.name}.parquet"
        if not owner.is_laid_out(table):
            return self.spark.read.parquet(f"{owner.location}/{path}").schema
        schema = pq.read_schema(
            pa.BufferReader(owner.folder.read(f"{path}/{_SCHEMA_FILE}"))
        )
        return from_arrow_schema(schema, prefer_timestamp_ntz=True)

    def has_commit(self, commit_id: str) -> bool:
        return self.folder.exists(f"_done/{commit_id}")

    @contextmanager
    def commit(self, commit_id: str | None = None) -> Iterator[Commit]:
        """Open a transaction that commits all changes when the block exits, or none if it raises."""
        if commit_id is not None and self.has_commit(commit_id):
            raise FileExistsError(
                f"{commit_id} has been written to {self.location} already"
            )
        staged = StagedWrite(self.folder)
        self.create()
        yield Commit(self, staged)
        staged.publish(commit_id and f"_done/{commit_id}")

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a derived table, which has no key to upsert on, and read it back."""
        if table.key:
            raise ValueError(f"{table.name} has a key; upsert into it instead")
        with self.commit() as commit:
            commit.replace(table, rows)
        return self.read(table)

    def _holder(self, table: Table) -> TableStore | None:
        if self.folder.exists(f"{table.name}.parquet"):
            return self
        return self._source and self._source._holder(table)

    def _touched(self, table: Table, scope: Scope) -> list[str]:
        if not partition_columns(table, scope.buckets):
            return [""]
        partitions = []
        for bucket in scope.days:
            names = self.folder.names(f"{table.name}.parquet/{BUCKET}={bucket}")
            if table.time_column is not None:
                periods = [
                    date.fromisoformat(name[-10:]) for name in names if PERIOD in name
                ]
                scoped_periods = scope.touched(table, bucket, periods)
                partitions += [
                    f"{BUCKET}={bucket}/{PERIOD}={period}" for period in scoped_periods
                ]
            elif names:
                partitions.append(f"{BUCKET}={bucket}")
        return partitions


class Commit:
    """Staged changes, at most one per table. They are not visible in ``store`` until committed."""

    def __init__(self, store: TableStore, staged: StagedWrite):
        self.store = store
        self._staged = staged

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        path = self._draft(table, rows)
        self.store.folder.write(
            self._staged.draft(f"{path}/{_SCHEMA_FILE}"), _schema_file(table)
        )
        self._staged.replace(path)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        table, rows = self._with_stored_columns(table, rows)
        if self.store.is_laid_out(table):
            self._staged.add(self._draft(table, rows))
            self._note_columns(table)
        else:
            self.replace(table, self.store.read(table).union(rows))

    def append_absent(self, table: Table, rows: DataFrame) -> None:
        """Append rows idempotently, skipping keys that are already in the table."""
        self.append(table, filter_new_rows(rows, self.store.read(table), table.key))

    def upsert(
        self, table: Table, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Insert or update one row per key, and delete the stored rows in ``replacing``.

        If an update changes a row's time column, ``replacing`` must include the stored row.
        """
        table, rows = self._with_stored_columns(table, rows)
        changes = rows.withColumn("_stays", lit(True))
        if replacing is not None:
            changes = changes.union(
                table.conform(replacing).withColumn("_stays", lit(False))
            )
        changes = materialize(changes)

        def apply_changes(stored: DataFrame) -> DataFrame:
            unchanged = table.conform(filter_new_rows(stored, changes, table.key))
            return unchanged.union(changes.where("_stays").drop("_stays"))

        columns = partition_columns(table, self.store.buckets)
        if not (columns and self.store.is_laid_out(table)):
            self.replace(table, apply_changes(self.store.read(table)))
            return
        segments = (concat_ws("=", lit(name), value) for name, value in columns.items())
        affected = [
            row[0]
            for row in changes.select(concat_ws("/", *segments)).distinct().collect()
        ]
        path = f"{table.name}.parquet"
        existing = [
            name for name in affected if self.store.folder.exists(f"{path}/{name}")
        ]
        self._draft(table, apply_changes(self.store.read_folders(table, existing)))
        for name in affected:
            self._staged.replace(f"{path}/{name}")
        self._note_columns(table)

    def _with_stored_columns(
        self, table: Table, rows: DataFrame
    ) -> tuple[Table, DataFrame]:
        self.store.create(table)
        widened_table = table.widened(self.store.stored_schema(table))
        return widened_table, widened_table.conform(table.conform(rows))

    def _note_columns(self, table: Table) -> None:
        if len(table.schema) > len(self.store.stored_schema(table)):
            self._staged.put(
                f"{table.name}.parquet/{_SCHEMA_FILE}", _schema_file(table)
            )

    def _draft(self, table: Table, rows: DataFrame) -> str:
        path = f"{table.name}.parquet"
        columns = partition_columns(table, self.store.buckets)
        rows = table.conform(rows).withColumns(columns)
        if columns:
            rows = rows.hint("rebalance", *columns).sortWithinPartitions(
                *columns, *table.key
            )
        staging_path = f"{self.store.location}/{self._staged.draft(path)}"
        rows.write.partitionBy(*columns).parquet(staging_path)
        return path


def _schema_file(table: Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.ParquetWriter(sink, to_arrow_schema(table.schema)).close()
    return sink.getvalue().to_pybytes()


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    store = TableStore(spark, location)
    return [store.read(table) for table in tables]


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return TableStore(spark, location).read(table)
