"""Read from and write to a relational database through Spark's JDBC source and sink.

JDBC converts timezone-naive timestamps using the JVM time zone, regardless of the session time
zone. Run the JVMs in UTC, or the hour that repeats when daylight saving ends becomes ambiguous.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from batchlens.operators.versions import filter_new_rows
from batchlens.runtime import is_single_process
from batchlens.schemas import Table

URL_SETTING = "spark.batchlens.database.url"

_LOAD_ATTEMPTS = 3
# SQLSTATE codes for "object already exists" (Derby and PostgreSQL) and for a successful
# database drop (Derby).
_ALREADY_EXISTS = ("X0Y32", "42P07")
_DERBY_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """JDBC client. ``options``, such as ``user`` and ``password``, are passed to Spark JDBC."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 10_000

    def query(self, sql: str) -> DataFrame:
        """Read a query result over a single connection."""
        return self._read(sql)

    def query_in_parallel(
        self, sql: str, partition_column: str, bounds_sql: str
    ) -> DataFrame:
        """Read a large query result in parallel, range-partitioned on an integer column.

        ``bounds_sql`` returns the minimum and maximum of ``partition_column``. The bounds only
        determine the partition ranges; they do not filter rows.
        """
        lower, upper = self.query(bounds_sql).first()
        if lower is None:
            return self._read(sql)
        return self._read(
            sql, partitionColumn=partition_column, lowerBound=lower, upperBound=upper
        )

    def read_table(self, table_name: str, partition_column: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on an integer column."""
        bounds_sql = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table_name}'
        return self.query_in_parallel(
            f"SELECT * FROM {table_name}", partition_column, bounds_sql
        )

    def read(self, table: Table) -> DataFrame:
        return table.conform(self.read_table(table.name, table.key[0]))

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, with a primary key to reject duplicates."""
        self._write(table.name, table.conform(self.spark.range(0).limit(0)), "append")
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            with closing(
                metadata.getPrimaryKeys(None, connection.getSchema(), table_name)
            ) as keys:
                if keys.next():
                    return
            clauses = [f'ALTER COLUMN "{column}" SET NOT NULL' for column in table.key]
            for clause in (*clauses, f"ADD PRIMARY KEY ({_quote_columns(table.key)})"):
                connection.createStatement().execute(
                    f"ALTER TABLE {table.name} {clause}"
                )

    def create_index(self, table_name: str, *columns: str) -> None:
        """Create an index on the given columns if it does not exist."""
        statement = f"CREATE INDEX {table_name}_by_{'_'.join(columns)} ON {table_name} ({_quote_columns(columns)})"
        with self._connection() as connection, _suppress_sql_states(*_ALREADY_EXISTS):
            connection.createStatement().execute(statement)

    def count(self, table_name: str) -> int:
        return self.query(f"SELECT COUNT(*) AS n FROM {table_name}").first()[0]

    def insert(
        self, table: Table, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Append rows. Rows with equal ``partition_by`` values share a task and its transaction."""
        partitioned_df = table.conform(rows).repartition(
            self.max_connections, *partition_by
        )
        self._write(
            table.name, partitioned_df.sortWithinPartitions(*table.key), "append"
        )

    def insert_absent(
        self, table: Table, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Insert rows whose keys are not yet in the table, creating the table if needed.

        If an executor is lost just after a task commits, the retried task violates the primary
        key. The missing rows are then recomputed and the insert is retried.
        """
        self.create(table)
        for attempts_left in reversed(range(_LOAD_ATTEMPTS)):
            missing_df = filter_new_rows(rows, self.read(table), table.key)
            try:
                self.insert(table, missing_df, partition_by or table.key)
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def replace(self, table_name: str, rows: DataFrame) -> None:
        """Overwrite a table that has no primary key, retrying on a row count mismatch."""
        expected_count = rows.count()
        for _ in range(_LOAD_ATTEMPTS):
            self._write(table_name, rows, "overwrite")
            if (actual_count := self.count(table_name)) == expected_count:
                return
        raise RuntimeError(
            f"table {table_name} holds {actual_count} rows after loading, not {expected_count}"
        )

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        properties.update(self.options)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))

    def _settings(self) -> dict[str, object]:
        return {"url": self.url, "numPartitions": self.max_connections, **self.options}

    def _read(self, sql: str, **partition_options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(dbtable=f"({sql}) selection", fetchsize=self.batch_size)
            .options(preferTimestampNTZ=True, **partition_options, **self._settings())
            # Disable predicate pushdown because some databases ignore case or trailing spaces.
            .option("pushDownPredicate", False)
            .load()
        )

    def _write(self, table_name: str, rows: DataFrame, mode: str) -> None:
        writer = rows.write.format("jdbc").mode(mode).options(**self._settings())
        writer.options(
            dbtable=table_name, batchsize=self.batch_size, truncate=True
        ).save()


@contextmanager
def open_database(spark: SparkSession, url: str | None = None) -> Iterator[Database]:
    """The database at ``url``, or else the one named by ``spark.batchlens.database.url``.

    Without either, a single-process session gets an empty in-memory Derby database for the length
    of the block. Other processes couldn't see it, so a cluster must name a real one.
    """
    if url := url or spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Stop Derby from writing a log file to the working directory; its errors are still raised.
    properties = spark.sparkContext._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    embedded_url = f"jdbc:derby:memory:batchlens_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{embedded_url};create=true")
    finally:
        _drop_embedded(spark, embedded_url)


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _drop_embedded(spark: SparkSession, url: str) -> None:
    driver_manager = spark.sparkContext._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"{url};create=true").close()
    with _suppress_sql_states(_DERBY_DROPPED):
        driver_manager.getConnection(f"{url};drop=true")


@contextmanager
def _suppress_sql_states(*sql_states: str) -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() not in sql_states:
            raise
