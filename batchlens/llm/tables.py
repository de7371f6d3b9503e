"""Helpers for reading corpus tables and keying rows with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence, struct, xxhash64

from batchlens.llm.text import sanitize_text
from batchlens.runtime import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its upstream shuffle files immediately.

    Spark would otherwise keep them on executor disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        # The setting only applies to DataFrames created while it is enabled.
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def document_key() -> Column:
    """Build a non-null composite key from ``doc_id`` and a hash of the text."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash")).alias(
        "document"
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``document`` key, nesting all columns in a ``row`` struct to avoid name clashes."""
    return docs.select(document_key(), struct("*").alias("row"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop the ``copies`` column."""
    return df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop("copies")
