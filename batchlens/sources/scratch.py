"""Temporary Parquet tables for the intermediate results of iterative algorithms."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from batchlens.runtime import shared_folder
from batchlens.sources.folders import Folder


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to the shared directory and reads it back.

    The tables are deleted on exit. Like checkpoints, they survive executor loss. They also give the
    optimizer accurate size statistics, so estimates don't compound across iterations.
    """
    with Folder(spark, shared_folder(spark)).temporary() as temp_dir:

        def materialize_to_parquet(df: DataFrame) -> DataFrame:
            path = f"{temp_dir.location}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize_to_parquet
