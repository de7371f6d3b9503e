"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._make_path(str(location))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(root).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self) -> bool:
        """Return whether this location is a regular file rather than a directory."""
        return self.exists("") and self._files.getFileStatus(self._path("")).isFile()

    def names(self, path: str = "") -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        jvm = self._spark.sparkContext._jvm
        statuses = self._files.listStatus(self._path(path))
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch all paths in one Py4J call; one call per path would take seconds for a large table.
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [
            posixpath.basename(entry) for entry in joined_paths.split("\0") if entry
        ]

    def count(self, pattern: str) -> int:
        return len(self._files.globStatus(self._path(pattern)) or [])

    def read(self, path: str) -> bytes:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
        with closing(self._files.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to a path that must not exist yet."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"cannot move {source} to {target} in {self.location}"
            )

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Create and yield a uniquely named subdirectory that is deleted on exit."""
        name = f"_scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(name))
        try:
            yield Folder(self._spark, f"{self.location}/{name}")
        finally:
            self._files.delete(self._path(name), True)

    def _path(self, path: str):
        return self._make_path(f"{self.location}/{path}")


def with_file_writes(df: DataFrame, location: str, content_column: str) -> DataFrame:
    """Return the same rows, writing each row's ``content_column`` to its ``path`` when evaluated.

    Spark's built-in writers don't support custom file names. Retried tasks overwrite the same files.
    """
    location = Folder(df.sparkSession, location).location

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(location)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch[content_column]):
                file_system.create_dir(posixpath.dirname(f"{root}/{path}"))
                with file_system.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch

    return df.mapInArrow(write_partition, df.schema)


def with_line_writes(df: DataFrame, location: str, header: str) -> DataFrame:
    """Write each row's ``line`` to its ``path``; a file's rows must be contiguous in one partition.

    Returns one row per file, with ``line_count`` in place of ``line``. Lines are streamed to a
    temporary file that is renamed on completion, so task retries are idempotent.
    """
    location = Folder(df.sparkSession, location).location

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(location)
        for path, runs in groupby(
            _split_into_runs(batches, "path"), lambda run: run["path"][0].as_py()
        ):
            parent_dir = posixpath.dirname(f"{root}/{path}")
            line_count = 0
            file_system.create_dir(parent_dir)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(f"{header}\n".encode())
                for run in runs:
                    stream.write("\n".join([*run["line"].to_numpy(False), ""]).encode())
                    line_count += len(run)
            file_system.move(temp_path, f"{root}/{path}")
            yield run[:1].drop_columns("line").append_column(
                "line_count", pa.array([line_count])
            )

    return df.mapInArrow(
        write_partition, df.drop("line").schema.add("line_count", "long")
    )


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def open_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
