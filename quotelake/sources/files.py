"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write a DataFrame as Parquet and return the number of rows written. The path must be new."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(path, partitionBy=list(partition_by))
    return observation.get["rows"]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Check whether an entry exists without listing the folder."""
        return self._files.exists(self._path_type(self._path, name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path_type(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path_type(self._path, f"_draft-{uuid4().hex}")
        target_path = self._path_type(self._path, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def remove_on_exit(self) -> None:
        """Mark temporary data already written by this application for deletion when it exits."""
        self._files.deleteOnExit(self._path)
