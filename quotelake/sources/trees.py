"""List and read directories of many small files on the executors.

Spark's built-in readers keep every file's status on the driver, so driver memory limits how many
files a directory can contain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull, isnull, udf

from quotelake.operators.shaping import create_single_row_df, union_by_name
from quotelake.sources.files import Folder
from quotelake.workspace import materialize

_ENTRIES_PER_TASK = 10_000
# File names that Spark's readers ignore, and characters that they escape in URIs.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_URI_ESCAPE_PATTERN = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


@dataclass(frozen=True)
class FileTree:
    """A directory tree, addressed by ``uri`` in Spark and by ``root`` in the ``store`` filesystem."""

    spark: SparkSession
    uri: str
    store: FileSystem
    root: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> FileTree | None:
        """Open the tree at ``path``, or return ``None`` if it is not a directory PyArrow can access."""
        uri = Folder(spark, path).uri
        try:
            fs, root = FileSystem.from_uri(quote(uri, safe=":/@"))
            is_folder = fs.get_file_info(root).type == FileType.Directory
        except (ArrowException, OSError):
            return None
        return cls(spark, uri, fs, root) if is_folder else None

    def files(self, suffix: str) -> DataFrame:
        """List the ``uri`` and filesystem path (``place``) of non-hidden files ending in ``suffix``.

        Directories are repartitioned at each depth to balance tasks even when the tree is skewed.
        """
        base_uri = self.uri.rstrip("/")
        fs = self.store
        root = self.root.rstrip("/")

        def list_entries(folder: Row) -> Iterator[tuple[str, str | None]]:
            for entry in fs.get_file_info(
                FileSelector(folder.place, allow_not_found=True)
            ):
                if _HIDDEN_FILE_PATTERN.fullmatch(entry.base_name):
                    continue
                if entry.type == FileType.Directory:
                    yield entry.path, None
                elif entry.is_file and entry.path.endswith(suffix):
                    uri = base_uri + entry.path.removeprefix(root)
                    yield entry.path, _URI_ESCAPE_PATTERN.sub(
                        lambda match: quote(match[0]), uri
                    )

        folders = create_single_row_df(self.spark, place=self.root)
        folder_count = 1
        levels = []
        while folder_count:
            entries_rdd = _repartition_by_count(folders, folder_count).rdd.flatMap(
                list_entries
            )
            levels.append(materialize(entries_rdd.toDF("place string, uri string")))
            folders = levels[-1].filter(isnull("uri")).select("place")
            folder_count = folders.count()
        return union_by_name(levels).filter(isnotnull("uri"))

    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add file contents as ``body`` to a subset of :meth:`files`. No other files are opened."""
        fs = self.store

        @udf("binary", useArrow=False)
        def read_file(path: str) -> bytes:
            with fs.open_input_file(path) as file:
                return file.read()

        return _repartition_by_count(files, files.count()).withColumn(
            "body", read_file("place").cast("string")
        )


def _repartition_by_count(entries: DataFrame, count: int) -> DataFrame:
    """Repartition by row count, since a path's size in bytes does not reflect its I/O cost."""
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartition(
        max(min(count, parallelism), count // _ENTRIES_PER_TASK + 1)
    )
