"""Utilities for shared scratch storage and for running independent Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.files import Folder, write_parquet

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHARED_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may go without the setting. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/quotelake/{purpose}/{uuid4().hex}"


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write a DataFrame to the shared folder, read it back, and return it with its row count.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it is actually small. The scratch
    folder is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "steps")
    row_count = write_parquet(rows, path)
    Folder(spark, path).remove_on_exit()
    return spark.read.schema(rows.schema).parquet(path), row_count


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize_with_count`, but return only the DataFrame."""
    return materialize_with_count(rows)[0]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently on a small number of items and return the results in order.

    Waits for all actions to finish. If any fail, raises the first error in input order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
