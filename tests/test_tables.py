"""Tests for atomic table commits, delivery tracking and SQL access."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, length, raise_error, when, xxhash64

from quotelake.plans.creation import describe_dataset
from quotelake.sources.catalog import register_views
from quotelake.sources.files import Folder
from quotelake.sources.schemas import BEST_SPREAD, LONG, RUN_COLUMN, STRING
from quotelake.sources.tables import Dataset, Delivery, StagedWrite, TableSpec, columns
from quotelake.workspace import materialize, get_shared_folder
from tests.rows import make_timestamp, create_df, values

PARTITIONED_SPEC = TableSpec(
    "daily",
    "raw",
    "A day's notes.",
    columns(("note", STRING, "Text"), RUN_COLUMN),
    "batch_ts",
)
CLUSTERED_SPEC = TableSpec(
    "sorted",
    "refined",
    "Sorted ids.",
    columns(("id", LONG, "The row's id")),
    cluster_keys=("id",),
)


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "with space" / "team=data"))


def create_notes_df(spark, **day_by_note):
    rows = [(make_timestamp(day), note) for note, day in day_by_note.items()]
    return create_df(spark, rows, "batch_ts timestamp, note string")


def test_reader_snapshot_is_isolated_from_staged_and_later_writes(spark, dataset):
    table = dataset.table(PARTITIONED_SPEC)
    table.append(table.stage(create_notes_df(spark, old=0)))
    staged = table.stage(create_notes_df(spark, new=1))
    snapshot_df = dataset.table(PARTITIONED_SPEC).read()
    table.replace(staged)
    assert values(snapshot_df) == [("old", make_timestamp(0))]
    assert values(dataset.table(PARTITIONED_SPEC).read()) == [
        ("new", make_timestamp(1))
    ]


def test_failed_write_or_missing_column_leaves_table_unchanged(spark, dataset):
    table = dataset.table(CLUSTERED_SPEC)
    table.replace(table.stage(spark.range(2)))
    failing_column = (
        when(col("id") < 50, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(table.stage(spark.range(100).select(failing_column)))
    with pytest.raises(AnalysisException):
        table.replace(table.stage(spark.range(5).toDF("misspelled")))
    assert values(dataset.table(CLUSTERED_SPEC).read()) == [(0,), (1,)]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, dataset):
    table = dataset.table(PARTITIONED_SPEC)
    table.append(table.stage(create_notes_df(spark, a=0, b=1)))
    retained_dir, replaced_dir = table.folders
    uncommitted_dir = (
        table.stage(create_notes_df(spark, never=3)).folders[0].partition("/")[0]
    )
    table.replace_days(
        [make_timestamp(1).date()], table.stage(create_notes_df(spark, c=1))
    )
    assert values(table.read(), "note") == [("a",), ("c",)]
    assert retained_dir in table.folders
    assert table.days_changed_since(1) == [make_timestamp(1).date()]
    assert table.appended_since(1) is None
    unused_paths = {
        f"{table.data_path}/{folder}" for folder in (replaced_dir, uncommitted_dir)
    }
    assert set(table.unused_folders()) == unused_paths


def test_delivery_and_append_history_persists_after_reopening(spark, dataset):
    table = dataset.table(PARTITIONED_SPEC)
    table.append(table.stage(create_notes_df(spark, a=0)), Delivery("feed", 4))
    table.append(table.stage(create_notes_df(spark, b=0)))
    reopened = dataset.table(PARTITIONED_SPEC)
    deliveries = [
        Delivery("feed", 3),
        Delivery("feed", 4),
        Delivery("feed", 5),
        Delivery("other"),
    ]
    assert [reopened.has(delivery) for delivery in deliveries] == [
        True,
        True,
        False,
        False,
    ]
    assert values(reopened.appended_since(1), "note") == [("b",)]


def test_staged_parts_commit_independently(spark, dataset):
    table = dataset.table(PARTITIONED_SPEC)
    parts = table.stage_parts(
        create_notes_df(spark, a=0, b=1, eleven_long=0), length("note")
    )
    assert {part_id: part.row_count for part_id, part in parts.items()} == {1: 2, 11: 1}
    table.append(parts[1])
    assert values(table.read(), "note") == [("a",), ("b",)]


@pytest.mark.parametrize("versions", [1, 2, 3, 8, 10_000])
def test_table_opens_without_listing_versions(dataset, monkeypatch, versions):
    dataset.table(PARTITIONED_SPEC).create()
    first_manifest = Path(
        dataset.table(PARTITIONED_SPEC).versions_path, "0000000001.json"
    )
    for version in range(2, versions + 1):
        first_manifest.with_stem(f"{version:010d}").hardlink_to(first_manifest)
    monkeypatch.delattr(Folder, "names")
    assert dataset.table(PARTITIONED_SPEC).version == versions


def test_compacts_small_folders_in_older_partitions(spark, dataset):
    table = dataset.table(PARTITIONED_SPEC)
    for _ in range(3):
        table.append(table.stage(create_notes_df(spark, past=0, present=1)))
    initial_rows = values(table.read())
    table.gather_days(most_folders=2)
    assert values(table.read()) == initial_rows and len(table.folders) == 1 + 3


def test_stale_writer_fails_on_commit_conflict(dataset):
    first_writer = dataset.table(PARTITIONED_SPEC)
    stale_writer = dataset.table(PARTITIONED_SPEC)
    first_writer.append(StagedWrite(), Delivery("first"))
    with pytest.raises(FileExistsError):
        stale_writer.append(StagedWrite(), Delivery("second"))
    assert dataset.table(PARTITIONED_SPEC).has(Delivery("first"))


def test_clustered_files_have_sorted_non_overlapping_ranges(spark, configure, dataset):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = dataset.table(CLUSTERED_SPEC)
    table.replace(table.stage(spark.range(400).select(xxhash64("id").alias("id"))))
    paths = Path(table.data_path).rglob("part-*.parquet")
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["id"].to_pylist() for path in paths
    )
    assert len(ids_per_file) > 1
    assert all(
        low < high
        for low, high in pairwise(
            value for file_ids in ids_per_file for value in file_ids
        )
    )


def test_describe_dataset_reports_stored_table_metadata(spark, dataset):
    partitioned_table = dataset.table(PARTITIONED_SPEC)
    clustered_table = dataset.table(CLUSTERED_SPEC)
    partitioned_table.append(
        partitioned_table.stage(create_notes_df(spark, a=0, b=0, c=1))
    )
    clustered_table.replace(clustered_table.stage(spark.range(5)))
    replaced_paths = [
        f"{clustered_table.data_path}/{folder}" for folder in clustered_table.folders
    ]
    clustered_table.replace(clustered_table.stage(spark.range(4)))
    assert [table.spec for table in dataset.tables()] == [
        PARTITIONED_SPEC,
        CLUSTERED_SPEC,
    ]
    assert values(describe_dataset(spark, dataset.location)) == [
        ("daily", "raw", 3, 2, None, 1, "A day's notes.", []),
        ("sorted", "refined", 4, 0, "id", 2, "Sorted ids.", replaced_paths),
    ]
    with pytest.raises(FileNotFoundError):
        describe_dataset(spark, partitioned_table.data_path)


def test_catalog_views_expose_current_rows_and_descriptions(spark, dataset):
    partitioned_table = dataset.table(PARTITIONED_SPEC)
    clustered_table = dataset.table(CLUSTERED_SPEC)
    partitioned_table.append(partitioned_table.stage(create_notes_df(spark, a=0, b=1)))
    partitioned_table.replace_days(
        [make_timestamp(1).date()], partitioned_table.stage(create_notes_df(spark, c=1))
    )
    dataset.table(BEST_SPREAD).create()
    register_views(dataset, "lake")
    for row_count in (3, 1):
        clustered_table.replace(clustered_table.stage(spark.range(row_count)))
        assert spark.table("lake.sorted").count() == row_count
    assert values(spark.table("lake.daily"), "note") == [("a",), ("c",)]
    assert values(spark.table("lake.best_spread"), *BEST_SPREAD.schema.names) == []
    assert spark.catalog.getTable("lake.daily").description == "A day's notes."
    assert spark.catalog.listColumns("lake.sorted")[0].description == "The row's id"
    assert ("layer", "refined") in values(spark.sql("SHOW TBLPROPERTIES lake.sorted"))


def test_materialize_truncates_lineage_using_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert values(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
