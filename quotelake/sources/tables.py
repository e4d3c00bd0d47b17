"""Versioned Parquet tables with atomic commits.

Each write is staged in a new directory, where it can be validated before readers see it. It is
committed by creating a small numbered JSON manifest that lists the table's directories. Readers
therefore always see a complete version, even if a job fails midway::

    <location>/<table>/versions/0000000007.json
    <location>/<table>/data/write=<id>/[part=<n>/ingest_date=<day>/]*.parquet

Files are never overwritten or deleted; :meth:`Table.unused_folders` lists what can be cleaned up.
A table supports one writer at a time. A commit fails if another writer has committed since the
table was opened.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quotelake.functions.clock import utc_day
from quotelake.operators.shaping import create_empty_df
from quotelake.operators.snapshots import INGEST_DATE
from quotelake.sources.catalog import refresh_views
from quotelake.sources.files import Folder, write_parquet
from quotelake.workspace import new_scratch_path

logger = logging.getLogger(__name__)

# Metadata key that marks a column as added through schema evolution rather than declared in code.
_ADDED = "added"


def columns(*definitions: tuple[str, DataType, str]) -> StructType:
    """Build a schema from ``(name, type, comment)`` tuples."""
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in definitions
        ]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``by_day_of`` names a date column to partition by, or a timestamp column whose UTC date is used.
    ``cluster_keys`` sort the table across its files, so that filters on them skip most files.
    """

    name: str
    layer: str
    description: str
    schema: StructType
    by_day_of: str | None = None
    cluster_keys: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, spec_json: Mapping[str, Any]) -> TableSpec:
        """Deserialize a spec produced by :meth:`to_json`."""
        schema = StructType.fromJson(spec_json["schema"])
        keys = tuple(spec_json["cluster_keys"])
        return cls(**{**spec_json, "schema": schema, "cluster_keys": keys})

    def to_json(self) -> dict[str, Any]:
        """Serialize the spec for storage in a version manifest."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @property
    def day_column(self) -> str | None:
        """The name of the date partition column, or ``None`` if the table is unpartitioned."""
        if self.by_day_of is None or self.schema[self.by_day_of].dataType == DateType():
            return self.by_day_of
        return INGEST_DATE

    @property
    def original_columns(self) -> list[StructField]:
        """The columns present in every file, excluding those added through schema evolution."""
        return [field for field in self.schema if not field.metadata.get(_ADDED)]

    @property
    def stored_schema(self) -> StructType:
        """The physical schema: data columns followed by partition columns."""
        schema = StructType(
            [field for field in self.schema if field.name != self.day_column]
        )
        schema.add("write", StringType())
        if self.day_column:
            schema.add("part", LongType()).add(self.day_column, DateType())
        return schema


class Delivery(NamedTuple):
    """An idempotency key that lets a table detect input it has already committed.

    Committing a ``sequence`` from a ``source`` implies that all lower sequences are committed.
    """

    source: str
    sequence: int = 0


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed."""

    folders: Sequence[str] = ()
    row_count: int = 0

    @property
    def days(self) -> list[date]:
        """The partition dates of the staged rows, for a date-partitioned table."""
        return _get_partition_dates(self.folders)


class Table:
    """A stored table, pinned to the latest version at the time it was opened or last written."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec
        self.data_path = f"{location}/{spec.name}/data"
        self.versions_path = _versions_path(location, spec.name)
        self._versions = Folder(spark, self.versions_path)
        self.version = _find_latest_version(self._versions)
        self._current = self._details(self.version)
        for field in self._current["table"]["schema"]["fields"] if self.exists else ():
            if field["metadata"].get(_ADDED) and field["name"] not in spec.schema.names:
                self.add_column(StructField.fromJson(field))

    @property
    def exists(self) -> bool:
        """Whether the table has been created or written."""
        return self.version > 0

    @property
    def folders(self) -> list[str]:
        """The directories under ``data_path`` that the current version references."""
        return self._current["folders"]

    @property
    def days(self) -> list[date]:
        """The partition dates, taken from the manifest without scanning data."""
        return _get_partition_dates(self.folders) if self.spec.day_column else []

    def progress(self, source: str) -> int:
        """Return the highest sequence committed from a source, or -1 if there is none."""
        return self._current["taken"].get(source, -1)

    def has(self, delivery: Delivery) -> bool:
        """Return whether a delivery has already been committed."""
        return self.progress(delivery.source) >= delivery.sequence

    def rows_taken(self, delivery: Delivery) -> int:
        """Return a delivery's committed row count if it is the latest from its source, else 0."""
        is_latest = self.progress(delivery.source) == delivery.sequence
        return self._current["row_counts"][delivery.source] if is_latest else 0

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current version's declared columns, optionally for the given dates only."""
        return self.scan(days).select(*self.spec.schema.names)

    def scan(self, days: Collection[date] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the date column for downstream partition pruning."""
        folders = [
            folder
            for folder in self.folders
            if days is None or _parse_partition_date(folder) in days
        ]
        return self._load(folders).drop("write", "part")

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the declared columns of a staged write, whether or not it has been committed."""
        return self._load(staged.folders).select(*self.spec.schema.names)

    def only_grew_since(self, version: int) -> bool:
        """Return whether the current version still references all data from ``version``."""
        return set(self._details(version)["folders"]) <= set(self.folders)

    def appended_since(self, version: int) -> DataFrame | None:
        """Return rows appended after ``version``, or ``None`` if any of its rows were replaced."""
        previous = set(self._details(version)["folders"])
        current = set(self.folders)
        return (
            self.read_staged(StagedWrite(sorted(current - previous)))
            if previous <= current
            else None
        )

    def split_at(
        self, version: int, days: Collection[date] | None = None
    ) -> list[DataFrame]:
        """Split current rows (on ``days``, if given) into those written up to and after ``version``."""
        folders = {
            folder
            for folder in self.folders
            if days is None or _parse_partition_date(folder) in days
        }
        older = folders & set(self._details(version)["folders"])
        return [
            self.read_staged(StagedWrite(sorted(subset)))
            for subset in (older, folders - older)
        ]

    def appended_by(self, versions: Iterable[int], start_version: int) -> DataFrame:
        """Return the rows that ``versions`` appended, for a consumer starting at ``start_version``.

        The start version contributes a full snapshot. Later versions contribute the rows they added,
        unless they also removed rows: such compaction, repair or retention commits add no new data.
        """
        added = set()
        for version in (version for version in versions if version >= start_version):
            previous = set(
                self._details(0 if version == start_version else version - 1)["folders"]
            )
            current = set(self._details(version)["folders"])
            added |= current - previous if previous <= current else set()
        return self.read_staged(StagedWrite(sorted(added)))

    def days_changed_since(self, version: int) -> list[date]:
        """Return the partition dates with rows added or removed after ``version``."""
        return _get_partition_dates(
            set(self._details(version)["folders"]) ^ set(self.folders)
        )

    def stage(self, df: DataFrame, shuffle: bool = True) -> StagedWrite:
        """Write rows in the table's layout without committing them. Columns are matched by name.

        Rows are rebalanced by date, with large partitions split across tasks. Pass ``shuffle=False``
        for rows read directly from time-ordered files, which need no repartitioning.
        """
        return self._write(df, lit(0), shuffle)

    def stage_parts(self, df: DataFrame, part: Column) -> dict[int, StagedWrite]:
        """Stage date-partitioned rows in one pass, as numbered parts to be committed separately.

        Each part gets its own directories, so ``part`` should have low cardinality, such as one
        value per run.
        """
        folders = self._write(df, part, shuffle=False).folders
        return {
            part_id: StagedWrite(
                [folder for folder in folders if f"/part={part_id}/" in folder], count
            )
            for part_id, count in self._load(folders).groupBy("part").count().collect()
        }

    def add_column(self, column: StructField) -> None:
        """Add a column to the schema, starting with the next commit. It is null in existing rows."""
        new_field = StructField(
            column.name, column.dataType, True, {**column.metadata, _ADDED: True}
        )
        self.spec = replace(
            self.spec, schema=StructType([*self.spec.schema, new_field])
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._go_live([], StagedWrite(), ())

    def append(self, staged: StagedWrite, *deliveries: Delivery) -> None:
        """Append staged rows to the table."""
        self._go_live(self.folders, staged, deliveries)

    def replace(self, staged: StagedWrite, *deliveries: Delivery) -> None:
        """Replace the table's contents with staged rows."""
        self._go_live([], staged, deliveries)

    def replace_days(
        self, days: Collection[date], staged: StagedWrite, *deliveries: Delivery
    ) -> None:
        """Drop the partitions for ``days`` and add staged rows. Other partitions keep their files."""
        retained_folders = [
            folder
            for folder in self.folders
            if _parse_partition_date(folder) not in days
        ]
        self._go_live(retained_folders, staged, deliveries)

    def gather_days(self, most_folders: int = 16) -> None:
        """Compact date partitions with more than ``most_folders`` directories, except the latest."""
        folder_counts = Counter(map(_parse_partition_date, self.folders))
        if days := [day for day in self.days[:-1] if folder_counts[day] > most_folders]:
            self.replace_days(days, self.stage(self.read(days)))

    def unused_folders(self) -> list[str]:
        """List directories this version does not reference: removed data and uncommitted writes.

        They can be deleted once no job is writing the table or reading an older version.
        """
        active = set(self.folders)
        ancestors = {
            folder.rsplit("/", depth)[0] for folder in active for depth in (1, 2)
        } - active
        candidates = self._list() + [
            entry for ancestor in ancestors for entry in self._list(ancestor)
        ]
        return sorted(
            f"{self.data_path}/{entry}"
            for entry in set(candidates) - ancestors - active
        )

    def _write(self, df: DataFrame, part: Column, shuffle: bool) -> StagedWrite:
        spec, date_col = self.spec, self.spec.day_column
        df = df.select(*spec.schema.names).to(spec.schema)
        folder = f"write={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        path = f"{self.data_path}/{folder}"
        if not date_col:
            df = df.orderBy(*spec.cluster_keys) if spec.cluster_keys else df
            row_count = write_parquet(df, path)
            return StagedWrite([folder] if row_count else [], row_count)
        if date_col != spec.by_day_of:
            df = df.withColumn(date_col, utc_day(spec.by_day_of))
        df = df.hint("rebalance", date_col) if shuffle else df
        row_count = write_parquet(df.withColumn("part", part), path, ["part", date_col])
        date_folders = [
            leaf
            for part_folder in self._list(folder)
            for leaf in self._list(part_folder)
        ]
        return StagedWrite(date_folders, row_count)

    def _list(self, folder: str = "") -> list[str]:
        prefix = f"{folder}/" if folder else ""
        return [
            prefix + name
            for name in Folder(self.spark, f"{self.data_path}/{folder}").names()
        ]

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.spec.stored_schema)
        reader = self.spark.read.schema(self.spec.stored_schema).option(
            "basePath", self.data_path
        )
        return reader.parquet(*[f"{self.data_path}/{folder}" for folder in folders])

    def _details(self, version: int) -> dict[str, Any]:
        if version <= 0:
            return {"folders": [], "taken": {}}
        return json.loads(self._versions.read(_version_file(version)))

    def _go_live(
        self,
        retained_folders: list[str],
        staged: StagedWrite,
        deliveries: Iterable[Delivery],
    ) -> None:
        sequences = dict(deliveries)
        row_counts = self._current.get("row_counts", {})
        manifest = {
            "table": self.spec.to_json(),
            "folders": [*retained_folders, *staged.folders],
            "taken": self._current["taken"] | sequences,
            "row_counts": row_counts | dict.fromkeys(sequences, staged.row_count),
        }
        self._versions.create(
            _version_file(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version, self._current = self.version + 1, manifest
        refresh_views(self)


class Dataset:
    """The tables under one location, which defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        if location is None:
            location = new_scratch_path(spark, "datasets")
            logger.info("No location given; storing tables under %s", location)
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version. A table that was never written reads as empty."""
        return Table(self.spark, self.location, spec)

    def tables(self) -> list[Table]:
        """Open all existing tables using the specs stored in their manifests."""
        tables = []
        for name in Folder(self.spark, self.location).names():
            versions = Folder(self.spark, _versions_path(self.location, name))
            if latest_version := _find_latest_version(versions):
                spec_json = json.loads(versions.read(_version_file(latest_version)))[
                    "table"
                ]
                tables.append(self.table(TableSpec.from_json(spec_json)))
        return tables


def _versions_path(location: str, table_name: str) -> str:
    return f"{location}/{table_name}/versions"


def _find_latest_version(versions: Folder) -> int:
    """Find the latest version by exponential search, relying on contiguous version numbers."""

    def is_missing(version: int) -> bool:
        return not versions.has(_version_file(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _get_partition_dates(folders: Iterable[str]) -> list[date]:
    return sorted({_parse_partition_date(folder) for folder in folders})
