"""Stream a source's tables and pass each micro-batch to a job with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.streaming import DataStreamReader

from quotelake.operators.shaping import union_by_name
from quotelake.sources.files import Folder, escape_glob
from quotelake.sources.tables import Dataset, Delivery, TableSpec
from quotelake.sources.updates import Increment, Transform

_STARTING_VERSIONS_FILE = "first_versions.json"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and then
    stops. When the source is a dataset, each table version counts as one file.
    """

    files_per_batch: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class StreamSource:
    """Source tables to stream. ``shape`` combines their new rows, given one DataFrame per table."""

    source: str
    tables: Sequence[TableSpec]
    shape: Callable[..., DataFrame] = lambda df: df


def run_stream(
    stream_source: StreamSource,
    name: str,
    dataset: Dataset,
    process_increment: Callable[[Dataset, Increment], None],
    config: Pace,
) -> None:
    """Call ``process_increment`` for each micro-batch until the stream terminates.

    The checkpoint is stored alongside the dataset's tables. On restart, Spark replays the
    unfinished micro-batch with the same batch ID, and tables that already committed it skip it.

    Spark cannot prune columns or push down filters from inside ``process_increment``, so apply
    projections and filters in ``stream_source``.
    """
    upstream = Dataset(dataset.spark, stream_source.source)
    checkpoint = f"{dataset.location}/checkpoints/{name}"
    if all(upstream.table(spec).exists for spec in stream_source.tables):
        stream, load_rows = _read_version_stream(
            upstream, stream_source, config, Folder(dataset.spark, checkpoint)
        )
    else:
        stream = stream_source.shape(
            *[
                _read_file_stream(upstream, spec, config)
                for spec in stream_source.tables
            ]
        )
        load_rows = None

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = load_rows(batch_df) if load_rows else batch_df
        process_increment(
            Dataset(batch_df.sparkSession, dataset.location),
            Increment(df, Delivery(name, batch_id)),
        )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_micro_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_stream_reader(upstream: Dataset, config: Pace) -> DataStreamReader:
    # With the default maxFileAge, Spark would skip a new file whose modification time is a week old.
    options = {"maxFilesPerTrigger": config.files_per_batch, "maxFileAge": "36500d"}
    return upstream.spark.readStream.options(**options)


def _read_file_stream(upstream: Dataset, spec: TableSpec, config: Pace) -> DataFrame:
    """Read a source's ``<table>.parquet`` as a file stream with the declared schema."""
    export_name = f"{spec.name}.parquet"
    if not Folder(upstream.spark, upstream.location).has(export_name):
        raise FileNotFoundError(
            f"{upstream.location} has no table {spec.name} and no {export_name}"
        )
    # Use a glob so the path can be either a single file or a landing directory.
    pattern = f"{escape_glob(upstream.location)}/{{{export_name}}}"
    return _create_stream_reader(upstream, config).schema(spec.schema).parquet(pattern)


def _read_version_stream(
    upstream: Dataset, stream_source: StreamSource, config: Pace, checkpoint: Folder
) -> tuple[DataFrame, Transform]:
    """Return a stream of table versions and a function that loads the rows they appended.

    Streaming the data files instead of the version files would also pick up uncommitted rows.
    """
    if not checkpoint.has(_STARTING_VERSIONS_FILE):
        current_versions = {
            spec.name: upstream.table(spec).version for spec in stream_source.tables
        }
        checkpoint.create(_STARTING_VERSIONS_FILE, json.dumps(current_versions))
    starting_versions = json.loads(checkpoint.read(_STARTING_VERSIONS_FILE))

    def read_versions(spec: TableSpec) -> DataFrame:
        folder = escape_glob(upstream.table(spec).versions_path)
        files_df = _create_stream_reader(upstream, config).text(
            f"{folder}/*.json", wholetext=True
        )
        version = substring_index("_metadata.file_name", ".", 1).cast("long")
        return files_df.select(lit(spec.name).alias("table"), version.alias("version"))

    def load_rows(batch_df: DataFrame) -> DataFrame:
        versions = batch_df.collect()
        current_dataset = Dataset(batch_df.sparkSession, upstream.location)

        def read_appended_rows(spec: TableSpec) -> DataFrame:
            table_versions = [
                version for table, version in versions if table == spec.name
            ]
            return current_dataset.table(spec).appended_by(
                table_versions, starting_versions[spec.name]
            )

        return stream_source.shape(*map(read_appended_rows, stream_source.tables))

    return union_by_name(map(read_versions, stream_source.tables)), load_rows
