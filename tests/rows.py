"""Builders for raw rows and source directories. All test coins, venues and responses are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.sources.schemas import API_PAGES, RAW_ASSETS, RAW_MARKETS, RAW_VENUES
from quotelake.sources.tables import TableSpec

SOURCE_SPECS = {
    "assets": RAW_ASSETS,
    "venues": RAW_VENUES,
    "markets": RAW_MARKETS,
    "pages": API_PAGES,
}


def make_timestamp(days: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp at the given offset from 2018-11-01 12:00 UTC."""
    return datetime(2018, 11, 1, 12, tzinfo=timezone.utc) + timedelta(
        days=days, seconds=seconds
    )


def asset(asset_id, name="coin", run=make_timestamp(), **overrides) -> dict:
    return {"asset_id": asset_id, "asset_name": name, "batch_ts": run, **overrides}


def venue(venue_id, name=None, run=make_timestamp(), **overrides) -> dict:
    return {"venue_id": venue_id, "venue_name": name, "batch_ts": run, **overrides}


def market(
    venue_id,
    base_id,
    price,
    volume=100,
    quote_id="tether",
    run=make_timestamp(),
    **overrides,
) -> dict:
    ids = {"venue_id": venue_id, "base_id": base_id, "quote_id": quote_id}
    return {
        **ids,
        "price_quote": price,
        "volume_usd_24h": volume,
        "batch_ts": run,
        **overrides,
    }


def make_page(
    endpoint, content, run=make_timestamp(), requested_id=None, status=200
) -> dict:
    """Build a raw API response row. ``content`` is the response body or a list of entries."""
    return {
        "endpoint": endpoint,
        "requested_id": requested_id,
        "http_status": status,
        "body": content if isinstance(content, str) else json.dumps({"data": content}),
        "batch_ts": run,
    }


def make_valid_run_pages(run, asset_id="x", venue_name="Alpha") -> list[dict]:
    """Build the assets, exchanges and markets pages for a run that yields one route for one asset."""
    markets = [
        {
            "exchangeId": venue_id,
            "baseId": asset_id,
            "quoteId": "tether",
            "priceQuote": price,
        }
        for venue_id, price in (("a", 1), ("b", 2))
    ]
    return [
        make_page("assets", [{"id": asset_id, "name": asset_id}], run),
        make_page("exchanges", [{"exchangeId": "a", "name": venue_name}], run),
        make_page("markets", markets, run, asset_id),
    ]


def save_responses(run_dir: Path, pages: list[dict]) -> str:
    """Write each page as a new response file in the run directory."""
    for response in pages:
        response_dir = run_dir / response["endpoint"] / (response["requested_id"] or "")
        response_dir.mkdir(parents=True, exist_ok=True)
        status_suffix = (
            ""
            if response["http_status"] == 200
            else f".status-{response['http_status']}"
        )
        (
            response_dir / f"{len(list(response_dir.iterdir()))}{status_suffix}.json"
        ).write_text(response["body"])
    return str(run_dir)


def make_arrow_table(spec: TableSpec, rows: list[dict], first_id: int = 0) -> pa.Table:
    """Build an Arrow table with the spec's schema, casting numbers in string columns to strings."""
    schema = to_arrow_schema(spec.schema)

    def coerce_value(name, value):
        return (
            str(value)
            if value is not None and schema.field(name).type == pa.string()
            else value
        )

    rows = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    indexed_rows = enumerate(rows, first_id)
    return pa.Table.from_pylist(
        [{"page_id": i, **row} for i, row in indexed_rows], schema
    )


def append_source_files(source_dir: Path | str, **tables: list[dict]) -> None:
    """Append one Parquet file to each of the given source tables."""
    for name, rows in tables.items():
        table_dir = Path(source_dir, f"{SOURCE_SPECS[name].name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        part_path = table_dir / f"part-{part_number:03d}.parquet"
        pq.write_table(
            make_arrow_table(SOURCE_SPECS[name], rows, first_id=part_number * 10**6),
            part_path,
        )


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    """Write all four source tables; omitted tables are written empty."""
    append_source_files(
        source_dir, **{name: tables.get(name, []) for name in SOURCE_SPECS}
    )
    return str(source_dir)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_paths(directory: str) -> set[Path]:
    """List all paths under a directory recursively, to detect whether a job wrote any output."""
    return set(Path(directory).rglob("*"))
