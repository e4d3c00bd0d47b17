"""Catalog views that expose a dataset's tables to SQL clients, such as the dashboard."""

from __future__ import annotations

from typing import TYPE_CHECKING

from quotelake.sources.files import Folder

if TYPE_CHECKING:
    from quotelake.sources.tables import Dataset, Table


def register_views(dataset: Dataset, database: str) -> None:
    """Register a view in a catalog database for each current and future table of a dataset.

    The registration is stored with the dataset, so jobs and streams refresh a table's view
    whenever they publish a new version. Views include the table's descriptions and layer. They
    omit columns added by schema evolution, which older files lack.
    """
    registry = _get_database_registry(dataset)
    if not registry.has(database):
        registry.create(database, "")
    for table in dataset.tables():
        refresh_views(table)


def refresh_views(table: Table) -> None:
    """Atomically point each of a table's views at its live version, preventing partial reads."""
    spark, spec = table.spark, table.spec
    column_comments = {
        field.name: field.metadata["comment"] for field in spec.original_columns
    }
    if spec.day_column:
        column_comments.setdefault(
            spec.day_column, "The row's UTC day; filter on it to skip files"
        )
    columns_ddl = ", ".join(
        f"{name} COMMENT {_quote_literal(comment)}"
        for name, comment in column_comments.items()
    )
    for database in _get_database_registry(table).names():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        spark.sql(f"""
            CREATE OR REPLACE VIEW {_quote_identifier(database)}.{spec.name} ({columns_ddl})
            COMMENT {_quote_literal(spec.description)}
            TBLPROPERTIES (
                layer = {_quote_literal(spec.layer)}, cluster_keys = {_quote_literal(",".join(spec.cluster_keys))}
            )
            AS SELECT {", ".join(column_comments)} FROM {_build_live_from_clause(table)}
            """)


def _get_database_registry(dataset_or_table: Dataset | Table) -> Folder:
    """Return the folder with one empty marker file per database the dataset is registered in."""
    return Folder(dataset_or_table.spark, f"{dataset_or_table.location}/_databases")


def _build_live_from_clause(table: Table) -> str:
    """Build a ``FROM`` clause with a partition filter that selects the live version's folders."""
    if not table.folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.spec.stored_schema
        )
        return f"(SELECT {null_columns}) WHERE false"
    partition_columns = [
        segment.partition("=")[0] for segment in table.folders[0].split("/")
    ]
    path_expr = " || '/' || ".join(
        f"'{column}=' || {column}" for column in partition_columns
    )
    live_paths = ", ".join(map(_quote_literal, table.folders))
    return f"parquet.{_quote_identifier(table.data_path)} WHERE {path_expr} IN ({live_paths})"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(value: str) -> str:
    return "`" + value.replace("`", "``") + "`"
