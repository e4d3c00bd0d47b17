"""Tests for table creation, loading and the scheduled ELT job: reruns, restarts and failed runs.

All API responses, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from itertools import islice

import pytest
from pyspark.errors import AnalysisException

from quotelake.plans.creation import create_tables
from quotelake.plans.elt import ELT_RUNS, FailedRuns, pages_to_best_spread, run_elt
from quotelake.plans.inbox import RECEIVED_PAGES, Inbox
from quotelake.plans.loading import load_in_order, load_raw_assets, load_raw_markets
from quotelake.sources.landing import land_responses
from quotelake.sources.raw import read_assets, read_history
from quotelake.sources.schemas import (
    BEST_SPREAD,
    RAW_ASSETS,
    RAW_MARKETS,
    RAW_TABLES,
    REFINED_TABLES,
)
from quotelake.sources.tables import Dataset
from tests.faults import stopped_before_changing
from tests.rows import (
    asset,
    make_timestamp,
    list_paths,
    append_source_files,
    make_page,
    save_responses,
    make_valid_run_pages,
    values,
    venue,
)


def test_create_tables_is_idempotent(spark, source, location):
    source_dir = source(
        assets=[asset("x"), asset("x"), asset(None, run=make_timestamp(1))]
    )
    first_report = values(create_tables(spark, source_dir, location))
    paths_before = list_paths(location)
    assert ("raw_assets", "raw", 3, 2, None) in first_report
    assert (
        values(create_tables(spark, source(assets=[asset("other")]), location))
        == first_report
    )
    assert list_paths(location) == paths_before
    expected_specs = sorted([*RAW_TABLES, *REFINED_TABLES], key=lambda spec: spec.name)
    assert [table.spec for table in Dataset(spark, location).tables()] == expected_specs
    assert all(
        field.metadata["comment"] for spec in expected_specs for field in spec.schema
    )
    assert any(path.name == "ingest_date=2018-11-02" for path in paths_before)


def test_load_appends_only_new_runs_and_logs_failed_runs(
    spark, source, location, caplog
):
    source_dir = source(
        assets=[asset("history", run=make_timestamp(-1))],
        pages=make_valid_run_pages(make_timestamp(0), "first"),
    )
    create_tables(spark, source_dir, location)
    assert values(load_raw_assets(spark, source_dir, location), "asset_id") == [
        ("first",)
    ]
    failed_run_pages = [
        *make_valid_run_pages(make_timestamp(2), "lost"),
        make_page("assets", [], make_timestamp(2), status=503),
    ]
    append_source_files(
        source_dir,
        pages=[*make_valid_run_pages(make_timestamp(1), "second"), *failed_run_pages],
    )
    assert values(load_raw_assets(spark, source_dir, location), "asset_id") == [
        ("second",)
    ]
    assert "has a failed page" in caplog.text
    assert values(load_raw_assets(spark, source_dir, location)) == []
    stored_ids = values(read_assets(spark, location), "asset_id")
    assert stored_ids == [("first",), ("history",), ("second",)]


def test_empty_run_writes_only_to_received_pages(spark, source, location):
    assert (
        values(
            load_raw_assets(spark, source(pages=[make_page("assets", [])]), location)
        )
        == []
    )
    written_files = [path for path in list_paths(location) if path.is_file()]
    assert all(RECEIVED_PAGES.name in path.parts for path in written_files)


def test_markets_load_once_per_page_and_only_for_listed_assets(spark, source):
    pages = [
        make_page("assets", [{"id": "X"}, {"id": " x"}, {"id": None}, {"id": "y"}])
    ]
    for requested_id, status in (
        ("x\t", 200),
        ("x\t", 200),
        ("y", 429),
        ("z", 200),
        (None, 200),
    ):
        pages.append(
            make_page(
                "markets",
                [{"baseId": requested_id}],
                make_timestamp(0),
                requested_id,
                status,
            )
        )
    assert (
        values(load_raw_markets(spark, source(pages=pages)), "base_id")
        == [("x\t",)] * 2
    )


@pytest.mark.parametrize("steps_before_stop", [1, 2, 3, 5])
def test_load_resumes_after_interruption(spark, source, location, steps_before_stop):
    source_dir = source(
        pages=make_valid_run_pages(make_timestamp(0))
        + make_valid_run_pages(make_timestamp(0, 0.5))
    )
    dataset = Dataset(spark, location)

    def start_load():
        inbox = Inbox(source_dir, dataset).receive()
        return load_in_order(inbox, inbox.runs(*map(dataset.table, RAW_TABLES)))

    def get_row_counts():
        return [df.count() for df in read_history(spark, location)]

    for spec, _ in read_history(spark, source()).with_specs():
        dataset.table(spec).create()
    completed_steps = list(islice(start_load(), steps_before_stop))
    assert sum(get_row_counts()) == sum(step.row_count for step in completed_steps)
    list(start_load())
    assert get_row_counts() == [2, 2, 4]
    paths_before = list_paths(location)
    assert not any(step.row_count for step in start_load())
    assert list_paths(location) == paths_before


def test_elt_records_status_per_run_and_raises_on_failure(spark, tmp_path, location):
    source_dir = str(tmp_path / "without_history")
    pages = [
        make_page("assets", [], make_timestamp(0)),
        *make_valid_run_pages(make_timestamp(1)),
        *make_valid_run_pages(make_timestamp(2), "y"),
        make_page("exchanges", "<html>", make_timestamp(2)),
        make_page("assets", [], make_timestamp(3)),
    ]
    append_source_files(source_dir, pages=pages)
    with pytest.raises(FailedRuns) as exc_info:
        run_elt(spark, source_dir, location, raise_on_failure=True)
    assert len(exc_info.value.reports) == 3

    paths_before = list_paths(location)
    assert values(run_elt(spark, source_dir, location, raise_on_failure=True)) == [
        (make_timestamp(0), 0, 0, 0, "DQ_ERROR_01", 0, 0),
        (make_timestamp(1), 1, 1, 2, "OK", 1, 1),
        (make_timestamp(2), 1, 0, 0, "LOAD_ERROR", 1, 1),
        (make_timestamp(3), 0, 0, 0, "DQ_ERROR_03", 1, 1),
    ]
    assert list_paths(location) == paths_before
    assert values(Dataset(spark, location).table(BEST_SPREAD).read(), "batch") == [
        (make_timestamp(1),)
    ]


@pytest.mark.parametrize(
    "table", [RECEIVED_PAGES, RAW_MARKETS, ELT_RUNS], ids=lambda spec: spec.name
)
def test_interrupted_run_completes_on_restart(spark, source, location, table):
    source_dir = source(pages=make_valid_run_pages(make_timestamp(0)))
    create_tables(spark, source_dir, location)
    with stopped_before_changing(table):
        run_elt(spark, source_dir, location)
    assert values(run_elt(spark, source_dir, location)) == [
        (make_timestamp(0), 1, 1, 2, "OK", 1, 1)
    ]
    assert [df.count() for df in read_history(spark, location)] == [1, 1, 2]


def test_scheduled_runs_use_latest_known_venue_names(spark, source, location):
    source_dir = source(
        venues=[
            venue("a", "ancient", make_timestamp(-9)),
            venue("b", "bravo", make_timestamp(-9)),
        ]
    )
    for day, name in enumerate(["First", "Second"]):
        append_source_files(
            source_dir, pages=make_valid_run_pages(make_timestamp(day), venue_name=name)
        )
        routes_df = pages_to_best_spread(spark, source_dir, location)
        assert values(routes_df, "batch", "buy_venue", "sell_venue") == [
            (make_timestamp(day), name, "Bravo")
        ]
    append_source_files(source_dir, pages=[make_page("assets", "", make_timestamp(2))])
    assert values(pages_to_best_spread(spark, source_dir, location)) == []


def test_new_dataset_loads_from_response_files_only(spark, tmp_path, location):
    *listing_pages, markets_page = make_valid_run_pages(make_timestamp(0))
    land_responses(
        spark,
        save_responses(tmp_path / "run", listing_pages),
        location,
        run=make_timestamp(0),
    )
    assert values(run_elt(spark, location, location)) == [
        (make_timestamp(0), 1, 1, 0, "DQ_ERROR_03", 0, 0)
    ]
    land_responses(spark, save_responses(tmp_path / "run", [markets_page]), location)
    assert values(run_elt(spark, location, location)) == [
        (make_timestamp(0), 1, 1, 2, "OK", 1, 1)
    ]


@pytest.mark.parametrize(
    "failed", [make_page("assets", ""), make_page("assets", [{"id": "y"}], status=503)]
)
def test_empty_or_http_error_response_file_fails_run(spark, tmp_path, location, failed):
    responses_dir = save_responses(
        tmp_path / "run", [*make_valid_run_pages(make_timestamp(0)), failed]
    )
    land_responses(spark, responses_dir, location, run=make_timestamp(0))
    assert values(run_elt(spark, location, location)) == [
        (make_timestamp(0), 0, 0, 0, "LOAD_ERROR", 0, 0)
    ]


def test_incremental_load_matches_full_load(spark, source, tmp_path):
    x_assets, venues, x_markets = make_valid_run_pages(make_timestamp(0))
    y_assets, _, y_markets = make_valid_run_pages(make_timestamp(0), "y")
    early_pages = [x_assets, venues, x_markets, y_markets]
    late_pages = [y_assets, x_markets, venues]
    full_dir = str(tmp_path / "at_once")
    incremental_dir = str(tmp_path / "in_parts")
    run_elt(spark, source(pages=early_pages + late_pages), full_dir)
    run_elt(spark, source_dir := source(pages=early_pages), incremental_dir)
    append_source_files(source_dir, pages=late_pages)
    assert values(run_elt(spark, source_dir, incremental_dir)) == [
        (make_timestamp(0), 2, 2, 6, "OK", 2, 2)
    ]
    for spec in (*RAW_TABLES, *REFINED_TABLES, ELT_RUNS):
        full_df, incremental_df = (
            Dataset(spark, path).table(spec).read()
            for path in (full_dir, incremental_dir)
        )
        assert values(full_df) == values(incremental_df)
    paths_before = list_paths(incremental_dir)
    run_elt(spark, source_dir, incremental_dir)
    assert list_paths(incremental_dir) == paths_before


def test_late_failed_listing_page_raises_and_aborts_run(spark, source, location):
    run_elt(
        spark,
        source_dir := source(pages=make_valid_run_pages(make_timestamp(0))),
        location,
    )
    append_source_files(
        source_dir,
        pages=[
            make_page("exchanges", "", make_timestamp(0)),
            make_valid_run_pages(make_timestamp(0))[2],
        ],
    )
    with pytest.raises(FailedRuns, match="LOAD_ERROR"):
        run_elt(spark, source_dir, location, raise_on_failure=True)
    assert values(run_elt(spark, source_dir, location)) == [
        (make_timestamp(0), 1, 1, 2, "LOAD_ERROR", 1, 1)
    ]


def test_markets_page_loads_once_regardless_of_asset_arrival_order(
    spark, source, location
):
    x_assets, _, x_markets = make_valid_run_pages(make_timestamp(0))
    y_assets, _, y_markets = make_valid_run_pages(make_timestamp(0), "y")
    source_dir = source()
    for pages, expected_ids in [
        ([x_assets, y_markets], ""),
        ([x_markets], "xx"),
        ([y_assets] * 2, "yy"),
    ]:
        append_source_files(source_dir, pages=pages)
        assert values(load_raw_markets(spark, source_dir, location), "base_id") == list(
            zip(expected_ids)
        )
    append_source_files(source_dir, pages=[y_assets])
    assert values(load_raw_markets(spark, source_dir, location)) == []
    assert values(load_raw_assets(spark, source_dir, location), "asset_id") == list(
        zip("xyyy")
    )


def test_missing_source_path_raises_instead_of_creating_empty_tables(
    spark, tmp_path, location
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        create_tables(spark, str(tmp_path / "nowhere"), location)
    assert not Dataset(spark, location).table(RAW_ASSETS).exists
