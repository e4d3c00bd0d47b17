"""Test reading landed API responses. The malformed bodies are synthetic and intentional."""

from __future__ import annotations

import json

from pyspark.sql import DataFrameReader

from quotelake.quality.responses import payload_field_drift
from quotelake.sources.landing import land_responses
from quotelake.sources.pages import MARKET_FEED, VENUE_FEED, parse_pages, raw_rows
from quotelake.sources.raw import read_pages
from tests.rows import make_timestamp, make_page, values

ENTRY_COUNTS = {
    "{}": None,
    '{"data": null}': None,
    '{"Data": [1]}': None,
    ' {"data" : [ ]}\n': 0,
    '{"data": [{}, {"id": [1]}], "corrupt": "no"}': 2,
}
MALFORMED_BODIES = [
    "",
    " ",
    "null",
    "7",
    '""',
    "[]",
    '[{"data": []}]',
    "<html>502</html>",
    '{"data": [{"id": "a"}',
    '{"data": [{"id": "a"}]} trailing',
    '{"data": []}, {"data": []}',
    '{"data": []}]}',
    '{"data": ""}',
    '{"data": "text"}',
    '{"data": {"id": "a"}}',
    '{"data": [{"id": "a"}, null]}',
    '{"data": [{"id": "a"}, 1]}',
    '{"data": [""]}',
    '{"data": [[]]}',
    '{"data": [{"id": NaN}]}',
    '{"data": [{"id": 01.5}]}',
    '{"data": [{"id": 1.5.2}]}',
    '{"data": [{"id": 1.}]}',
    '{"data": [{1.5: 1}]}',
    "{'data': []}",
]


def test_valid_page_requires_single_object_with_array_of_objects(spark, source):
    pages = [make_page("markets", body) for body in [*ENTRY_COUNTS, *MALFORMED_BODIES]]
    pages_df = read_pages(
        spark, source(pages=[*pages, make_page("markets", [{}], status=500)])
    )
    parsed_df = parse_pages(pages_df).selectExpr(
        "body", "failure", "array_size(entries) AS size"
    )
    expected = {(body, None, count) for body, count in ENTRY_COUNTS.items()}
    expected |= {(body, "malformed_body", None) for body in MALFORMED_BODIES}
    assert set(values(parsed_df)) == expected | {('{"data": [{}]}', "http_error", None)}
    assert raw_rows(pages_df, MARKET_FEED).count() == 2


def test_field_drift_counts_only_valid_pages(spark, source):
    pages = [make_page("assets", body) for body in [*ENTRY_COUNTS, *MALFORMED_BODIES]]
    drift_df = payload_field_drift(spark, source(pages=pages)).filter(
        "state != 'absent'"
    )
    assert values(drift_df, "field", "entry_count", "present_count") == [("id", 2, 1)]


def test_parsed_values_preserve_original_text(spark, source):
    unquoted = [
        "0.00001230",
        "1.50",
        "-0",
        "1E+5",
        "12345678.5",
        "1" * 30,
        "true",
        '{"a":1.10}',
    ]
    unquoted += [
        "12345678901234567.891",
        "[0.00001230,[1.50],-7]",
        '{"a":1.50,"b%":2.50,"":1e0}',
    ]
    cases = {text: text for text in unquoted}
    cases |= {'" N/A "': " N/A ", r'"a\":1.50,\"b"': 'a":1.50,"b', "null": None}
    cases |= {json.dumps(text): text for text in ("é", "[1.50]\\", '"' * 50_000)}
    entries = [
        f'{{"rank": {i}, "name"{" " * 17}:\n {literal} }}'
        for i, literal in enumerate(cases)
    ]
    pages = [make_page("exchanges", f'{{"data": [{", ".join(entries)}]}}')]
    venues_df = raw_rows(read_pages(spark, source(pages=pages)), VENUE_FEED)
    expected = {str(i): text for i, text in enumerate(cases.values())}
    assert dict(values(venues_df, "venue_rank", "venue_name")) == expected


def test_raw_rows_enforces_schema_and_falls_back_to_legacy_field(spark, source):
    entries = [
        {
            "baseId": "a",
            "percentExchangeVolume": "1",
            "volumePercent": "2",
            "unknown": 1,
        },
        {"baseId": "b", "percentExchangeVolume": None, "volumePercent": "2"},
        {"baseid": "wrong case", "nested": {"baseId": "inner"}},
    ]
    pages_df = read_pages(
        spark,
        source(pages=[make_page("markets", entries, make_timestamp(0, 0.123456))]),
    )
    markets_df = raw_rows(pages_df, MARKET_FEED)
    assert markets_df.columns == MARKET_FEED.table.schema.names
    assert values(markets_df, "base_id", "volume_percent") == [
        (None, None),
        ("a", "1"),
        ("b", "2"),
    ]
    assert set(values(markets_df, "batch_ts")) == {(make_timestamp(0, 0.123456),)}


def test_landing_is_idempotent_and_uses_single_batch_timestamp(
    spark, tmp_path, location
):
    input_dir = tmp_path / "run"
    for name in ("assets/1.json", "exchanges/1.json", "markets/a b+c/1.json"):
        (input_dir / name).parent.mkdir(parents=True)
        (input_dir / name).write_text('{\n"data": []\n}')
    landed_df = land_responses(
        spark, str(input_dir), location, run=make_timestamp(0, 0.5)
    )
    assert values(landed_df, "endpoint", "requested_id", "body", "batch_ts") == [
        (endpoint, requested_id, '{\n"data": []\n}', make_timestamp(0, 0.5))
        for endpoint, requested_id in (
            ("assets", None),
            ("exchanges", None),
            ("markets", "a b+c"),
        )
    ]
    land_responses(spark, str(input_dir), location)
    assert read_pages(spark, location).count() == 3


def test_executor_side_landing_matches_spark_text_reader(spark, tmp_path, monkeypatch):
    input_dir, special_chars = (
        tmp_path / "all runs",
        "a b+%20#?^`|<>\"'~;&é\u00a0\u3000\t",
    )
    bodies = {"assets/1.json": b"", "exchanges/_a=1.json": b"\xef\xbb\xbf{\r\n\xff}\n"}
    bodies |= {
        f"markets/{special_chars}/1.json": b"[]",
        "later/markets/name=a%2Fb/page=7.json": b"{}",
    }
    ignored = [
        "assets/.2.json",
        "assets/_2.json",
        "assets/2.txt",
        "_drafts/assets/1.json",
    ]
    for name, body in (bodies | dict.fromkeys(ignored, b"{}")).items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(body)

    def land_and_collect(input_path, dataset_name):
        pages_df = land_responses(
            spark, str(input_path), str(tmp_path / dataset_name), run=make_timestamp(0)
        )
        return values(pages_df.withColumn("body", pages_df.body.cast("binary")))

    glob_rows = land_and_collect(tmp_path / "all r*", "first")
    assert sorted(row[4] for row in glob_rows) == sorted(bodies.values())
    # Spark's reader holds every file status on the driver, so plain directories must not use it.
    monkeypatch.delattr(DataFrameReader, "text")
    assert land_and_collect(input_dir, "second") == glob_rows
