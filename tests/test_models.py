"""Evaluate models on held-out data and check for look-ahead leakage."""

from __future__ import annotations

import random
from itertools import cycle
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from quotelake import workspace
from quotelake.models import sql
from quotelake.models.forecasts import (
    FORECAST_QUALITY,
    predict_next_trend,
    predict_spread_persistence,
)
from quotelake.models.segments import segment_assets
from quotelake.models.suspects import score_suspect_quotes
from quotelake.sources.files import write_parquet
from quotelake.sources.tables import Dataset
from tests.awkward import RUNS, generate_edge_case_tables
from tests.compare import assert_matches_sql
from tests.rows import asset, make_timestamp, market, collect_records, values

FORECASTS = {
    predict_spread_persistence: sql.SPREAD_EXAMPLES,
    predict_next_trend: sql.TREND_EXAMPLES,
}


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("job", FORECASTS)
def test_forecast_beats_baselines_and_reports_metrics(spark, sample, location, job):
    result_df = job(spark, sample, location)
    assert_matches_sql(result_df.drop("probability"), sample, FORECASTS[job])
    _, _, baseline, labels, probabilities = (
        column for _, column in result_df.toPandas().items()
    )
    (metrics,) = collect_records(
        Dataset(spark, location).table(FORECAST_QUALITY).read()
    )
    assert probabilities.between(0, 1).all()
    assert roc_area(labels, probabilities) > roc_area(labels, baseline)
    assert metrics["roc_area"] == pytest.approx(
        roc_area(labels, probabilities), abs=1e-9
    )
    assert metrics["baseline_roc_area"] == pytest.approx(
        roc_area(labels, baseline), abs=1e-9
    )
    assert metrics["squared_error"] == pytest.approx(
        ((probabilities - labels) ** 2).mean()
    )
    assert metrics["squared_error"] < metrics["baseline_squared_error"]


@pytest.mark.parametrize("job", FORECASTS)
def test_forecast_learns_synthetic_pattern_that_misleads_baseline(spark, source, job):
    # Price changes flip sign every batch; a large spread lasts one batch, a small one persists.
    assets = [
        asset(None, change_percent_24h=1),
        asset("steady", change_percent_24h="N/A"),
    ]
    markets = [
        market(None, "steady", 9),
        market("c", "steady", "nan"),
        market("c", "steady", 0),
    ]
    for day in range(14):
        for asset_id, sell_price in (
            ("steady", 1.02),
            (" GLITCHY", 1 if day % 3 else 3),
        ):
            assets.append(
                asset(
                    asset_id,
                    run=make_timestamp(day),
                    change_percent_24h=(-1) ** day * (day + 1),
                )
            )
            markets += [
                market("a", asset_id, 1, run=make_timestamp(day)),
                market("b", asset_id, sell_price, run=make_timestamp(day)),
            ]
    predictions = values(job(spark, source(assets=assets * 2, markets=markets * 2)))
    assert {label for *_, label, _ in predictions} == {True, False}
    assert all((probability > 0.5) == label for *_, label, probability in predictions)


@pytest.mark.parametrize("job", FORECASTS)
def test_later_batches_do_not_change_forecast(spark, sample, tmp_path, job):
    for file in ("raw_assets.parquet", "raw_venues.parquet", "raw_markets.parquet"):
        earlier_rows = pq.read_table(
            Path(sample, file), filters=[("batch_ts", "<", make_timestamp(8))]
        )
        pq.write_table(earlier_rows, tmp_path / file)

    def predict_probabilities(source_dir):
        rows = values(job(spark, source_dir), "batch", "asset_id", "probability")
        return {(batch, asset_id): probability for batch, asset_id, probability in rows}

    truncated = predict_probabilities(str(tmp_path))
    full = predict_probabilities(sample)
    assert truncated and truncated == pytest.approx(
        {key: full[key] for key in truncated}, abs=1e-6
    )


@pytest.mark.parametrize(("cutoff_day", "expected"), [(0.5, 0.5), (1.5, 1.0)])
def test_training_excludes_labels_after_cutoff(spark, source, cutoff_day, expected):
    uptrend_dir = source(
        assets=[
            asset("x", run=make_timestamp(day), change_percent_24h=1)
            for day in range(4)
        ]
    )
    forecast_df = predict_next_trend(
        spark, uptrend_dir, cutoff=make_timestamp(cutoff_day)
    )
    assert set(values(forecast_df, "probability")) == {(expected,)}


@pytest.mark.parametrize("job", FORECASTS)
def test_forecast_handles_edge_cases(spark, awkward, job):
    probabilities = values(
        job(spark, awkward, cutoff=make_timestamp(2.6)), "probability"
    )
    assert probabilities and all(
        0 <= probability <= 1 for (probability,) in probabilities
    )


def test_segments_are_compact_and_ordered_by_market_cap(spark, sample):
    result_df = segment_assets(spark, sample)
    assert_matches_sql(result_df.drop("segment"), sample, sql.ASSET_FEATURES)
    features = result_df.drop("asset_id").toPandas()
    segments = features.pop("segment")
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments).mean()
    distances = np.square(scaled.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.log_cap.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        distances[scaled.index, segments].sum()
        <= 0.6 * np.square(scaled.to_numpy()).sum()
    )


def test_segmentation_recovers_synthetic_clusters(spark, source):
    rng = random.Random(4)
    clusters = [(1e4, 0.5, 1), (1e6, 0.001, -30), (1e8, 0.5, 30), (1e10, 0.001, -1)]
    assets = [asset(None), asset("0-0", market_cap_usd="N/A", volume_usd_24h=1)]
    for cluster_id, (base_cap, turnover, change) in enumerate(clusters):
        for member in range(15):
            market_cap = base_cap * rng.uniform(0.5, 2)
            fields = {
                "market_cap_usd": market_cap,
                "volume_usd_24h": market_cap * turnover,
            }
            assets += [
                asset(f"{cluster_id}-{member} ", change_percent_24h=change, **fields)
            ] * 2
    actual = values(segment_assets(spark, source(assets=assets)), "asset_id", "segment")
    assert len(actual) == 60 and all(
        int(asset_id[0]) == segment for asset_id, segment in actual
    )


@pytest.mark.parametrize(
    ("caps", "expected"), [([5], [0]), ([5, 5], [0, 0]), ([9, 5, 9], [1, 0, 1])]
)
def test_identical_assets_share_segment_on_small_inputs(spark, source, caps, expected):
    assets = [
        asset(
            f"c{index}", market_cap_usd=cap, volume_usd_24h=cap, change_percent_24h=0.1
        )
        for index, cap in enumerate([*caps, 0, None])
    ]
    actual = values(segment_assets(spark, source(assets=assets)), "asset_id", "segment")
    assert [segment for _, segment in actual] == expected


def test_scoring_distinguishes_feed_errors_from_arbitrage_and_persistent_premiums(
    spark, source
):
    # Inject errors by scaling prices in both historical and new quotes.
    rng = random.Random(2)
    assets = []
    markets = []
    expected_errors = set()
    premiums = {"a": 1, "b": 1.002, "c": 0.997, "d": 1, "always dear": 1.4}
    for day in range(30):
        for asset_id in ("x", "y", "z"):
            fair_price = 100 * rng.uniform(0.5, 2)
            assets.append(
                asset(
                    asset_id,
                    run=make_timestamp(day),
                    price_usd=fair_price * (10 if day == 27 else 1),
                )
            )
            active_premiums = premiums | ({"newcomer": 1} if day >= 25 else {})
            perturbed_venue = rng.choice(list(active_premiums))
            factor = rng.choice([1, 1, 1, 1.03, 0.97, 10, 0.5])
            for venue_id, premium in active_premiums.items():
                price = fair_price * premium * rng.gauss(1, 0.002)
                price *= factor if venue_id == perturbed_venue else 1
                markets.append(
                    market(venue_id, asset_id, price, run=make_timestamp(day))
                )
            if day >= 20 and factor in (10, 0.5):
                expected_errors.add((make_timestamp(day), asset_id, perturbed_venue))
    markets += [
        market(None, "x", 1e9, run=make_timestamp(21)),
        market("a", "x", "inf", run=make_timestamp(21)),
    ]
    expected_errors |= {(make_timestamp(21), "x", None), (make_timestamp(21), "x", "a")}
    markets += [market("a", "unlisted", 3, None, run=make_timestamp(21))] * 2
    scored_df = score_suspect_quotes(
        spark, source(assets=assets, markets=markets), cutoff=make_timestamp(20)
    )
    suspects = values(
        scored_df.where("error_probability > 0.5"), "batch", "asset_id", "venue_id"
    )
    assert expected_errors and set(suspects) == expected_errors


def test_scoring_handles_single_venue_pairs_cross_quotes_and_invalid_prices(
    spark, source
):
    markets = [
        market("a", "new", price, run=make_timestamp(11))
        for price in (0, -100, "N/A", 5)
    ]
    for day in range(12):
        factor = 1000 if day == 11 else 1
        markets += [market("a", "lone", 10 * factor, run=make_timestamp(day))] * 2
        markets += [
            market("a", "cross", 0.5 * factor, 100, "lone", make_timestamp(day))
        ]
        markets += [market("a", "calm", 10, run=make_timestamp(day))]
    scored_df = score_suspect_quotes(
        spark, source(markets=markets), cutoff=make_timestamp(11)
    )
    scored_df = scored_df.withColumn("suspect", scored_df.error_probability > 0.5)
    assert values(scored_df, "asset_id", "price", "reason", "suspect") == [
        ("calm", 10, "own_history", False),
        ("cross", 500, "own_history", True),
        *[("lone", 10_000, "own_history", True)] * 2,
        ("new", None, "unreadable_price", True),
        ("new", -100, "price_not_positive", True),
        ("new", 0, "price_not_positive", True),
        ("new", 5, "no_evidence", False),
    ]


def test_scoring_detects_errors_injected_into_sample(spark, sample, tmp_path):
    # Deliberately corrupt a random subset of prices.
    rng = random.Random(5)
    markets = pq.read_table(Path(sample, "raw_markets.parquet"))
    rows = markets.to_pylist()
    key_columns = ["batch", "asset_id", "venue_id", "quote_id"]
    injected_prices = set()
    for row, price in zip(
        rows, pd.to_numeric(markets["price_quote"].to_pandas(), "coerce")
    ):
        if (
            row["batch_ts"] >= make_timestamp(7)
            and 0 < price < np.inf
            and rng.random() < 0.03
        ):
            injected_prices.add(
                corrupted_price := price * rng.choice([0.001, 0.1, 3, 100])
            )
            row["price_quote"] = repr(corrupted_price)
    pq.write_table(
        markets.from_pylist(rows, markets.schema), tmp_path / "raw_markets.parquet"
    )
    for file in ("raw_assets.parquet", "raw_venues.parquet"):
        (tmp_path / file).symlink_to(Path(sample, file))

    def find_suspects(source_dir):
        scored_df = score_suspect_quotes(spark, source_dir)
        return set(
            values(scored_df.where("error_probability > 0.5"), *key_columns, "price")
        )

    # The sample already contains errors, so count only newly flagged quotes.
    flagged_prices = {
        row[-1] for row in find_suspects(str(tmp_path)) - find_suspects(sample)
    }
    assert len(flagged_prices & injected_prices) > 0.9 * len(injected_prices) > 100
    assert len(flagged_prices & injected_prices) > 0.9 * len(flagged_prices)


def test_every_new_quote_is_scored(spark, awkward):
    scored_df = score_suspect_quotes(spark, awkward).where(
        "error_probability BETWEEN 0 AND 1"
    )
    quotes_df = scored_df.select(
        "batch", "asset_id", "venue_id", "quote_id", "price", "volume"
    )
    assert_matches_sql(quotes_df, awkward, sql.NEW_QUOTES)


def test_scoring_materializes_history_only_once(spark, source, monkeypatch):
    markets = [
        market(f"v{n}", "x", 9 + n, run=make_timestamp(day))
        for n in range(20)
        for day in range(10)
    ]
    row_counts = []

    def write_parquet_spy(df, path):
        row_counts.append(write_parquet(df, path))
        return row_counts[-1]

    monkeypatch.setattr(workspace, "write_parquet", write_parquet_spy)
    assert (
        score_suspect_quotes(
            spark, source(markets=markets), cutoff=make_timestamp(8)
        ).count()
        == 40
    )
    assert sum(row_counts) <= len(markets) + 10


def test_scores_are_unchanged_when_pairs_exceed_group_limit(
    spark, awkward, monkeypatch
):
    expected = values(score_suspect_quotes(spark, awkward))
    monkeypatch.setattr("quotelake.models.suspects.GROUP_LIMIT", 3)
    assert values(score_suspect_quotes(spark, awkward)) == expected


@pytest.mark.parametrize("job", [*FORECASTS, segment_assets, score_suspect_quotes])
def test_models_handle_extreme_doubles(spark, source, job):
    tables = generate_edge_case_tables()
    for batch_ts, extreme in zip(RUNS, cycle(["1e308", "-1e308", "5e-324"])):
        columns = "price_usd", "market_cap_usd", "volume_usd_24h", "change_percent_24h"
        tables["assets"] += [
            asset("wild", run=batch_ts, **dict.fromkeys(columns, extreme))
        ] * 2
        tables["markets"] += [market("a", "wild", extreme, extreme, run=batch_ts)]
        tables["markets"] += [market("b", "wild", "1e-300", run=batch_ts)]
    options = {} if job is segment_assets else {"cutoff": make_timestamp(2.6)}
    scores = [row[-1] for row in values(job(spark, source(**tables), **options))]
    assert scores and np.isfinite(scores).all()
