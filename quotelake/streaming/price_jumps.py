"""Alerts on jumps in an asset's listed price, corrected as late data arrives.

A step pairs a price with the asset's previous price. A new price affects its own step and the next
one, so only their date partitions are rewritten. Reads are limited to the partitions from the new
price to roughly that next step: the previous price is available either from a step in those
partitions or, if no step follows, as the asset's last known price.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quotelake.functions.clock import utc_day
from quotelake.operators.shaping import union_by_name
from quotelake.sources.schemas import (
    ASSET_COLUMN,
    BATCH_COLUMN,
    TIMESTAMP,
    DOUBLE,
    RAW_ASSETS,
)
from quotelake.sources.tables import Dataset, Delivery, Table, TableSpec, columns
from quotelake.sources.typed import ASSET_BATCH_KEY, parse_assets
from quotelake.sources.updates import (
    Increment,
    merge_increment,
    recompute_changed_partitions,
)
from quotelake.streaming.runner import StreamSource, Pace, run_stream
from quotelake.streaming.state import read_matching_batches
from quotelake.workspace import materialize, materialize_with_count

LAST_PRICES = TableSpec(
    name="last_listed_prices",
    layer="state",
    description="Each coin's highest listed price in the newest batch that has priced it.",
    schema=columns(
        ASSET_COLUMN, BATCH_COLUMN, ("price", DOUBLE, "The highest listed price")
    ),
)
PRICE_STEPS = TableSpec(
    name="listed_price_steps",
    layer="state",
    description="Each coin's listed price in each batch, beside its previous one.",
    schema=StructType(
        [
            *LAST_PRICES.schema,
            *columns(
                (
                    "previous_batch",
                    TIMESTAMP,
                    "The last earlier batch that priced the coin",
                ),
                ("previous_price", DOUBLE, "The coin's price in that batch"),
                ("ratio", DOUBLE, "Price over previous price"),
            ),
        ]
    ),
    by_day_of="batch",
)
PRICE_JUMP_ALERTS = TableSpec(
    name="price_jump_alerts",
    layer="alerts",
    description="The steps in a coin's listed price that are too large.",
    schema=PRICE_STEPS.schema,
    by_day_of="batch",
)


def stream_price_jumps(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    low: float = 0.9,
    high: float = 1.1,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert on listed prices below ``low`` or above ``high`` times the asset's previous price.

    Alerts invalidated by late data are removed. Returns the alerts table.
    """
    dataset = Dataset(spark, location)
    prices = StreamSource(source, [RAW_ASSETS], _extract_prices)
    run_stream(prices, "price_jumps", dataset, partial(take_prices, low, high), pace)
    return dataset.table(PRICE_JUMP_ALERTS).read()


def take_prices(low: float, high: float, dataset: Dataset, prices: Increment) -> None:
    """Upsert listed prices, however late, into the steps, then update last prices and alerts.

    A price no higher than the stored one for the same asset and batch is ignored.
    """
    steps = dataset.table(PRICE_STEPS)
    last_prices = dataset.table(LAST_PRICES)
    if not steps.has(prices.delivery):
        existing = read_matching_batches(steps, prices.rows).withColumnRenamed(
            "price", "known_price"
        )
        aggregations = [F.max(name).alias(name) for name in ("price", "known_price")]
        max_prices = (
            union_by_name([prices.rows, existing])
            .groupBy(*ASSET_BATCH_KEY)
            .agg(*aggregations)
        )
        is_higher = col("price") > zeroifnull("known_price")
        new_prices, new_price_count = materialize_with_count(
            max_prices.filter(is_higher).drop("known_price")
        )
        if not new_price_count:
            return
        _recompute_steps(steps, new_prices, last_prices.read(), prices.delivery)
    merge_increment(last_prices, prices, _get_latest_prices)
    recompute_changed_partitions(
        steps,
        dataset.table(PRICE_JUMP_ALERTS),
        lambda df: df.filter(~col("ratio").between(low, high)),
    )


def find_neighbour_partitions(
    steps: Table, new_prices: DataFrame, last_prices: DataFrame
) -> set[date]:
    """Find date partitions covering the stored steps at and immediately after each new price.

    Searches forward from each price's date, doubling the window for prices still unresolved.
    """
    stored_days = steps.days
    required_days = set()
    window_days = 2
    last_batches = last_prices.select("asset_id", col("batch").alias("last_batch"))
    unresolved = new_prices.join(last_batches, "asset_id").filter(
        col("batch") <= col("last_batch")
    )
    while stored_days and (start_days := _collect_batch_dates(unresolved)):
        for start_day in start_days:
            required_days.update(
                stored_days[bisect_left(stored_days, start_day) :][:window_days]
            )
        if required_days.issuperset(day for day in stored_days if day >= start_days[0]):
            break
        unresolved = materialize(
            _filter_missing_next_step(unresolved, steps.read(required_days))
        )
        window_days = 2 * window_days
    return required_days


def _filter_missing_next_step(new_prices: DataFrame, steps: DataFrame) -> DataFrame:
    """Return new prices before their asset's ``last_batch`` whose next step is not in ``steps``."""
    step_markers = steps.select(
        *ASSET_BATCH_KEY, struct("previous_batch").alias("step")
    )
    descending_window = Window.partitionBy("asset_id").orderBy(
        desc("batch"), isnotnull("step")
    )
    with_next_step = union_by_name([new_prices, step_markers]).withColumn(
        "next", last("step", ignorenulls=True).over(descending_window)
    )
    is_next_missing = isnull("next") | (col("next.previous_batch") > col("batch"))
    return with_next_step.filter(
        (col("batch") < col("last_batch")) & is_next_missing
    ).select(*new_prices.columns)


def _collect_batch_dates(prices: DataFrame) -> list[date]:
    return sorted(
        row[0] for row in prices.select(utc_day("batch")).distinct().collect()
    )


def _extract_prices(raw_assets: DataFrame) -> DataFrame:
    return parse_assets(raw_assets, col("price") > 0).select(*LAST_PRICES.schema.names)


def _recompute_steps(
    steps: Table, new_prices: DataFrame, last_prices: DataFrame, delivery: Delivery
) -> None:
    """Recompute and upsert the steps that start or end at a new price."""
    existing = union_by_name(
        [
            _explode_step_endpoints(
                steps.read(find_neighbour_partitions(steps, new_prices, last_prices))
            ),
            last_prices,
        ]
    )
    existing = existing.join(
        new_prices.select("asset_id").distinct(), "asset_id", "left_semi"
    )
    changed = materialize(
        _compute_affected_steps(
            union_by_name([existing, new_prices.withColumn("new", lit(True))])
        )
    )
    days = _collect_batch_dates(changed)
    unchanged = steps.read(days).join(changed, ASSET_BATCH_KEY, "left_anti")
    steps.replace_days(days, steps.stage(union_by_name([unchanged, changed])), delivery)


def _compute_affected_steps(prices: DataFrame) -> DataFrame:
    asset_window = Window.partitionBy("asset_id").orderBy("batch")
    lag_columns = {
        f"previous_{name}": lag(name).over(asset_window)
        for name in ("batch", "price", "new")
    }
    return (
        prices.groupBy("asset_id", "batch")
        .agg(F.max("price").alias("price"), bool_or("new").alias("new"))
        .withColumns(lag_columns)
        .filter(col("new") | col("previous_new"))
        .withColumn("ratio", col("price") / col("previous_price"))
    )


def _explode_step_endpoints(steps: DataFrame) -> DataFrame:
    start = struct(
        col("previous_batch").alias("batch"), col("previous_price").alias("price")
    )
    return steps.select(
        "asset_id", inline(array(start, struct("batch", "price")))
    ).dropna()


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    latest_price = F.max(struct("batch", "price")).alias("last")
    return prices.groupBy("asset_id").agg(latest_price).select("asset_id", "last.*")
