"""Streaming aggregation of distinct market observations per venue and local date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null

from quotelake.functions.clock import local_day
from quotelake.functions.market import is_dollar
from quotelake.operators.shaping import union_by_name
from quotelake.sources.schemas import (
    BASE_COLUMN,
    BATCH_COLUMN,
    LONG,
    DATE,
    BOOLEAN,
    DOUBLE,
    QUOTE_COLUMN,
    RAW_MARKETS,
    VENUE_COLUMN,
)
from quotelake.sources.tables import Dataset, TableSpec, columns
from quotelake.sources.typed import MARKET_KEY, get_identified_markets
from quotelake.sources.updates import Increment
from quotelake.streaming.runner import StreamSource, Pace, run_stream
from quotelake.streaming.state import apply_increment

_LOCAL_DATE_COLUMN = ("local_date", DATE, "The batch's date on the dashboard's clock")

MARKET_OBSERVATIONS = TableSpec(
    name="market_sightings",
    layer="state",
    description="Each market in each batch as first seen, and again with any larger volume.",
    schema=columns(
        _LOCAL_DATE_COLUMN,
        BATCH_COLUMN,
        VENUE_COLUMN,
        BASE_COLUMN,
        QUOTE_COLUMN,
        ("volume", DOUBLE, "Dollars traded in the last 24 hours"),
        ("is_first", BOOLEAN, "Whether the market had not been seen in this batch"),
    ),
    by_day_of="local_date",
)
DAILY_VENUE_ACTIVITY = TableSpec(
    name="daily_venue_activity",
    layer="history",
    description="How much each venue was seen to quote on each local day.",
    schema=columns(
        _LOCAL_DATE_COLUMN,
        VENUE_COLUMN,
        ("observation_count", LONG, "Distinct combinations of batch, base and quote"),
        ("dollar_count", LONG, "Those with a dollar quote"),
        ("max_volume", DOUBLE, "The largest 24-hour dollar volume of one market"),
    ),
    by_day_of="local_date",
)


def stream_daily_venue_activity(
    spark: SparkSession, source: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count observations per venue and local date, handling late and duplicate rows."""
    dataset = Dataset(spark, location)
    sightings = StreamSource(source, [RAW_MARKETS], _extract_observations)
    run_stream(sightings, "daily_venue_activity", dataset, take_sightings, pace)
    return dataset.table(DAILY_VENUE_ACTIVITY).read()


def take_sightings(dataset: Dataset, sightings: Increment) -> None:
    """Merge new observations and volume increases into the daily totals."""
    state_table = dataset.table(MARKET_OBSERVATIONS)
    activity = dataset.table(DAILY_VENUE_ACTIVITY)

    def update_totals(updates: DataFrame, _: DataFrame) -> None:
        days = [row[0] for row in updates.select("local_date").distinct().collect()]
        metric_columns = {
            "observation_count": col("is_first").cast("long"),
            "dollar_count": (col("is_first") & is_dollar("quote_id")).cast("long"),
            "max_volume": col("volume"),
        }
        combined = union_by_name(
            [activity.read(days), updates.withColumns(metric_columns)]
        )
        totals = combined.groupBy("local_date", "venue_id").agg(
            F.sum("observation_count").alias("observation_count"),
            F.sum("dollar_count").alias("dollar_count"),
            F.max("max_volume").alias("max_volume"),
        )
        activity.replace_days(days, activity.stage(totals), sightings.delivery)

    apply_increment(
        state_table, activity, sightings, _find_new_observations, update_totals
    )


def _extract_observations(raw_markets: DataFrame) -> DataFrame:
    local_date = local_day("batch").alias("local_date")
    return get_identified_markets(raw_markets).select(
        local_date, "batch", *MARKET_KEY, "volume"
    )


def _find_new_observations(sightings: DataFrame, known: DataFrame) -> DataFrame:
    """Return observations that are new or have a higher volume than the stored one."""
    combined = union_by_name(
        [sightings, known.withColumn("known_volume", col("volume"))]
    )
    observations = combined.groupBy("local_date", "batch", *MARKET_KEY).agg(
        F.max("volume").alias("volume"),
        F.max("known_volume").alias("known_volume"),
        (count("is_first") == 0).alias("is_first"),
    )
    return observations.filter(col("is_first") | ~equal_null("volume", "known_volume"))
