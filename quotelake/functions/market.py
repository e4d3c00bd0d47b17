"""Market definitions: USD-equivalent quote currencies and price trend labels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when

from quotelake.functions.columns import as_column, reused

# Quote ids assumed to be worth 1 USD: the US dollar and its stablecoins.
DOLLAR_QUOTES = (
    "united-states-dollar",
    "tether",
    "usd-coin",
    "binance-usd",
    "multi-collateral-dai",
    "dai",
    "usdd",
    "united-stables",
    "true-usd",
    "first-digital-usd",
)
DOLLAR = DOLLAR_QUOTES[0]


class TrendLabels(NamedTuple):
    """Labels for rising, falling and unchanged prices."""

    up: str
    down: str
    neutral: str


# Labels displayed on the dashboard.
TRENDS = TrendLabels(up="Alta", down="Baixa", neutral="Neutro")


@reused
def is_dollar(cleaned_id: Column | str) -> Column:
    """Return whether a normalized id is a USD-equivalent quote."""
    return as_column(cleaned_id).isin(*DOLLAR_QUOTES)


def normalize_currency(cleaned_id: Column | str) -> Column:
    """Map USD-equivalent ids to the canonical USD id, leaving other ids unchanged."""
    return when(is_dollar(cleaned_id), DOLLAR).otherwise(as_column(cleaned_id))


def trend(change: Column | str, labels: TrendLabels = TRENDS) -> Column:
    """Label a price change. Zero, null and NaN are neutral."""
    change = nanvl(change, lit(0.0))
    return (
        when(change > 0, labels.up)
        .when(change < 0, labels.down)
        .otherwise(labels.neutral)
    )
