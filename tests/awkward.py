"""Synthetic low-cardinality history that produces frequent ties and key collisions.

The corrupted text and malformed responses are intentional.
"""

from __future__ import annotations

import random

from tests.rows import asset, make_timestamp, market, make_page, venue

COINS = [
    "alpha",
    "beta-coin",
    "gamma_2",
    "délta",
    "None",
    "",
    "tether",
    "zeta",
    "eta",
    "🚀",
]
VENUES = [
    "north-ex",
    "south_ex",
    "gate.io",
    "east",
    "west",
    "None",
    "",
    "～",
    "\U0001f3e6",
]
QUOTES = ["tether"] * 5 + ["dai", "usd-coin", "alpha", "beta-coin", "zeta", "euro"]
NAMES = [
    "o'neil=x`y",
    "GATE.io",
    "gate.IO",
    " padded\u3000",
    "a-b_c (d)",
    "émile ÑU",
    "None",
    "",
]
INVALID_NUMBERS = [
    None,
    "None",
    "nan",
    "NaN",
    "-inf",
    "N/A",
    "",
    " ",
    "1,2",
    "12.5d",
    "1e999",
    "0x1p3",
]
PRICES = ["1", "1.0", "1e0", "\t1.004\xa0", "+1.02", ".5", "2.", "2", "1.25", "40"]
VOLUMES = ["10000", "1e4", "9999.5", "250000", "0", "-3", "-0", None]
MALFORMED_BODIES = [
    "",
    "<html>",
    '{"data":[{"id":',
    "[]",
    '{"data":{}}',
    '{"data":[1]}',
    "null",
]
EMPTY_BODIES = ["{}", '{"data":null}', '{"data":[]}']

# Runs around midnight and a DST transition, including a gap and two runs in the same second.
RUNS = [
    make_timestamp(-20, 0.3),
    make_timestamp(-15.5),
    make_timestamp(-1),
    make_timestamp(0),
    make_timestamp(0.5, -1),
    make_timestamp(2.5),
    make_timestamp(2.5, 0.5),
    make_timestamp(3, -3600),
    make_timestamp(3, 9 * 3600 + 1801),
    make_timestamp(3.55),
    make_timestamp(7, 0.1),
    make_timestamp(7, 0.9),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate shuffled rows for all four tables."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "assets": [generator.asset(run) for run in RUNS for _ in range(16)],
        "venues": [
            generator.venue(run)
            for run in [*RUNS[:-3], make_timestamp(8)]
            for _ in range(4)
        ],
        "markets": [
            generator.market(run)
            for run in [*RUNS, make_timestamp(7, 1.1)]
            for _ in range(60)
        ],
        "pages": [row for run_index in range(7) for row in generator.pages(run_index)],
    }
    tables["markets"] = [
        row for row in tables["markets"] if row["batch_ts"] != make_timestamp(0.5, -1)
    ]
    tables["markets"] += [market("stuck", "theta", "7", run=run) for run in RUNS[3:]]
    tables["markets"] += [
        market(f"v{n}", "iota", 1 + n**6 / 1e6, run=RUNS[-1]) for n in range(20)
    ]
    tables["venues"] += [
        venue("retired", "Old", RUNS[0]),
        venue(None, "Nobody", RUNS[0]),
    ]
    for rows in tables.values():
        rows += generator.sample(rows, len(rows) // 10)
        generator.shuffle(rows)
    return tables


class _EdgeCaseGenerator(random.Random):
    def spelled(self, ids: list[str]) -> str | None:
        chosen_id = self.choice(ids)
        return self.choice(
            [chosen_id] * 12
            + [chosen_id.upper(), f" {chosen_id}\n", f"\xa0{chosen_id}", None]
        )

    def numeric(self, typical_values: list[str | None]) -> str | None:
        return self.choice(
            [*INVALID_NUMBERS, "0", "-1"] if self.random() < 0.05 else typical_values
        )

    def asset(self, run) -> dict:
        return asset(
            self.spelled(COINS),
            self.choice([*NAMES, None, None]),
            run,
            symbol=self.choice(["abc", " ABC ", "é", "nan", None]),
            supply=self.numeric(["100", "50"]),
            market_cap_usd=self.numeric(["100", "200", "100.4"]),
            volume_usd_24h=self.numeric(VOLUMES),
            price_usd=self.numeric(PRICES),
            change_percent_24h=self.numeric(["1.5", "-1.5", "0", "-0.0", "-7", None]),
            vwap_24h=self.choice(PRICES + INVALID_NUMBERS),
        )

    def venue(self, run) -> dict:
        venue_id = self.spelled(VENUES[:-2])
        return venue(
            venue_id,
            self.choice(
                [self.choice(NAMES), f"{venue_id} house", f"{venue_id} hall", None]
            ),
            run,
            venue_url=self.choice([f"https://{venue_id}.example/", "None", None]),
            volume_usd=self.numeric(VOLUMES),
            trading_pairs=self.numeric(["3", "12"]),
        )

    def market(self, run) -> dict:
        ids = self.spelled(VENUES), self.spelled([*COINS, "unlisted"])
        price_and_volume = self.numeric(PRICES), self.numeric(VOLUMES)
        volume_percent = self.numeric(["1.5", None])
        return market(
            *ids,
            *price_and_volume,
            self.spelled(QUOTES),
            run,
            volume_percent=volume_percent,
        )

    def pages(self, run_index: int) -> list[dict]:
        """Generate the API response pages for one run.

        Run 1 has no assets, runs 2 and 3 each have a failed listing request, and all market
        requests fail in run 4.
        """
        run = make_timestamp(9 + min(run_index, 5) / 2, run_index / 10)
        coins = [
            {
                "id": self.spelled([coin]),
                "name": self.choice(NAMES),
                "rank": 3,
                "extra": {"id": 1},
            }
            for coin in COINS
        ]
        exchanges = [
            {"exchangeId": name, "name": None, "socket": True} for name in VENUES[:3]
        ]
        rows = [
            make_page("assets", [] if run_index == 1 else coins[:6], run),
            make_page("assets", [] if run_index == 1 else [*coins[4:], {}], run),
            make_page(
                "assets",
                self.choice(MALFORMED_BODIES if run_index == 2 else EMPTY_BODIES),
                run,
            ),
            make_page(
                "exchanges", exchanges, run, status=503 if run_index == 3 else 200
            ),
            make_page("Assets", coins, run),
        ]
        for coin in [*COINS[1:], "unlisted"]:
            entries = [self.market_entry(coin) for _ in range(3)]
            payload = self.choice([entries] * 25 + MALFORMED_BODIES + EMPTY_BODIES)
            status = 429 if run_index == 4 else 200
            rows.append(
                make_page("markets", payload, run, self.spelled([coin]), status)
            )
        return rows

    def market_entry(self, coin: str) -> dict:
        return {
            "exchangeId": self.spelled(VENUES),
            "baseId": self.spelled([coin]),
            "quoteId": self.spelled(QUOTES),
            "priceQuote": self.choice([self.numeric(PRICES), 1.5, 3]),
            "percentExchangeVolume": self.choice(["2", None]),
            self.choice(["volumePercent", "PriceQuote"]): "5",
        }
