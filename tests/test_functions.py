"""Tests for column expressions against hand-written values and Python reference implementations."""

from __future__ import annotations

import math
import re
import string
from datetime import date, datetime, timezone
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quotelake.functions.clock import (
    batch_of,
    local_to_instant,
    local_clock,
    local_day,
    utc_day,
)
from quotelake.functions.market import TrendLabels, trend
from quotelake.functions.numbers import (
    gross_margin,
    is_unreadable,
    number,
    strict_least,
)
from quotelake.functions.text import (
    WHITE_SPACE,
    clean_id,
    clean_symbol,
    is_missing,
    name_from_id,
    title_case,
    trimmed,
)
from tests.rows import create_df, collect_records

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [
        row["result"]
        for row in collect_records(df.select(column_fn("value").alias("result")))
    ]


def assert_maps_to(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def reference_parse_number(text):
    text = text.strip(WHITE_SPACE)
    return (
        float(text)
        if _NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def reference_title_case(text):
    delimiters = set(WHITE_SPACE + string.punctuation) - set("'=`")
    return "".join(
        c.upper() if prev in delimiters else c.lower()
        for prev, c in zip(" " + text, text)
    )


def test_trim_removes_all_unicode_whitespace_and_preserves_other_characters(spark):
    expected = {
        f"{space}a{space}b{space}{space}": f"a{space}b" for space in WHITE_SPACE
    }
    expected |= {
        text: text for text in ("\u200ba", "a\x1f", "\ufeffa", "~", "é", "", None)
    }
    assert_maps_to(spark, trimmed, expected | {WHITE_SPACE: ""})


def test_ids_and_symbols_are_trimmed_and_case_normalized(spark):
    assert_maps_to(
        spark, clean_id, {"\tBit-COIN\xa0": "bit-coin", "ÉÑ": "éñ", " ": "", None: None}
    )
    assert_maps_to(spark, clean_symbol, {" btc\n": "BTC", "None": "NONE", None: None})


def test_is_missing_matches_nulls_blanks_and_exact_null_markers(spark):
    missing_cases = dict.fromkeys([None, "", " \t", "None", " nan "], True)
    assert_maps_to(
        spark,
        is_missing,
        missing_cases | dict.fromkeys(["none", "NaN", "N/A", "0"], False),
    )


def test_title_case_capitalizes_after_punctuation(spark):
    expected = {
        "gate.io": "Gate.Io",
        "CRYPTO-com (a_b)": "Crypto-Com (A_B)",
        "o'REILLY x=y a`b": "O'reilly X=y A`b",
        "1inch  v2.x ": "1inch  V2.X ",
        "\télan\xa0ÑU 市no": "\tÉlan\xa0Ñu 市no",
        "ǆem": "Ǆem",
        "": "",
        None: None,
    }
    assert_maps_to(spark, title_case, expected)
    assert_maps_to(spark, name_from_id, {"my-venue_x": "My Venue X", None: None})


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.text(string.printable) | st.text("aBéЖ市\u2003 .-'"),
        min_size=40,
        max_size=40,
    )
)
def test_title_case_matches_python_reference(spark, texts):
    assert evaluate(spark, title_case, texts) == [
        reference_title_case(text) for text in texts
    ]


def test_number_parses_only_finite_decimals(spark):
    valid_cases = {
        "1": 1.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "\xa01E-3\n": 0.001,
        "007": 7.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "None",
        "nan",
        "inf",
        "1,234.50",
        "12.5d",
        "1e999",
        "9" * 400,
        "0x1p3",
        "١",
        "",
        None,
    ]
    assert_maps_to(spark, number, valid_cases | dict.fromkeys(invalid_inputs))


def test_number_matches_python_reference_on_all_short_strings(spark):
    texts = [
        "".join(chars) for n in range(5) for chars in product("01.e-xd \x00", repeat=n)
    ]
    assert evaluate(spark, number, texts) == [
        reference_parse_number(text) for text in texts
    ]


def test_strict_parsing_accepts_null_nan_and_infinity(spark):
    parseable_cases = dict.fromkeys([None, "1.5", " NaN ", "-inf", "+Infinity"], False)
    assert_maps_to(
        spark,
        is_unreadable,
        parseable_cases | dict.fromkeys(["None", "N/A", "", "1e999"], True),
    )


def test_trend_follows_sign_and_is_neutral_for_zero_null_and_nan(spark):
    changes = [0.1, -0.1, 0.0, -0.0, None, math.nan]
    assert evaluate(spark, trend, changes, "double") == [
        "Alta",
        "Baixa",
        *["Neutro"] * 4,
    ]
    english_labels = TrendLabels("up", "down", "flat")
    assert evaluate(
        spark, lambda col_name: trend(col_name, english_labels), changes[:3], "double"
    ) == [*english_labels]


def test_strict_least_propagates_null_and_gross_margin_is_null_for_zero_cost(spark):
    two = lit(2.0)
    assert_maps_to(
        spark,
        lambda col_name: strict_least(col_name, two),
        {1: 1, 3: 2, None: None},
        "double",
    )
    assert_maps_to(
        spark,
        lambda col_name: gross_margin(two, col_name),
        {1: 1, 4: -0.5, 0: None},
        "double",
    )


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"]
)
def test_local_time_handles_dst_in_any_session_time_zone(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    before_dst = datetime(2018, 11, 4, 2, 59, 59, 999_999, timezone.utc)
    dst_start = datetime(2018, 11, 4, 3, tzinfo=timezone.utc)

    def evaluate_across_dst(column_fn):
        return evaluate(spark, column_fn, [before_dst, dst_start], "timestamp")

    assert evaluate_across_dst(batch_of) == [
        before_dst.replace(microsecond=0),
        dst_start,
    ]
    local_times = [datetime(2018, 11, 3, 23, 59, 59, 999_999), datetime(2018, 11, 4, 1)]
    assert evaluate_across_dst(local_clock) == local_times
    assert evaluate_across_dst(
        lambda col_name: local_to_instant(local_clock(col_name))
    ) == [before_dst, dst_start]
    assert evaluate_across_dst(local_day) == [date(2018, 11, 3), date(2018, 11, 4)]
    assert evaluate_across_dst(utc_day) == [date(2018, 11, 4)] * 2
