import math
from datetime import UTC, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import Column

from tests.building import make_df
from tickflow import schemas
from tickflow.functions import prices, symbols, times


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expression: Column, data_type, values: list) -> list:
        df = make_df(
            spark, schemas.columns(x=data_type), [(value,) for value in values]
        )
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate


HALF_CENTS = [(10 * cents + 5) / 1000 for cents in range(-500, 20_000)]


def test_round_to_cents_matches_pandas_on_half_cents(apply):
    rounded = apply(prices.round_to_cents("x"), schemas.DOUBLE, HALF_CENTS)
    assert rounded == pd.Series(HALF_CENTS).round(2).tolist()


def test_format_price_matches_python_formatting(apply):
    values = HALF_CENTS + [41250.1, 1234567.895, -0.001, -0.0, 1e-9]
    assert apply(prices.format_price("x"), schemas.DOUBLE, values) == [
        f"{value:,.2f}" for value in values
    ]
    assert (
        apply(prices.format_price("x"), schemas.DOUBLE, [math.nan, -math.inf, None])
        == [None] * 3
    )


def test_format_pct_change_uses_minus_sign_only_for_decreases(apply):
    formatted = apply(
        prices.format_pct_change("x", 7),
        schemas.DOUBLE,
        [1.25, -0.001, -0.0, 12345.678, None],
    )
    assert formatted == [
        "+1.25% (7m)",
        "-0.00% (7m)",
        "+0.00% (7m)",
        "+12345.68% (7m)",
        None,
    ]


def test_parse_price_matches_python_float(apply):
    valid = ["1.50", " 2\t", "3E-2", ".5", "5.", "+1e3", "-Infinity", "inf"]
    invalid = ["", " ", "1,204.50", "1d", "0x1p3", "1 2", "e5", "halted", None]
    parsed = apply(prices.parse_price("x"), schemas.STRING, valid + invalid)
    assert parsed == [*map(float, valid), *[None] * len(invalid)]
    assert all(
        map(
            math.isnan, apply(prices.parse_price("x"), schemas.STRING, ["NaN", " nan "])
        )
    )


def test_parse_watchlist_normalizes_symbols_and_drops_blanks_and_duplicates(apply):
    watchlists = [" aaa, ,\tBbb\n,AAA,", "", " é x　"]
    assert apply(symbols.parse_watchlist("x"), schemas.STRING, watchlists) == [
        ["AAA", "BBB"],
        [],
        ["É X"],
    ]


def test_timestamp_formatting_parsing_and_dates_use_utc(apply):
    # 02:30 on 9 March 2025 falls in the DST gap of the test session's time zone.
    base = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    timestamps = [
        base,
        base + timedelta(microseconds=120500),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    iso_strings = [ts.isoformat() for ts in timestamps]
    assert (
        apply(times.format_iso_timestamp("x"), schemas.TIMESTAMP, timestamps)
        == iso_strings
    )
    assert (
        apply(times.parse_iso_timestamp("x"), schemas.STRING, iso_strings) == timestamps
    )
    assert apply(times.utc_date("x"), schemas.TIMESTAMP, timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_format_duration_rejects_fractional_seconds():
    with pytest.raises(ValueError):
        times.format_duration(timedelta(milliseconds=1500))
