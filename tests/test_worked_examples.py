"""Tests that compare named queries with hand-calculated results."""

import json
import math
from itertools import accumulate

import pytest

from tests.building import (
    at,
    make_bar,
    to_epoch_millis,
    make_raw_message,
    make_snapshot,
    make_tick,
    write_data_dir,
)
from tests.comparing import to_sorted_rows
from tickflow.plans.catalog import named_queries


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query_name, **tables: to_sorted_rows(
        named_queries()[query_name](spark, write_data_dir(tmp_path, **tables))
    )


def make_bar_series(symbol: str, prices: list[float]) -> list[tuple]:
    return [make_bar(symbol, minute, price) for minute, price in enumerate(prices)]


def value(symbol: str, second: float, price: float = 1.0) -> bytes:
    return json.dumps(
        {"symbol": symbol, "price": price, "ingest_ts": to_epoch_millis(at(second))}
    ).encode()


def test_relative_strength(result_of):
    # Seven gains of 3 and seven losses of 1 give an average gain of 1.5 and an average loss of 0.5.
    # A further loss of 13 makes both 19.5 / 14.
    prices = list(accumulate([100, *[3, -1] * 7, -13]))
    assert result_of(
        "relative_strength",
        minute_bars=make_bar_series("A", prices) + make_bar_series("FLAT", [5] * 15),
    ) == [
        ("A", at(14 * 60), pytest.approx(75)),
        ("A", at(15 * 60), pytest.approx(50)),
        ("FLAT", at(14 * 60), None),
    ]


def test_price_spikes(result_of):
    # The first five-minute window has a median of 100. The next has too few prices for spike detection.
    prices = [
        (99, 0),
        (100, 1),
        (100, 2),
        (102, 3),
        (102.5, 299),
        (-1, 4),
        (100, 300),
        (200, 301),
    ]
    ticks = [
        make_tick(tick_id, "A", price, second)
        for tick_id, (price, second) in enumerate(prices)
    ]
    assert result_of("price_spikes", price_ticks=ticks) == [
        (4, "A", at(299), 102.5, 100.0, "spike"),
        (5, "A", at(4), -1.0, 100.0, "unusable"),
    ]


@pytest.fixture
def chained_bars() -> list[tuple]:
    """Build bars where A and C have uncorrelated returns and B, their sum, has correlation 1 / sqrt(2) with each."""
    a, c = [1, 1, -1, -1] * 8, [1, -1, 1, -1] * 8
    returns = {
        "A": a,
        "B": list(map(sum, zip(a, c))),
        "C": c,
        "OPPOSITE": [-r for r in a],
        "SHORT": a[:29],
    }
    return [
        row
        for symbol in returns
        for row in make_bar_series(
            symbol, [1.01**n for n in accumulate([0, *returns[symbol]])]
        )
    ]


def test_correlated_pairs(result_of, chained_bars):
    correlation = pytest.approx(math.sqrt(0.5))
    expected = [("A", "B", 32, correlation), ("B", "C", 32, correlation)]
    assert result_of("correlated_pairs", minute_bars=chained_bars) == expected


def test_comoving_groups(result_of, chained_bars):
    expected = [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("OPPOSITE", "OPPOSITE", 1),
        ("SHORT", "SHORT", 1),
    ]
    assert result_of("comoving_groups", minute_bars=chained_bars) == expected


def test_cross_rate_gaps(result_of):
    pairs = [("AB", "A", "B"), ("AXQD", "A", "XQD"), ("BXQD", "B", "XQD")]
    bars = (
        make_bar_series("AB", [2, 3, 9])
        + make_bar_series("AXQD", [8, 8, 8])
        + make_bar_series("BXQD", [4, 4, 0])
    )
    expected = [("AB", "AXQD", "BXQD", 2, 1.25, 1.0, 1.5, 1)]
    assert (
        result_of("cross_rate_gaps", trading_pairs=pairs, minute_bars=bars) == expected
    )


def test_log_integrity_audit(result_of):
    messages = [
        make_raw_message(0, value("A", 9), b"A"),
        make_raw_message(1, value("A", 5), b"A"),
        make_raw_message(4, value("A", 7), None),
        make_raw_message(70_000, value("B", 1), b"B"),
        make_raw_message(3, b"ping", b"A", partition=1),
    ]
    assert result_of("log_integrity_audit", tick_messages=messages) == [
        (0, 4, 69_997, 1, 1, 2),
        (1, 1, 0, 1, 0, 0),
    ]


def test_backtest_trend_signal(result_of):
    # The strategy buys at 10 and sells at 8, then buys at 12 and holds through a multi-day gap until the last bar.
    bars = [
        *make_bar_series("A", [10, 11, 8, 9, 12]),
        make_bar("A", 5000, 3),
        make_bar("A", 5001, 24),
        make_bar("ONE", 0, 7),
    ]
    assert result_of("backtest_trend_signal", minute_bars=bars) == [
        ("A", 6, 4, 2, 1, pytest.approx(0.8 * 2), 2.4),
        ("ONE", 0, 0, 0, 0, 1.0, 1.0),
    ]


def test_candles_at_view_time(result_of):
    bars = make_bar_series("A", range(1, 101))
    bars[50] = ("A", at(50 * 60), at(70 * 60), *bars[50][3:])
    views = [
        (1, at(89), "A", 10),
        (2, at(60 * 60 + 30), "A", 10),
        (3, at(70 * 60 + 30), "A", 10),
    ]

    candles = result_of("candles_at_view_time", minute_bars=bars, dashboard_views=views)
    closes_by_view = {
        view_id: [row[6] for row in candles if row[0] == view_id]
        for view_id in (1, 2, 3)
    }
    assert closes_by_view == {
        1: [],
        2: [n for n in range(60, 29, -1) if n != 51],
        3: list(range(70, 40, -1)),
    }
    assert [row[3] for row in candles if row[0] == 3] == [*range(69, 40, -1), 41]


def test_trace_quotes(result_of):
    traced_quotes = result_of(
        "trace_quotes",
        producers=[(1, None, "a", 2.0)],
        audit_snapshots=[
            *[make_snapshot(snapshot_id, 0.0004, A="1") for snapshot_id in range(4)],
            make_snapshot(4, 0, A="2", B="2"),
        ],
        audit_messages=[make_raw_message(offset, value("A", 0)) for offset in range(3)],
        audit_ticks=[
            make_tick(tick_id, "A", 1, 0, source=None) for tick_id in range(2)
        ],
        audit_lake=[("A", price, None, at(0), None, None) for price in (1.0, 2.0)],
    )
    assert [(row[0], row[-1]) for row in traced_quotes] == list(
        enumerate([None, "lake", "ingest", "publish", "table"])
    )
