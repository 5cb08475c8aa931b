"""Tests for correlations across many symbols and their per-task memory usage. All returns are synthetic."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tests.building import make_bar, make_df
from tickflow import schemas
from tickflow.operators import correlation


def test_fully_correlated_tile_uses_little_memory_beyond_its_sum_matrices():
    slots = np.arange(40)
    returns = np.random.default_rng(0).normal(size=40)
    common_fields = {
        "left_block": 0,
        "right_block": 1,
        "slots": slots,
        "returns": returns,
    }
    tile = [
        SimpleNamespace(symbol=f"S{i}", block=i % 2, origin=origin, **common_fields)
        for origin, n_symbols in enumerate([1990, 2000])
        for i in range(n_symbols)
    ]
    tracemalloc.start()
    try:
        n_edges = sum(map(len, correlation._find_correlated_edges(tile, 0.7, 30)))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * 6 * 8 * 1000**2
    assert n_edges == 1000**2


def test_pairs_and_groups_are_complete_across_symbol_and_time_chunks(spark):
    rng = np.random.default_rng(1)
    n_symbols = 500
    n_minutes = 260
    sector_returns = rng.normal(size=(n_minutes, 20))[:, np.arange(n_symbols) % 20]
    prices = np.exp(
        np.cumsum(sector_returns + 0.4 * rng.normal(size=sector_returns.shape), axis=0)
        / 100
    )
    is_listed = np.arange(n_minutes)[:, None] >= rng.integers(0, 150, n_symbols)
    prices = pd.DataFrame(prices, columns=[f"S{i:03}" for i in range(n_symbols)])
    prices = prices.where(is_listed & (rng.random(prices.shape) < 0.9))
    rows = [
        make_bar(symbol, minute, price)
        for symbol in prices
        for minute, price in prices[symbol].dropna().items()
    ]
    bars = make_df(spark, schemas.BY_TABLE["minute_bars"], rows)

    all_correlations = np.log(prices).diff().corr(min_periods=30).unstack()
    expected = {
        (a, b): value
        for (a, b), value in all_correlations[all_correlations >= 0.7].items()
        if a < b
    }
    pairs = correlation.correlated_pairs(bars).collect()
    assert len(pairs) == len(expected)
    assert {
        (row.symbol_a, row.symbol_b): row.correlation for row in pairs
    } == pytest.approx(expected)
    groups = {
        row.symbol: row.group_symbol
        for row in correlation.comoving_groups(bars).collect()
    }
    assert groups == {f"S{i:03}": f"S{i % 20:03}" for i in range(n_symbols)}
