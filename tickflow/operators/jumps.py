"""Vectorized operations on chains of price jumps within a single task's block of ticks."""

from typing import NamedTuple

import numpy as np
import pandas as pd

# Prevents rounding error from pruning a possible first alert.
_ROUNDING_MARGIN = 1e-9


class AlertCandidates(NamedTuple):
    """Indices of a series' possible first alerts, the final anchor for each, and indices of all possible alerts."""

    openers: np.ndarray
    end_anchors: np.ndarray
    candidates: np.ndarray


def has_jumped(
    price: np.ndarray | float, anchor: np.ndarray | float, threshold: float
) -> np.ndarray | bool:
    """Return whether ``price`` differs from ``anchor`` by at least ``threshold * anchor``."""
    return abs(price - anchor) >= threshold * anchor


def find_alert_candidates(
    prices: np.ndarray, bounds: np.ndarray, threshold: float
) -> AlertCandidates:
    """Find the possible alerts in each series ``prices[bounds[i]:bounds[i + 1]]`` for any initial anchor.

    The first alert must be a new high or low, reached while some anchor is still within the threshold
    of all earlier prices. Each later alert is the first jump from the previous alert.
    """
    series = pd.Series(prices).groupby(np.repeat(bounds[1:], np.diff(bounds)))
    low = np.roll(series.cummin(), 1)
    high = np.roll(series.cummax(), 1)
    max_ratio = (1 + threshold) / (1 - threshold) + _ROUNDING_MARGIN
    is_chain_start = ((prices < low) | (prices > high)) & (high / max_ratio <= low)
    is_chain_start[bounds[:-1]] = True
    reachable, chain_ends = _traverse_chains(
        _find_next_jumps(prices, bounds, threshold), is_chain_start
    )
    return AlertCandidates(
        np.flatnonzero(is_chain_start),
        prices[chain_ends[is_chain_start]],
        np.flatnonzero(reachable),
    )


def find_alert_indices(
    anchor: float, prices: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the indices of the alerts in a single series, given its initial ``anchor``."""
    prices = np.append(anchor, prices)
    reachable, _ = _traverse_chains(
        _find_next_jumps(prices, np.array([0, len(prices)]), threshold),
        np.arange(len(prices)) == 0,
    )
    return np.flatnonzero(reachable[1:])


def _find_next_jumps(
    prices: np.ndarray, bounds: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the next jump from each price within its series, or its own index if there is none.

    Uses vectorized binary lifting over a min/max sparse table to skip ranges that contain no jump.
    """
    series_ends = np.repeat(bounds[1:], np.diff(bounds))
    sparse_table = [(prices, prices)]
    for level in range(int(np.diff(bounds).max()).bit_length() - 1):
        (low, high), step = sparse_table[-1], 1 << level
        sparse_table.append(
            (np.minimum(low[:-step], low[step:]), np.maximum(high[:-step], high[step:]))
        )

    indices = np.arange(len(prices))
    cursors = indices + 1
    for level, extrema in reversed(list(enumerate(sparse_table))):
        low_jumped, high_jumped = (
            has_jumped(values.take(cursors, mode="clip"), prices, threshold)
            for values in extrema
        )
        cursors += (
            (cursors + (1 << level) <= series_ends) & ~low_jumped & ~high_jumped
        ) * (1 << level)
    return np.where(cursors < series_ends, cursors, indices)


def _traverse_chains(
    successor: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of indices reachable from a start, and each index's chain end, using pointer doubling."""
    reachable = is_start.copy()
    while True:
        reachable[successor[reachable]] = True
        if np.array_equal(next_successor := successor[successor], successor):
            return reachable, successor
        successor = next_successor
