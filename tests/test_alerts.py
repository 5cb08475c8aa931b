"""Tests that jump alerts match a sequential reference for any split of the log into files, batches and blocks."""

import os
from dataclasses import replace
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import (
    delete_last_checkpoint_commits,
    append_parquet_file,
    make_message,
)
from tests.comparing import to_sorted_rows
from tickflow import schemas
from tickflow.operators.jumps import find_alert_indices, find_alert_candidates
from tickflow.streaming import alerts

PRICES = st.one_of(st.floats(97, 103), st.sampled_from([99.0, 100.0, 101.0, 102.01]))


def compute_expected_alerts(anchor: float, prices: list[float]) -> list[tuple]:
    expected = []
    for index, price in enumerate(prices):
        if abs(price - anchor) >= 0.01 * anchor:
            expected.append((index, anchor, "up" if price > anchor else "down"))
            anchor = price
    return expected


def write_price_messages(warehouse, prices: dict[int, float], age: int) -> None:
    """Append a log file of one symbol's prices by offset, with its mtime ``age`` seconds before a fixed timestamp."""
    existing_files = set(Path(warehouse.log.path).glob("*"))
    append_parquet_file(
        warehouse.log.path,
        schemas.TICK_MESSAGES,
        [make_message(offset, "A", prices[offset], 0) for offset in prices],
    )
    (new_file,) = set(Path(warehouse.log.path).glob("*")) - existing_files
    os.utime(new_file, (1e9 - age, 1e9 - age))


def collect_alerts(stream, warehouse) -> list[tuple]:
    table = alerts.write_jump_alerts(stream, warehouse)
    return to_sorted_rows(
        table.read().select("log_offset", "anchor_price", "direction")
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    anchor=PRICES,
    prices=st.lists(PRICES, min_size=1, max_size=60),
    others=st.lists(PRICES, min_size=1, max_size=9),
)
def test_prefilter_keeps_all_alerts_and_precomputes_final_anchor(
    anchor, prices, others
):
    result = find_alert_candidates(
        np.array(prices + others),
        np.array([0, len(prices), len(prices + others)]),
        0.01,
    )
    alert_indices = [index for index, _, _ in compute_expected_alerts(anchor, prices)]

    block_candidates = result.candidates[result.candidates < len(prices)]
    assert (
        block_candidates[
            find_alert_indices(anchor, np.array(prices)[block_candidates], 0.01)
        ].tolist()
        == alert_indices
    )
    assert (
        not alert_indices
        or dict(zip(result.openers, result.end_anchors))[alert_indices[0]]
        == prices[alert_indices[-1]]
    )


def test_prefilter_drops_most_ticks_of_typical_feed():
    prices = 100 * np.cumprod(1 + np.random.default_rng(0).normal(0, 1e-4, 50_000))
    assert len(
        find_alert_candidates(prices, np.array([0, len(prices)]), 0.01).candidates
    ) < 0.03 * len(prices)


@pytest.mark.parametrize(
    "prices, n_openers",
    [([100.0, 101.5] * 5000, 2), ([1.02**n for n in range(10_000)], 3)],
)
def test_few_first_alert_candidates_when_every_tick_alerts(prices, n_openers):
    result = find_alert_candidates(np.array(prices), np.array([0, len(prices)]), 0.01)
    assert (len(result.candidates), len(result.openers)) == (len(prices), n_openers)


def test_anchors_persist_across_restart_and_batch_replay(warehouse):
    for age, prices in ((2, {0: 100, 1: 100.5, 2: 101}), (1, {3: 100, 4: 99.5})):
        write_price_messages(warehouse, prices, age)
        actual = collect_alerts(warehouse.log.ordered_stream(), warehouse)
        delete_last_checkpoint_commits(warehouse)
    assert actual == [(2, 100.0, "up"), (4, 101.0, "down")]


@pytest.mark.parametrize("ages", [(3, 2, 1), (1, 3, 2)])
def test_alerts_match_reference_regardless_of_file_order(warehouse, ages):
    rng = Random(0)
    prices = [100 + rng.gauss(0, 0.6) for _ in range(90)]
    for part, age in enumerate(ages):
        write_price_messages(
            warehouse,
            {5000 * index: prices[index] for index in range(30 * part, 30 * part + 30)},
            age,
        )

    expected = [
        (5000 * index, *rest)
        for index, *rest in compute_expected_alerts(prices[0], prices)
    ]
    assert (
        collect_alerts(warehouse.log.ordered_stream(files_per_batch=1), warehouse)
        == expected
    )


def test_out_of_order_offsets_fail_the_stream(warehouse):
    write_price_messages(warehouse, {2: 102}, age=2)
    write_price_messages(warehouse, {0: 100, 1: 100.5}, age=1)
    with pytest.raises(Exception, match="stepped back from 2 to 0"):
        collect_alerts(warehouse.log.stream(files_per_batch=1), warehouse)


def test_lost_checkpoint_is_not_treated_as_batch_replay(warehouse):
    write_price_messages(warehouse, {0: 100}, age=2)
    collect_alerts(warehouse.log.stream(), warehouse)
    write_price_messages(warehouse, {1: 200}, age=1)
    with pytest.raises(Exception, match="stepped back"):
        collect_alerts(
            warehouse.log.stream(),
            replace(warehouse, checkpoint_root=warehouse.path("other_checkpoints")),
        )


def test_slow_price_drift_sends_ticks_only_for_blocks_with_alerts(
    warehouse, monkeypatch
):
    original_hand_on = alerts._hand_on
    blocks_sent = warehouse.spark.sparkContext.accumulator(0)

    def spy_hand_on(batches, **options):
        batches = list(batches)
        blocks_sent.add(
            sum(len(batch) - batch["openers"].null_count for batch in batches)
        )
        return original_hand_on(iter(batches), **options)

    monkeypatch.setattr(alerts, "_hand_on", spy_hand_on)
    monkeypatch.setattr(alerts, "MAX_OPENERS_SENT", 8)
    prices = [100 + 0.004 * step for step in range(640)]
    write_price_messages(
        warehouse, {2048 * index: price for index, price in enumerate(prices)}, age=1
    )

    expected = [
        (2048 * index, *rest)
        for index, *rest in compute_expected_alerts(prices[0], prices)
    ]
    assert collect_alerts(warehouse.log.ordered_stream(), warehouse) == expected
    assert blocks_sent.value == len(expected) == 2
