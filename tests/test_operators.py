"""Unit tests for operators on small, hand-computed examples, mostly with non-default settings."""

import math
from datetime import timedelta

import pandas as pd
import pytest

from tests.building import EPOCH, at, make_bar, make_df, make_message, make_tick
from tests.comparing import to_sorted_rows
from tickflow import schemas
from tickflow.functions.times import MINUTE, SECOND
from tickflow.operators import (
    bars,
    consumers,
    drawdown,
    feed_quality,
    freshness,
    frozen,
    indicators,
    lateness,
    market,
    venues,
    views,
)


@pytest.fixture
def ticks(spark):
    """Return a factory that builds ticks from ``(symbol, price, second[, source])`` tuples, with sequential ids."""
    return lambda *rows: make_df(
        spark, schemas.PRICE_TICKS, [make_tick(i, *row) for i, row in enumerate(rows)]
    )


@pytest.fixture
def stored_bars(spark):
    """Return a factory that builds bars from ``(symbol, minute, price[, n_ticks])`` tuples."""
    return lambda *rows: make_df(
        spark, schemas.MINUTE_BARS, [make_bar(*row) for row in rows]
    )


@pytest.fixture
def ten_minutes(ticks):
    return ticks(
        *[("UP", 90, 0), ("UP", 100, 30), ("UP", 120, 70), ("UP", 110, 540)],
        *[("DOWN", 50, 300), ("DOWN", 45, 480), ("DOWN", 40, 480)],
        *[
            ("STALE", 20, -600),
            ("ZERO", 0, 120),
            ("ZERO", 5, 180),
            ("AHEAD", 1000, 660),
        ],
    )


def test_point_in_time_lookback_excludes_start_and_includes_end(spark, ten_minutes):
    view_rows = [
        (1, at(540), "UP", 9),
        (2, at(540), "UP", 9),
        (3, at(539), "UP", 1),
        (4, at(540), None, 9),
    ]
    views_df = make_df(spark, schemas.DASHBOARD_VIEWS, view_rows)
    tiles_df = views.get_tiles_at_view_time(views_df, ten_minutes).select(
        "view_id", "price", "ref_price"
    )
    assert to_sorted_rows(tiles_df) == [
        (1, 110, 100),
        (2, 110, 100),
        (3, 120, None),
        (4, None, None),
    ]
    ranges_df = views.get_ranges_at_view_time(views_df, ten_minutes).select(
        "view_id", "n_ticks", "avg_price"
    )
    assert to_sorted_rows(ranges_df) == [
        (1, 3, 110),
        (2, 3, 110),
        (3, 0, None),
        (4, 0, None),
    ]


def test_view_staleness_uses_load_time_not_event_time(spark, ticks):
    view_rows = [
        (view_id, at(second), "A", 10)
        for view_id, second in enumerate([4, 5, 64, 65, 104, 105])
    ]
    ticks_df = ticks(("A", 1, 0), ("A", 1, 100))
    stale_df = freshness.find_stale_views(
        make_df(spark, schemas.DASHBOARD_VIEWS, view_rows), ticks_df, max_age=MINUTE
    )
    assert to_sorted_rows(stale_df.select("viewed_at", "age_seconds")) == [
        (at(4), None),
        (at(65), 60),
        (at(104), 99),
    ]


def test_outage_is_classified_as_feed_down_or_storage_stalled(spark):
    event_to_load_minute = {0: 0, 3: 3, 4: 6, 5: 6, 6: 6}
    rows = [
        (minute, "A", 1.0, None, at(60 * minute), None, at(60 * load_minute))
        for minute, load_minute in event_to_load_minute.items()
    ]
    assert to_sorted_rows(
        freshness.find_outages(
            make_df(spark, schemas.PRICE_TICKS, rows), at(0), at(420)
        )
    ) == [
        ("feed_down", at(60), at(180), 0, 0),
        ("storage_stalled", at(240), at(360), 2, 0),
    ]


def test_feed_gap_must_exceed_threshold_and_can_span_days(ticks):
    ticks_df = ticks(("A", 1, -200_000), ("A", 2, 0), ("A", 3, 7), ("A", 4, 14.5))
    gaps_df = feed_quality.find_feed_gaps(ticks_df, longer_than=7 * SECOND)
    assert to_sorted_rows(
        gaps_df.select("price_before", "price_after", "gap_seconds")
    ) == [(1, 2, 2e5), (3, 4, 7.5)]


def test_frozen_run_ends_on_price_change_or_long_gap(ticks):
    seconds = [3, 12, 22, 31, 42, 50, 60, 62]
    ticks_df = ticks(
        ("A", 9, 1),
        *[("A", 5, second) for second in seconds],
        ("A", 9, 63),
        ("A", 5, 64),
    )
    runs_df = frozen.find_frozen_prices(
        ticks_df, at_least=20 * SECOND, max_pause=10 * SECOND
    )
    spans_df = runs_df.select("run_start", "run_end", "n_ticks")
    assert to_sorted_rows(spans_df) == [(at(3), at(31), 4), (at(42), at(62), 4)]


def test_distinguishes_epoch_unit_mismatch_from_other_timestamp_errors(spark):
    wrong_unit_time = EPOCH + timedelta(milliseconds=at(0).timestamp())
    event_times = [at(0), at(5), at(6), wrong_unit_time, EPOCH]
    rows = [
        (tick_id, "A", 1.0, "venue", event_time, None, at(0))
        for tick_id, event_time in enumerate(event_times)
    ]
    summary_df = feed_quality.summarize_misdated_ticks(
        make_df(spark, schemas.PRICE_TICKS, rows)
    )
    assert to_sorted_rows(summary_df.select("problem", "first_tick_id")) == [
        ("clock_ahead", 2),
        ("seconds_for_millis", 3),
        ("too_old", 4),
    ]


def test_consolidated_price_is_robust_to_high_frequency_outlier_source(ticks):
    ticks_df = ticks(
        ("A", 99, 0, "north"),
        ("A", 100, 0, "south"),
        *[("A", 150, second, "wrong") for second in range(9)],
    )
    assert to_sorted_rows(venues.consolidate_prices(ticks_df)) == [
        ("A", at(0), 3, 100, 99, 150)
    ]
    scorecard_df = venues.build_source_scorecard(ticks_df).select(
        "source", "mean_gap_pct"
    )
    assert to_sorted_rows(scorecard_df) == [("north", 1), ("south", 0), ("wrong", 50)]


def test_max_drawdown_is_measured_from_preceding_peak(ticks):
    prices = {0: 100, 10: 50, 20: 400, 90_000: 240, 90_001: 160, 200_000: 400}
    drawdown_df = drawdown.compute_max_drawdown(
        ticks(*[("A", price, second) for second, price in prices.items()])
    )
    assert to_sorted_rows(drawdown_df) == [
        ("A", 60, at(20), 400, at(90_001), 160, at(200_000))
    ]


def test_time_weighted_price_carries_last_price_across_hour_boundary(ticks):
    ticks_df = ticks(("A", 99, -30), ("A", 10, -30), ("A", 40, -10))
    assert to_sorted_rows(
        indicators.compute_time_weighted_price(ticks_df, max_hold=MINUTE)
    ) == [
        ("A", at(-3600), 30, 20),
        ("A", at(0), 50, 40),
    ]


def test_exponential_averages_match_pandas_for_short_and_long_spans(stored_bars):
    prices = pd.Series([100 + 10 * math.sin(minute / 7) for minute in range(1500)])
    bars_df = stored_bars(*[("A", 3 * i, price) for i, price in prices.items()])
    averages = to_sorted_rows(
        indicators.compute_exponential_averages(bars_df, fast_span=2, slow_span=400)
    )
    for column_index, span in ((2, 2), (3, 400)):
        expected = prices.ewm(span=span, adjust=False).mean().tolist()
        assert [row[column_index] for row in averages] == pytest.approx(
            expected, rel=1e-12
        )


def test_gaps_are_forward_filled_up_to_max_age(stored_bars):
    filled_df = bars.fill_gaps(
        stored_bars(("A", -1, 1), ("A", 5, 2)), max_age_minutes=2
    )
    assert to_sorted_rows(filled_df.drop("symbol")) == [
        (at(-60), 1, 0),
        (at(0), 1, 1),
        (at(60), 1, 2),
        (at(300), 2, 0),
    ]


def test_roll_up_weights_minute_bars_by_tick_count(stored_bars):
    rollup_df = bars.roll_up(
        stored_bars(("A", 0, 10, 3), ("A", 14, 50, 1), ("A", 7, 99, 0)),
        widths_minutes=[15],
    )
    assert to_sorted_rows(rollup_df) == [("A", 15, at(0), 20, 10, 50, 4, 2)]


def test_asset_values_use_direct_and_inverse_pairs(spark, ticks):
    pairs_df = make_df(
        spark,
        schemas.TRADING_PAIRS,
        [("AH", "A", "H"), ("AB", "A", "B"), ("CB", "C", "B")],
    )
    values_df = market.compute_asset_values(
        pairs_df, ticks(("AH", 8, 0), ("AB", 4, 0), ("AB", -1, 1)), hub="H"
    )
    assert to_sorted_rows(values_df) == [
        ("A", 1, "AH", 8),
        ("B", 2, "AB", 2),
        ("C", None, None, None),
        ("H", 0, None, 1),
    ]


def test_late_tick_loss_uses_watermark_from_earlier_arrivals_only(spark):
    arrivals = [(0, 80), (0, 1), (1, 2), (2, 130), (3, 3)]
    log_rows = [
        (*make_message(offset, "A", 1, second)[:-1], at(arrival))
        for offset, (arrival, second) in enumerate(arrivals)
    ]
    losses_df = lateness.compute_late_tick_loss(
        make_df(spark, schemas.TICK_MESSAGES, log_rows), waits_seconds=[20, 21, 71]
    )
    assert to_sorted_rows(losses_df) == [(20, 5, 2, 1), (21, 5, 1, 1), (71, 5, 0, 0)]


def test_consumer_lag_handles_rewinds_and_offset_gaps(spark):
    log_df = make_df(
        spark,
        schemas.TICK_MESSAGES,
        [make_message(offset, "A", 1, 0) for offset in (1, 5, 900_000)],
    )
    commits_df = make_df(
        spark,
        schemas.CONSUMER_OFFSETS,
        [("loader", 0, 9, at(0)), ("loader", 0, 2, at(1))],
    )
    assert to_sorted_rows(
        consumers.compute_consumer_lag(log_df, commits_df).select(
            "next_offset", "n_unread"
        )
    ) == [(2, 2)]
    assert to_sorted_rows(consumers.find_consumer_rewinds(commits_df)) == [
        ("loader", 0, at(1), 2, 9, 7)
    ]
