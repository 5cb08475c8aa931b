"""Tests for batch job outputs and idempotency."""

import logging
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.building import (
    T0,
    at,
    make_bar,
    make_df,
    make_message,
    make_raw_message,
    make_snapshot,
    make_tick,
)
from tests.comparing import to_sorted_rows
from tickflow import schemas
from tickflow.jobs import bars, dashboard, quarantine, ticks
from tickflow.jobs.health import StaleFeedError, check_freshness
from tickflow.operators.messages import clean_ticks
from tickflow.streaming.windows import WATERMARK_DELAY


@pytest.fixture
def stored_ticks(spark):
    rows = [
        make_tick(1, "A", 1, 0),
        make_tick(2, "A", 3, 59),
        make_tick(3, "A", 5, 60),
        make_tick(4, "it's", 7, 125),
    ]
    return make_df(spark, schemas.PRICE_TICKS, rows)


FIRST_BAR = ("A", at(0), at(60), 2.0, 1.0, 3.0, 2)


def test_rebuild_bars_overwrites_table(spark, warehouse, stored_ticks):
    warehouse.bars.append(make_df(spark, schemas.MINUTE_BARS, [make_bar("GONE", 0, 1)]))
    for _ in range(2):
        bars.rebuild(stored_ticks, warehouse.bars)
        assert to_sorted_rows(warehouse.bars.read()) == [
            FIRST_BAR,
            make_bar("A", 1, 5, 1),
            make_bar("it's", 2, 7, 1),
        ]


def test_append_closed_bars_skips_existing_and_open_bars(
    spark, warehouse, stored_ticks
):
    warehouse.bars.append(make_df(spark, schemas.MINUTE_BARS, [make_bar("A", 0, 9, 1)]))
    appended_counts = [
        bars.append_closed_bars(stored_ticks, warehouse.bars, as_of=at(150)).count()
        for _ in range(2)
    ]
    assert appended_counts == [1, 0]
    assert to_sorted_rows(warehouse.bars.read()) == [
        make_bar("A", 0, 9, 1),
        make_bar("A", 1, 5, 1),
    ]


def test_repair_bars_never_decreases_tick_count(spark, warehouse, stored_ticks):
    warehouse.bars.append(
        make_df(
            spark,
            schemas.MINUTE_BARS,
            [make_bar("A", 0, 9, 1), make_bar("A", 1, 9, 30)],
        )
    )
    assert [bars.repair(stored_ticks, warehouse.bars).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert to_sorted_rows(warehouse.bars.read()) == [
        FIRST_BAR,
        make_bar("A", 1, 9, 30),
        make_bar("it's", 2, 7, 1),
    ]


def test_merge_log_inserts_only_missing_occurrences_with_new_ids(
    spark, warehouse, stored_ticks
):
    warehouse.ticks.append(stored_ticks)
    log_df = make_df(
        spark,
        schemas.TICK_MESSAGES,
        [make_message(offset, "A", 1, 0) for offset in (5, 6, 900_000)],
    )

    inserted_df = ticks.merge_log(log_df, warehouse.ticks).where(
        "processed_at IS NOT NULL"
    )
    assert to_sorted_rows(inserted_df.select("tick_id", "log_offset")) == [
        (5, 6),
        (6, 900_000),
    ]
    assert ticks.merge_log(log_df, warehouse.ticks).count() == 0
    merged_df = warehouse.ticks.read().select(stored_ticks.columns)
    assert (
        to_sorted_rows(merged_df)[:4] == to_sorted_rows(stored_ticks)
        and merged_df.count() == 6
    )


def test_deduplicates_tick_table_in_place(spark, warehouse):
    duplicates = [make_tick(tick_id, "A", 1, 0) for tick_id in (3, 2, 8)]
    warehouse.ticks.append(make_df(spark, schemas.PRICE_TICKS, duplicates))
    target_table = warehouse.table("price_ticks", ticks.DISTINCT_TICKS)
    for _ in range(2):
        ticks.write_deduplicated_ticks(warehouse.ticks.read(), target_table)
        assert to_sorted_rows(
            warehouse.ticks.read().select(schemas.PRICE_TICKS.names)
        ) == [make_tick(2, "A", 1, 0)]


def test_incremental_load_commits_offsets_after_write_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    log = [
        make_message(0, "A", 1, 0),
        make_message(1, "A", 2, 1),
        make_raw_message(4, b"ping"),
    ]
    log = make_df(spark, schemas.TICK_MESSAGES, log)
    commits = warehouse.commits
    far_future = datetime(2999, 1, 1, tzinfo=UTC)
    commits.append(
        make_df(spark, schemas.CONSUMER_OFFSETS, [("loader", 0, 1, far_future)])
    )

    def simulate_crash(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(commits, "append", simulate_crash)
        ticks.load_unread(log, "loader", commits, warehouse.ticks)
    assert warehouse.ticks.read().count() == 1

    assert to_sorted_rows(
        ticks.load_unread(log, "loader", commits, warehouse.ticks)
    ) == [(0, 1, 2, 1, 5)]
    assert to_sorted_rows(
        ticks.load_unread(log, "loader", commits, warehouse.ticks)
    ) == [(0, 5, 0, 0, 5)]
    assert to_sorted_rows(warehouse.ticks.read().select("log_offset")) == [(1,)]


def test_backfill_from_quotes_is_idempotent(spark, warehouse):
    snapshots_df = make_df(
        spark,
        schemas.QUOTE_SNAPSHOTS,
        [make_snapshot(1, 0, A="1", B="5"), make_snapshot(2, 59, A="3")],
    )
    producers_df = make_df(spark, schemas.PRODUCERS, [(1, "venue", "a", 2.0)])
    table_states = []
    for _ in range(2):
        ticks.backfill_from_quotes(snapshots_df, producers_df, warehouse)
        table_states.append(
            (
                to_sorted_rows(warehouse.ticks.read()),
                to_sorted_rows(warehouse.bars.read()),
            )
        )
    assert table_states[0] == table_states[1]
    assert table_states[0][1] == [FIRST_BAR]


def test_incremental_backfill_reads_only_new_offsets_and_recomputes_affected_bars(
    spark, warehouse, monkeypatch
):
    snapshots = [
        make_snapshot(1, -86_400, A="9"),
        make_snapshot(2, 0, A="1"),
        make_snapshot(3, 59, A="3"),
    ]
    producers_df = make_df(spark, schemas.PRODUCERS, [(1, "venue", "a", 2.0)])
    decoded_counts = []

    def clean_ticks_spy(messages_df):
        decoded_counts.append(messages_df.count())
        return clean_ticks(messages_df)

    monkeypatch.setattr(ticks, "clean_ticks", clean_ticks_spy)
    for landed_snapshots in (snapshots[:2], snapshots, snapshots):
        ticks.backfill_from_quotes(
            make_df(spark, schemas.QUOTE_SNAPSHOTS, landed_snapshots),
            producers_df,
            warehouse,
        )
    assert decoded_counts == [2, 1]
    assert to_sorted_rows(warehouse.bars.read()) == [
        make_bar("A", -1440, 9, 1),
        FIRST_BAR,
    ]


def test_backfill_finalizes_window_left_open_by_previous_run(spark, warehouse):
    snapshots = [
        make_snapshot(1, 0, A="1"),
        make_snapshot(2, 59, A="3"),
        make_snapshot(3, 7200, A="5"),
    ]
    producers_df = make_df(spark, schemas.PRODUCERS, [(1, "venue", "a", 2.0)])
    bars_per_run = []
    for landed_snapshots in (snapshots[:2], snapshots):
        ticks.backfill_from_quotes(
            make_df(spark, schemas.QUOTE_SNAPSHOTS, landed_snapshots),
            producers_df,
            warehouse,
            wait=WATERMARK_DELAY,
        )
        bars_per_run.append(to_sorted_rows(warehouse.bars.read()))
    assert bars_per_run == [[], [FIRST_BAR]]


def test_quarantine_preserves_raw_payloads_and_is_idempotent(spark, warehouse):
    # Synthetic bad records: a corrupt message, a failed poll and a quote with an invalid price.
    log_df = make_df(
        spark,
        schemas.TICK_MESSAGES,
        [make_raw_message(0, b"\xff{", b"\xfe"), make_message(1, "A", 1, 0)],
    )
    snapshots_df = make_df(
        spark,
        schemas.QUOTE_SNAPSHOTS,
        [(1, 1, T0, 503, "<html>"), make_snapshot(2, 0, A="halted")],
    )
    producers_df = make_df(spark, schemas.PRODUCERS, [(1, "venue", "A", 2.0)])
    messages_table = warehouse.table("messages", quarantine.REJECTED_MESSAGES)
    quotes_table = warehouse.table("quotes", quarantine.REJECTED_QUOTES)
    for _ in range(2):
        quarantine.quarantine_messages(log_df, messages_table)
        quarantine.quarantine_quotes(snapshots_df, producers_df, quotes_table)

    assert to_sorted_rows(messages_table.read().select("msg_key", "msg_value")) == [
        (b"\xfe", b"\xff{")
    ]
    assert to_sorted_rows(quotes_table.read().select("raw_text")) == [
        ("<html>",),
        ('{"symbol":"A","price":"halted"}',),
    ]


def test_dashboard_refresh_replaces_all_panels_together(
    spark, warehouse, stored_ticks, caplog
):
    rows = [make_bar("A", minute, minute + 0.004) for minute in range(40)]
    bars_df = make_df(spark, schemas.MINUTE_BARS, rows)
    labels_df = make_df(spark, schemas.SYMBOL_LABELS, [])
    path = warehouse.path("dashboard")

    def get_panel_row_counts() -> dict[str, list]:
        panels = dashboard.read_panels(spark, path)
        return {
            name: to_sorted_rows(panel_df.groupBy("as_of").count())
            for name, panel_df in panels.items()
        }

    empty_df = stored_ticks.limit(0)
    is_recent = stored_ticks.event_time > at(60)
    dashboard.refresh(
        dashboard.Feed(empty_df, empty_df, bars_df, labels_df), path, as_of=at(0)
    )
    assert get_panel_row_counts() == {name: [] for name in dashboard.PANELS}
    assert "tick table is empty" in caplog.text

    feed = dashboard.Feed(
        stored_ticks.where(is_recent),
        stored_ticks.where(~is_recent),
        bars_df,
        labels_df,
    )
    dashboard.refresh(feed, path, as_of=at(120), lookback_minutes=1)
    expected_counts = {
        "tiles": 2,
        "history": 1,
        "trend": 1,
        "candles": 30,
        "report": 30,
    }
    assert get_panel_row_counts() == {
        name: [(at(120), count)] for name, count in expected_counts.items()
    }


def test_incremental_refresh_skips_old_partitions_and_expires_only_own_generations(
    spark, warehouse
):
    old_ticks = [
        make_tick(days, symbol, days, -86_400 * days)
        for days in range(1, 6)
        for symbol in ("A", "GONE")
    ]
    old_bars = [
        make_bar(symbol, -1440 * days, days)
        for days in range(1, 6)
        for symbol in ("A", "GONE")
    ]
    warehouse.ticks.append(make_df(spark, schemas.PRICE_TICKS, old_ticks))
    warehouse.bars.append(make_df(spark, schemas.MINUTE_BARS, old_bars))
    incremental_path = warehouse.path("stepwise")
    full_refresh_path = warehouse.path("at_once")
    dashboard.DashboardRefresher(spark, warehouse.root, incremental_path).refresh(
        at(7200)
    )

    new_ticks = [
        make_tick(10, "PAUSED", 7, 7300),
        make_tick(11, "A", 8, 8900),
        make_tick(12, "A", 10, 8990),
    ]
    warehouse.ticks.append(make_df(spark, schemas.PRICE_TICKS, new_ticks))
    warehouse.bars.append(
        make_df(
            spark,
            schemas.MINUTE_BARS,
            [make_bar("A", minute, minute) for minute in range(120, 148)],
        )
    )
    dashboard.DashboardRefresher(spark, warehouse.root, full_refresh_path).refresh(
        at(9000)
    )
    for file in Path(warehouse.root).glob("*/g*/rows/dt=*/*.parquet"):
        if file.parent.name < "dt=2025-03-13":
            file.write_bytes(b"ruined for the test")
    refresher = dashboard.DashboardRefresher(
        spark, warehouse.root, incremental_path, kept=1
    )
    for second in (8995, 9000):
        refresher.refresh(at(second))

    actual = dashboard.read_panels(spark, incremental_path)
    expected = dashboard.read_panels(spark, full_refresh_path)
    assert all(
        to_sorted_rows(actual[name]) == to_sorted_rows(expected[name])
        for name in dashboard.PANELS
    )
    tiles = to_sorted_rows(actual["tiles"].select("symbol", "price", "pct_change"))
    assert tiles == [("A", 10, 25), ("GONE", 1, None), ("PAUSED", 7, None)]
    assert sorted(
        generation_dir.name for generation_dir in Path(incremental_path).iterdir()
    ) == ["g000000001", "g000000003"]


def test_freshness_check_logs_tick_count_and_raises_when_stale(stored_ticks, caplog):
    caplog.set_level(logging.INFO, "tickflow")
    assert check_freshness(stored_ticks, as_of=at(359)) == 2
    assert "2 ticks" in caplog.text
    for as_of in (at(425), None):
        with pytest.raises(StaleFeedError, match="ALERT"):
            check_freshness(stored_ticks, as_of)
