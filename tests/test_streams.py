"""Tests for the streaming jobs across micro-batches, restarts and batch replays."""

import logging
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from tests.building import (
    at,
    make_bar,
    delete_last_checkpoint_commits,
    make_df,
    append_parquet_file,
    make_message,
    make_raw_message,
    make_snapshot,
)
from tests.comparing import to_sorted_rows
from tickflow import schemas
from tickflow.jobs.quarantine import REJECTED_MESSAGES
from tickflow.operators.messages import clean_ticks
from tickflow.plans.streams.queries import stream_throttled_catchup
from tickflow.sources.lake import StreamedLake
from tickflow.sources.message_log import stream_parquet
from tickflow.sources.warehouse import read_table
from tickflow.streaming import reports
from tickflow.streaming.catchup import BATCH_REPORTS, catch_up_folder
from tickflow.streaming.dedupe import store_first_copies
from tickflow.streaming.ingest import Ingest
from tickflow.streaming.late import LATE_TICKS, start_bars_with_late_ticks
from tickflow.streaming.live import LATEST_PRICES, LIVE_CANDLES
from tickflow.streaming.producer import Publisher, start_sending
from tickflow.streaming.runner import await_queries
from tickflow.streaming.sinks import IdempotentAppendSink


@pytest.fixture
def send(warehouse):
    """Return a function that appends one file of ``(symbol, price, second)`` ticks to the message log."""
    offsets = iter(range(10_000))
    return lambda *ticks: append_parquet_file(
        warehouse.log.path,
        schemas.TICK_MESSAGES,
        [make_message(next(offsets), *tick) for tick in ticks],
    )


def list_data_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("part-*.parquet"))


def test_ingest_recovers_open_bars_after_crash_without_duplicates(
    warehouse, send, caplog
):
    caplog.set_level(logging.INFO, "tickflow")

    def run_ingest():
        Ingest.into(warehouse, warehouse.log.stream()).run(drain=True)

    send(("A", 1, 0), ("A", 3, 59.999), ("A", 5, 60), ("B", 9, 90))
    run_ingest()
    assert f"wrote 4 rows to {warehouse.lake.name}" in caplog.text
    delete_last_checkpoint_commits(warehouse)
    send(("A", 999, 30), ("A", 7, 61), ("B", 9, 150))
    run_ingest()

    assert to_sorted_rows(warehouse.bars.read()) == [
        ("A", at(0), at(60), 2.0, 1.0, 3.0, 2),
        ("A", at(60), at(120), 6.0, 5.0, 7.0, 2),
        make_bar("B", 1, 9, n_ticks=1),
    ]
    for table in (warehouse.ticks, warehouse.lake):
        assert to_sorted_rows(table.read().select("log_offset")) == [
            (offset,) for offset in range(7)
        ]
    assert warehouse.ticks.read().dropna().select("tick_id").distinct().count() == 7

    files_before = list_data_files(warehouse)
    run_ingest()
    assert list_data_files(warehouse) == files_before


def test_streamed_lake_reads_only_committed_batches(spark, warehouse, send):
    lake = StreamedLake(spark, warehouse.lake.name)
    ingest = Ingest(
        warehouse.log.created().stream(), warehouse.checkpoint("ingest"), lake=lake
    )
    file_listings = []
    for ticks in ([("007", 1, 0), ("A/B", 2, 0)], [("007", 3, 1), ("", 4, 86_400)]):
        send(*ticks)
        ingest.run(drain=True)
        file_listings.append(list_data_files(warehouse))
    # Simulate a crash after the second batch's files are written but before they are committed.
    delete_last_checkpoint_commits(warehouse)
    for filename in ("1", ".1.crc"):
        Path(lake.name, "_spark_metadata", filename).unlink(missing_ok=True)
    assert to_sorted_rows(warehouse.lake.read().select("symbol", "price")) == [
        ("007", 1.0),
        ("A/B", 2.0),
    ]

    ingest.run(drain=True)
    assert to_sorted_rows(warehouse.lake.read().select("price")) == [
        (1.0,),
        (2.0,),
        (3.0,),
        (4.0,),
    ]
    assert to_sorted_rows(
        lake.read_symbols(["007", ""], after=at(0)).select("price")
    ) == [(3.0,), (4.0,)]
    assert {
        Path(file.removeprefix("file:"))
        for (file,) in to_sorted_rows(lake.uncommitted_files())
    } == file_listings[1] - file_listings[0]


def test_small_batch_writes_bars_to_single_file(warehouse, send):
    send(*[(f"S{i}", 1, 0) for i in range(20)], ("CLOSER", 1, 90))
    Ingest(
        warehouse.log.stream(), warehouse.checkpoint("ingest"), bars=warehouse.bars
    ).run(drain=True)
    assert (warehouse.bars.read().count(), len(list_data_files(warehouse))) == (20, 1)


def test_batch_without_ticks_writes_nothing(warehouse):
    append_parquet_file(
        warehouse.log.path, schemas.TICK_MESSAGES, [make_raw_message(0, b"ping")]
    )
    Ingest.into(warehouse, warehouse.log.stream()).run(drain=True)
    assert not (
        warehouse.ticks.exists() or warehouse.bars.exists() or warehouse.lake.exists()
    )
    assert not list_data_files(warehouse)


def test_invalid_messages_are_quarantined_exactly_once_after_crash(warehouse):
    quarantine = warehouse.table("rejected", REJECTED_MESSAGES)
    for offset in (0, 2):
        messages = [
            make_raw_message(offset, b"ping"),
            make_message(offset + 1, "A", 1, 0),
        ]
        append_parquet_file(warehouse.log.path, schemas.TICK_MESSAGES, messages)
        Ingest(
            warehouse.log.stream(),
            warehouse.checkpoint("ingest"),
            quarantine=quarantine,
        ).run(drain=True)
        delete_last_checkpoint_commits(warehouse)
    assert to_sorted_rows(quarantine.read().select("log_offset", "msg_value")) == [
        (0, b"ping"),
        (2, b"ping"),
    ]


def test_sink_failure_stops_all_queries(spark, warehouse, send):
    send(("A", 1, 0))
    Path(warehouse.lake.name).write_text("a file where the lake should be")
    with pytest.raises(Exception, match="STREAM_FAILED"):
        Ingest.into(warehouse, warehouse.log.stream()).run()
    assert spark.streams.active == []


def test_idempotent_sink_deduplicates_until_past_all_existing_rows(spark, warehouse):
    rows = [make_bar("A", minute, 1) for minute in range(5)]
    warehouse.bars.append(make_df(spark, schemas.MINUTE_BARS, [rows[0], rows[3]]))
    sink = IdempotentAppendSink(warehouse.bars)
    for batch_id, batch in enumerate([[], rows[:1], rows[1:2], rows[2:4], rows[4:]]):
        sink(make_df(spark, schemas.MINUTE_BARS, batch), batch_id)
    assert to_sorted_rows(warehouse.bars.read()) == rows


def test_each_tick_is_aggregated_or_marked_late_across_batches_and_restart(
    warehouse, send
):
    late_table, rng, sent_ticks = warehouse.table("late", LATE_TICKS), Random(0), []
    for run in range(2):
        for batch in range(3):
            max_second = 90 * (3 * run + batch)
            ticks = [
                ("A", 1, max_second),
                *[("A", 1, max_second - 30 * rng.randint(0, 12)) for _ in range(20)],
            ]
            sent_ticks += ticks
            send(*ticks, *([("CLOSER", 1, 9999)] if (run, batch) == (1, 2) else []))
        stream = warehouse.log.stream(files_per_batch=1)
        await_queries(
            [
                start_bars_with_late_ticks(
                    stream, warehouse.bars, late_table, warehouse.checkpoint("late")
                )
            ]
        )
        delete_last_checkpoint_commits(warehouse)

    aggregated_counts = Counter(
        dict(to_sorted_rows(warehouse.bars.read().select("window_start", "n_ticks")))
    )
    late_counts = Counter(
        event_time.replace(second=0)
        for (event_time,) in to_sorted_rows(late_table.read().select("event_time"))
    )
    assert late_counts and aggregated_counts + late_counts == Counter(
        at(second // 60 * 60) for _, _, second in sent_ticks
    )


def test_live_tables_accept_late_ticks_and_ignore_replayed_batches(warehouse, send):
    summaries = [
        replace(summary, compact_after=2) for summary in (LATEST_PRICES, LIVE_CANDLES)
    ]
    for ticks in (
        [("A", 5, 30), ("B", 1, 9000)],
        [("A", 2, 10)],
        [("A", 4, 30), ("A", 9, 20)],
    ):
        send(*ticks)
        await_queries(
            summary.start(warehouse.log.stream(), warehouse) for summary in summaries
        )
        delete_last_checkpoint_commits(warehouse)

    latest_prices_df, candles_df = (
        summary.table(warehouse).read() for summary in summaries
    )
    assert to_sorted_rows(latest_prices_df.select("symbol", "price", "n_ticks")) == [
        ("A", 4.0, 4),
        ("B", 1.0, 1),
    ]
    assert to_sorted_rows(candles_df.drop("opened", "closed", "batch_id"))[0] == (
        "A",
        at(0),
        2.0,
        9.0,
        2.0,
        4.0,
        4,
    )
    assert LATEST_PRICES.table(warehouse).pending_revisions() < 2


def test_live_table_rejects_new_checkpoint_to_prevent_double_counting(warehouse, send):
    send(("A", 1, 0))
    send(("A", 2, 1))
    await_queries(
        [LATEST_PRICES.start(warehouse.log.stream(files_per_batch=1), warehouse)]
    )
    new_checkpoint_warehouse = replace(
        warehouse, checkpoint_root=warehouse.path("other_checkpoints")
    )
    with pytest.raises(Exception, match="another checkpoint"):
        await_queries(
            [
                LATEST_PRICES.start(
                    warehouse.log.stream(files_per_batch=1), new_checkpoint_warehouse
                )
            ]
        )
    assert to_sorted_rows(LATEST_PRICES.table(warehouse).read().select("n_ticks")) == [
        (2,)
    ]


def run_in_two_parts(
    report, warehouse, send, first_batch: list, second_batch: list, **report_options
):
    for ticks in (first_batch, second_batch):
        send(*ticks)
        table = report.run(warehouse.log.stream(), warehouse, **report_options)
        delete_last_checkpoint_commits(warehouse)
    return table.read()


def test_deduplication_drops_no_ticks_after_future_dated_tick(warehouse, send):
    send(("A", 1, 0), ("A", 1, 86_400))
    for second in range(1, 6):
        send(("A", 1, second), ("B", 1, second))
    assert (
        store_first_copies(warehouse.log.stream(files_per_batch=1), warehouse)
        .read()
        .count()
        == 12
    )


@pytest.mark.parametrize("horizon_seconds", [1, 3600])
def test_deduplication_stores_late_ticks_once_across_batches_and_restart(
    warehouse, send, horizon_seconds
):
    for batches in (
        [
            [("A", 1, 0), ("A", 1, 9000), ("A", 1, 9000)],
            [("A", 1, 9000)],
            [("A", 3, 1)],
            [("A", 1, 0), ("A", 3, 1)],
        ],
        [
            [("A", 1, 0), ("A", 2, 9000), ("A", 3, 1), ("A", 4, 2)],
            [("A", 4, 2), ("A", 2, 9000)],
        ],
    ):
        for ticks in batches:
            send(*ticks)
        stream = warehouse.log.stream(files_per_batch=1)
        table = store_first_copies(
            stream, warehouse, horizon=timedelta(seconds=horizon_seconds)
        )
        delete_last_checkpoint_commits(warehouse)
    expected = [
        (at(0), 1.0),
        (at(1), 3.0),
        (at(2), 4.0),
        (at(9000), 1.0),
        (at(9000), 2.0),
    ]
    assert to_sorted_rows(table.read().select("event_time", "price")) == expected


def test_sliding_window_state_survives_restart(warehouse, send):
    first_batch = [("A", 100, 0), ("A", 90, 70)]
    second_batch = [("A", 120, 110), ("A", 0, 115), ("A", 45, 130), ("B", 1, 210)]
    result_df = run_in_two_parts(
        reports.SLIDING_CHANGE,
        warehouse,
        send,
        first_batch,
        second_batch,
        span=timedelta(minutes=2),
    )
    assert to_sorted_rows(result_df) == [
        ("A", at(-60), at(60), 1, 100.0, 100.0, 100.0, 100.0, 0.0),
        ("A", at(0), at(120), 3, 100.0, 120.0, 90.0, 120.0, 20.0),
        ("A", at(60), at(180), 3, 90.0, 45.0, 45.0, 120.0, -50.0),
    ]


def test_source_spread_includes_ticks_before_and_after_restart(warehouse, send):
    first_batch = [("A", 10, 0, "east"), ("B", 5, 1, "east")]
    second_batch = [
        ("A", 30, 30, "east"),
        ("A", 25, 40, "west"),
        ("A", 99, 41, ""),
        ("C", 1, 90, "east"),
    ]
    result_df = run_in_two_parts(
        reports.SOURCE_SPREAD, warehouse, send, first_batch, second_batch
    )
    assert to_sorted_rows(result_df) == [("A", at(0), 2, 20.0, 25.0, 1.25)]


def test_ingest_warns_of_dropped_rows_when_future_tick_advances_watermark(
    warehouse, send, caplog
):
    for second in (86_400, 1, 2):
        send(("A", 1, second))
    stream = warehouse.log.stream(files_per_batch=1)
    Ingest(stream, warehouse.checkpoint("ingest"), bars=warehouse.bars).run(drain=True)
    assert (
        "batch 2: ignored 1 groups of late rows; the watermark is at 2025-03-13T23:59:30"
        in caplog.text
    )


def test_session_window_state_survives_restart(warehouse, send):
    first_batch = [("A", 1, 0), ("A", 1, 300)]
    second_batch = [("A", 1, 600), ("A", 1, 900.001), ("B", 1, 930)]
    result_df = run_in_two_parts(
        reports.ENDED_SESSIONS, warehouse, send, first_batch, second_batch
    )
    assert to_sorted_rows(result_df) == [("A", at(0), at(600), at(900), 3)]


def test_publisher_includes_producer_added_mid_stream(spark, warehouse):
    for i in (1, 2):
        append_parquet_file(
            warehouse.path("inbox"),
            schemas.QUOTE_SNAPSHOTS,
            [make_snapshot(i, i, producer_id=i, A="1")],
        )
        time.sleep(0.01)
    producer_ids = iter([1, 2])

    def read_producers():
        append_parquet_file(
            warehouse.path("producers"),
            schemas.PRODUCERS,
            [(next(producer_ids), None, "a", 2.0)],
        )
        return read_table(spark, warehouse.root, "producers")

    stream = stream_parquet(
        spark, warehouse.path("inbox"), schemas.QUOTE_SNAPSHOTS, files_per_batch=1
    )
    await_queries(
        [
            Publisher(warehouse.log).start(
                stream, read_producers, warehouse.checkpoint("publish")
            )
        ]
    )
    assert warehouse.log.read().count() == 2


def test_quotes_are_sent_directly_to_topic_in_fetch_order(spark, warehouse):
    append_parquet_file(
        warehouse.path("inbox"),
        schemas.QUOTE_SNAPSHOTS,
        [make_snapshot(2, 9, A="2"), make_snapshot(1, 0, A="1", B="5")],
    )
    producers_df = make_df(spark, schemas.PRODUCERS, [(1, None, "a", 2.0)])
    sent_ticks = []
    topic = SimpleNamespace(
        append=lambda messages: sent_ticks.extend(clean_ticks(messages).collect())
    )

    stream = stream_parquet(spark, warehouse.path("inbox"), schemas.QUOTE_SNAPSHOTS)
    await_queries(
        [
            start_sending(
                stream, lambda: producers_df, topic, warehouse.checkpoint("publish")
            )
        ]
    )
    assert [(tick.symbol, tick.price) for tick in sent_ticks] == [
        ("A", 1.0),
        ("A", 2.0),
    ]
    assert not warehouse.log.exists()


@pytest.mark.parametrize("rows_per_file", [1, 1000])
def test_publisher_deduplicates_quotes_and_preserves_order_per_symbol(
    spark, warehouse, rows_per_file
):
    inbox_path = warehouse.path("inbox")
    producers_df = make_df(spark, schemas.PRODUCERS, [(1, None, "a,b,c", 2.0)])
    snapshots = [make_snapshot(i, 2 * i, A="1", B="2", C="3") for i in range(4)]
    for files in (
        [snapshots[1::-1]],
        [[snapshots[0], snapshots[2]], [snapshots[3], snapshots[3]]],
    ):
        for rows in files:
            append_parquet_file(inbox_path, schemas.QUOTE_SNAPSHOTS, rows)
        stream = stream_parquet(
            spark, inbox_path, schemas.QUOTE_SNAPSHOTS, files_per_batch=1
        )
        publisher = Publisher(warehouse.log, 2, rows_per_file=rows_per_file)
        await_queries(
            [
                publisher.start(
                    stream, lambda: producers_df, warehouse.checkpoint("publish")
                )
            ]
        )
        delete_last_checkpoint_commits(warehouse)

    ticks_df = clean_ticks(warehouse.log.read())
    log_rows = to_sorted_rows(
        ticks_df.select("log_partition", "log_offset", "symbol", "event_time")
    )
    assert len({(partition, symbol) for partition, _, symbol, _ in log_rows}) == 3
    for target_symbol in "ABC":
        assert [
            event_time
            for _, _, symbol, event_time in log_rows
            if symbol == target_symbol
        ] == [at(0), at(2), at(4), at(6)]
    for target_partition in (0, 1):
        offsets = [
            offset
            for partition, offset, _, _ in log_rows
            if partition == target_partition
        ]
        assert offsets == list(range(len(offsets)))


def test_catchup_splits_only_oversized_files_and_resumes_from_checkpoint(
    spark, warehouse, send
):
    batch_reports = warehouse.table("reports", BATCH_REPORTS)
    checkpoint = warehouse.checkpoint("catch_up")
    for file_sizes in ((7, 2, 2), (4, 5)):
        for size in file_sizes:
            send(*[("A", 1, 0)] * size)
        catch_up_folder(
            warehouse.log, warehouse.ticks, batch_reports, checkpoint, batch_limit=4
        )
        delete_last_checkpoint_commits(warehouse)

    counts = to_sorted_rows(
        batch_reports.read().select("last_offset", "n_messages", "n_ticks")
    )
    assert all(n_messages == n_ticks <= 4 for _, n_messages, n_ticks in counts)
    assert (sum(n_messages for _, n_messages, _ in counts), counts[-1][0]) == (20, 19)
    assert to_sorted_rows(warehouse.ticks.read().select("log_offset")) == [
        (offset,) for offset in range(20)
    ]
    assert spark.read.parquet(f"{checkpoint}/segments").count() == 7 + 5


def test_throttled_catchup_processes_all_messages_within_batch_limit(spark, data_dirs):
    summary_df = stream_throttled_catchup(spark, data_dirs["awkward"])
    log_df = read_table(spark, data_dirs["awkward"], "tick_messages")
    partition_stats_df = log_df.groupBy("log_partition").agg(
        {"*": "count", "log_offset": "max"}
    )
    tick_counts_df = clean_ticks(log_df).groupBy("log_partition").count()
    expected_df = partition_stats_df.join(
        tick_counts_df, "log_partition", "left"
    ).fillna(0)

    assert to_sorted_rows(
        summary_df.drop("n_batches", "largest_batch")
    ) == to_sorted_rows(
        expected_df.select("log_partition", "count(1)", "count", "max(log_offset)")
    )
    ((n_batches, max_batch_size),) = to_sorted_rows(
        summary_df.select("n_batches", "largest_batch").distinct()
    )
    assert max_batch_size <= 1000 < log_df.count() <= n_batches * max_batch_size
    assert stream_throttled_catchup(spark, data_dirs["empty"]).count() == 0
