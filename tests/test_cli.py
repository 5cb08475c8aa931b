"""End-to-end tests that run CLI commands in sequence against one warehouse, as an operator would."""

import time
import uuid
from pathlib import Path

import pytest

from tests.building import (
    at,
    make_bar,
    make_df,
    append_parquet_file,
    make_message,
    make_snapshot,
    make_tick,
)
from tests.comparing import to_sorted_rows
from tickflow import cli, schemas
from tickflow.cli.site import Deployment
from tickflow.jobs.dashboard import DashboardRefresher, read_panels


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    snapshots = [
        make_snapshot(i, 30 * i - 120, A=str(i + 1), B="halted") for i in range(9)
    ]
    append_parquet_file(
        warehouse.path("quote_snapshots"), schemas.QUOTE_SNAPSHOTS, snapshots
    )
    append_parquet_file(
        warehouse.path("producers"), schemas.PRODUCERS, [(1, "venue", "a,b", 30.0)]
    )
    return lambda command, *options: cli.main(
        [*command.split(), warehouse.root, *options]
    )


def test_maintenance_jobs_run_on_streaming_output(warehouse, run, capsys):
    assert run("publish", "--drain") == run("ingest", "--drain", "--keep-rejected") == 0
    for command in (
        "backfill",
        "catch-up",
        "load-unread",
        "merge-log",
        "dedupe-ticks",
        "append-bars",
    ):
        assert run(command) == 0
    assert (
        run("repair-bars", "--compact")
        == run("rebuild-bars")
        == run("validate-bars")
        == 0
    )
    assert run("quarantine-messages") == run("quarantine-quotes") == 0
    assert run("archive", "--before", at(0).isoformat()) == 0
    assert (
        run("compact-lake", "--output", warehouse.path("compacted"))
        == run("compact-tables")
        == 0
    )

    capsys.readouterr()
    run("list-superseded")
    superseded = tuple(f"file://{path}/" for path in capsys.readouterr().out.split())
    dfs = [table.read() for table in (warehouse.ticks, warehouse.lake, warehouse.bars)]
    active_files = [file for df in dfs for file in df.inputFiles()]
    assert superseded and not any(file.startswith(superseded) for file in active_files)
    # The latest tick is at 120 seconds, so the last two of the five one-minute windows are still open.
    assert [df.count() for df in dfs] == [5, 9, 3]


def write_log_files(warehouse, *seconds_by_file: dict[int, float]) -> None:
    """Append one log file for each mapping of offset to tick event time in seconds."""
    for seconds in seconds_by_file:
        append_parquet_file(
            warehouse.log.path,
            schemas.TICK_MESSAGES,
            [make_message(n, "A", 1, seconds[n]) for n in seconds],
        )
        time.sleep(0.01)


def read_bar_counts(warehouse) -> list[tuple]:
    return to_sorted_rows(warehouse.bars.read().select("window_start", "n_ticks"))


def test_repair_between_ingest_runs_leaves_no_partial_or_duplicate_bars(warehouse, run):
    write_log_files(warehouse, {0: 0, 1: 60})
    assert run("ingest", "--drain") == run("repair-bars") == 0
    assert read_bar_counts(warehouse) == []

    write_log_files(warehouse, {2: 70}, {3: 95}, {4: 150}, {5: 215})
    assert (
        run("load-unread")
        == run("repair-bars")
        == run("ingest", "--drain", "--files-per-batch", "1")
        == 0
    )
    assert read_bar_counts(warehouse) == [(at(0), 1), (at(60), 3), (at(120), 1)]


def test_ingest_skips_ticks_already_loaded_by_batch_job(spark, warehouse, run):
    write_log_files(warehouse, *[{offset: offset} for offset in range(6)])
    warehouse.commits.append(
        make_df(spark, schemas.CONSUMER_OFFSETS, [("tick_loader", 0, 3, at(0))])
    )
    assert run("load-unread") == run("ingest", "--drain", "--files-per-batch", "1") == 0
    assert to_sorted_rows(warehouse.ticks.read().select("log_offset")) == [
        (offset,) for offset in range(6)
    ]


def test_backfill_and_rebuild_do_not_undo_archiving(warehouse, run):
    assert run("publish", "--drain") == run("ingest", "--drain") == 0
    assert run("archive", "--before", at(15).isoformat()) == run("rebuild-bars") == 0
    assert read_bar_counts(warehouse) == [(at(-120), 2), (at(-60), 2), (at(0), 2)]

    append_parquet_file(
        warehouse.path("quote_snapshots"),
        schemas.QUOTE_SNAPSHOTS,
        [make_snapshot(9, -100, A="1")],
    )
    for command in ("backfill", "rebuild-bars"):
        assert run(command) == 0
        assert read_bar_counts(warehouse) == [(at(-120), 3), (at(-60), 2), (at(0), 2)]
    assert to_sorted_rows(warehouse.ticks.read().select("event_time")) == [
        (at(s),) for s in (-100, 30, 60, 90, 120)
    ]


def test_maintenance_merges_late_ticks_into_bars_of_archived_days_and_is_idempotent(
    warehouse, run
):
    for seconds in ({0: -100, 1: -5}, {2: -90, 3: 40}):
        write_log_files(warehouse, seconds)
        assert (
            run("ingest", "--drain", "--streamed-lake")
            == run("keep-up", "--before", at(0).isoformat())
            == 0
        )
    assert read_bar_counts(warehouse) == [(at(-120), 2), (at(-60), 1)]
    assert (warehouse.ticks.read().count(), warehouse.lake.read().count()) == (1, 4)

    files = set(Path(warehouse.root).rglob("*.parquet"))
    assert (
        run("ingest", "--drain") == run("keep-up", "--before", at(0).isoformat()) == 0
    )
    assert set(Path(warehouse.root).rglob("*.parquet")) == files


def test_run_feed_continues_after_alert_and_resumes_after_interrupt(
    spark, warehouse, run, monkeypatch, caplog
):
    original_refresh = DashboardRefresher.refresh

    def interrupt_once_ticks_appear(refresher, as_of):
        original_refresh(refresher, as_of)
        if (
            "ALERT" in caplog.text
            and read_panels(spark, warehouse.path("dashboard"))["tiles"].count()
        ):
            assert len(spark.streams.active) == 4
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DashboardRefresher, "refresh", interrupt_once_ticks_appear)
        run("run-feed")
    # Bars that were pending when the streams stopped are emitted when the next message arrives.
    append_parquet_file(
        warehouse.path("quote_snapshots"),
        schemas.QUOTE_SNAPSHOTS,
        [make_snapshot(9, 150, A="1")],
    )
    assert spark.streams.active == [] and run("run-feed", "--drain") == 0
    assert [
        table.read().count()
        for table in (warehouse.ticks, warehouse.lake, warehouse.bars)
    ] == [10, 10, 4]


def test_auxiliary_streams_populate_their_tables(spark, warehouse, run):
    assert (
        run("publish", "--drain")
        == run("stream-live", "--drain")
        == run("stream-late", "--drain")
        == 0
    )
    assert (
        run("stream-alerts", "--drain")
        == run("stream-dedupe", "--horizon", "600", "--drain")
        == 0
    )
    assert (
        run("stream-report", "--name", "sliding_change", "--wait", "0", "--drain") == 0
    )
    reader = spark.read.option("recursiveFileLookup", True)
    expected_counts = {
        "latest_prices": 1,
        "live_candles": 5,
        "on_time_bars": 3,
        "jump_alerts": 8,
        "first_copies": 9,
        "sliding_change": 4,
    }
    assert {
        name: reader.parquet(warehouse.path(name)).count() for name in expected_counts
    } == expected_counts


def test_import_skips_previously_imported_rows(warehouse, run, tmp_path, capsys):
    old_ticks = str(tmp_path / "old_ticks")
    old_bars = str(tmp_path / "old_bars")
    old_schema = schemas.columns(
        schemas.columns(id=schemas.LONG), schemas.PRICE_TICKS[1:]
    )
    for i in (1, 2):
        append_parquet_file(old_ticks, old_schema, [make_tick(i, "A", 1, 0)])
        append_parquet_file(old_bars, schemas.MINUTE_BARS, [make_bar("A", i, 1)])
        run("import-ticks", "--source", old_ticks, "--id-column", "id")
        run("import-bars", "--source", old_bars)
        assert capsys.readouterr().out == "imported 1 ticks\nimported 1 bars\n"
    assert to_sorted_rows(warehouse.ticks.read().select("tick_id")) == [(1,), (2,)]
    assert to_sorted_rows(warehouse.bars.read()) == [
        make_bar("A", 1, 1),
        make_bar("A", 2, 1),
    ]


def test_options_are_parsed_using_parameter_types():
    arguments = cli.build_parser().parse_args(
        "query read_lake_range data --symbols 007 A --after 2025-03-13T01:00+01:00".split()
    )
    assert (arguments.symbols, arguments.after) == (["007", "A"], at(0))


def test_loads_broker_options_from_properties_file(spark, tmp_path):
    file = tmp_path / "broker.properties"
    # The dummy client ID contains an equals sign, as authentication settings do.
    file.write_text("# the feed's broker\n\nkafka.client.id=team=prices\n")
    deployment = Deployment(
        spark,
        str(tmp_path),
        kafka_servers="broker.invalid:9092",
        kafka_options_file=str(file),
    )
    assert deployment.broker.options == {"kafka.client.id": "team=prices"}
