"""CLI entry points for jobs run by a scheduler or an operator. Unlike named queries, they modify tables in place."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.cli.options import name_and_value, show_or_write
from tickflow.cli.site import Deployment
from tickflow.functions.times import SECOND
from tickflow.jobs import (
    bars,
    dashboard,
    health,
    imports,
    lake,
    quarantine,
    ticks,
    upkeep,
)
from tickflow.jobs.feed import LiveFeed
from tickflow.operators import messages
from tickflow.operators.dashboard import DEFAULT_LOOKBACK
from tickflow.operators.freshness import MAX_AGE
from tickflow.sources.lake import Lake
from tickflow.sources.message_log import ROWS_PER_FILE
from tickflow.sources.scratch import new_scratch_path
from tickflow.sources.tables import BARS_LAYOUT, TableLayout
from tickflow.sources.warehouse import open_folder_log, run_sql, stream_table
from tickflow.streaming import catchup, late, live, reports
from tickflow.streaming.alerts import THRESHOLD, write_jump_alerts
from tickflow.streaming.dedupe import DEDUPE_HORIZON, store_first_copies
from tickflow.streaming.ingest import LAKE_INTERVAL, TABLE_INTERVAL, Ingest
from tickflow.streaming.producer import DEFAULT_PARTITIONS, Publisher, start_sending
from tickflow.streaming.runner import PeriodicTask, await_queries, start
from tickflow.streaming.sinks import ConsoleSink
from tickflow.streaming.windows import WATERMARK_DELAY


def publish(
    deployment: Deployment,
    *,
    partitions: int = DEFAULT_PARTITIONS,
    rows_per_file: int = ROWS_PER_FILE,
    topic_only: bool = False,
    every: timedelta = 2 * SECOND,
    drain: bool = False,
) -> None:
    """Publish landed quote snapshots to the message log and, if configured, to the Kafka topic."""
    await_queries(
        [
            _make_publisher_starter(deployment, partitions, rows_per_file, topic_only)(
                None if drain else every
            )
        ]
    )


def run_feed(
    deployment: Deployment,
    *,
    partitions: int = DEFAULT_PARTITIONS,
    topic_only: bool = False,
    lookback_minutes: int = DEFAULT_LOOKBACK,
    drain: bool = False,
) -> None:
    """Run publish, ingest, refresh-dashboard and check-freshness together."""
    warehouse = deployment.warehouse
    stream = (
        deployment.message_stream()
        if deployment.broker
        else warehouse.log.created().stream(deployment.files_per_batch)
    )
    feed = LiveFeed(
        _make_publisher_starter(deployment, partitions, ROWS_PER_FILE, topic_only),
        Ingest(
            stream,
            warehouse.checkpoint("ingest"),
            deployment.ticks,
            deployment.bars,
            deployment.lake,
        ),
        dashboard.DashboardRefresher(
            deployment.spark,
            deployment.data_dir,
            warehouse.path("dashboard"),
            lookback_minutes,
        ),
    )
    if drain:
        feed.drain(datetime.now(UTC))
    else:
        feed.run()


def _make_publisher_starter(
    deployment: Deployment, partitions: int, rows_per_file: int, topic_only: bool
) -> Callable[..., StreamingQuery]:
    """Return a function that starts the publisher with a given trigger interval."""
    snapshots = stream_table(
        deployment.spark,
        deployment.data_dir,
        "quote_snapshots",
        deployment.files_per_batch,
    )
    read_producers = partial(deployment.read, "producers")
    checkpoint = deployment.warehouse.checkpoint("publish")
    if not topic_only:
        publisher = Publisher(
            deployment.warehouse.log, partitions, deployment.broker, rows_per_file
        )
        return partial(publisher.start, snapshots, read_producers, checkpoint)
    if not deployment.broker:
        raise ValueError("--topic-only needs --kafka-servers")
    return partial(
        start_sending, snapshots, read_producers, deployment.broker, checkpoint
    )


def ingest(
    deployment: Deployment,
    *,
    wait: timedelta = WATERMARK_DELAY,
    table_interval: timedelta = TABLE_INTERVAL,
    lake_interval: timedelta = LAKE_INTERVAL,
    keep_rejected: bool = False,
    drain: bool = False,
) -> None:
    """Clean the message stream and write it to the tick table, the bar table and the lake."""
    rejected_table = deployment.warehouse.table(
        "rejected_messages", quarantine.REJECTED_MESSAGES
    )
    Ingest(
        deployment.message_stream(),
        deployment.warehouse.checkpoint("ingest"),
        ticks=deployment.ticks,
        bars=deployment.bars,
        lake=deployment.lake,
        quarantine=rejected_table if keep_rejected else None,
        wait=wait,
        table_interval=table_interval,
        lake_interval=lake_interval,
    ).run(drain)


def catch_up(deployment: Deployment) -> None:
    """Load the message backlog into the tick table in bounded batches, recording each in batch_reports."""
    checkpoint = deployment.warehouse.checkpoint("catch_up")
    batch_reports = deployment.warehouse.table("batch_reports", catchup.BATCH_REPORTS)
    if deployment.broker:
        catchup.catch_up(
            deployment.message_stream(),
            deployment.ticks,
            batch_reports,
            f"{checkpoint}/query",
        )
    else:
        log = open_folder_log(deployment.spark, deployment.data_dir)
        catchup.catch_up_folder(
            log, deployment.ticks, batch_reports, checkpoint, deployment.batch_limit
        )


def stream_report(
    deployment: Deployment,
    *,
    name: str,
    wait: timedelta = WATERMARK_DELAY,
    every: timedelta = TABLE_INTERVAL,
    drain: bool = False,
) -> None:
    """Write the sliding_change, source_spread or ended_sessions report as its windows close."""
    if name not in reports.WINDOWED:
        raise ValueError(
            f"unknown report {name!r}; choose from {', '.join(reports.WINDOWED)}"
        )
    reports.WINDOWED[name].run(
        deployment.message_stream(),
        deployment.warehouse,
        None if drain else every,
        wait=wait,
    )


def stream_dedupe(
    deployment: Deployment,
    *,
    horizon: timedelta = DEDUPE_HORIZON,
    every: timedelta = TABLE_INTERVAL,
    drain: bool = False,
) -> None:
    """Write deduplicated ticks to first_copies, checking ticks older than the horizon against the table."""
    store_first_copies(
        deployment.message_stream(),
        deployment.warehouse,
        None if drain else every,
        horizon,
    )


def stream_alerts(
    deployment: Deployment,
    *,
    threshold: float = THRESHOLD,
    every: timedelta = TABLE_INTERVAL,
    drain: bool = False,
) -> None:
    """Write a tick to jump_alerts when its price has moved by the threshold since the last alert."""
    if deployment.broker:
        stream = deployment.message_stream()
    else:
        # New files may arrive out of order, so the batch size can only be limited in drain mode.
        stream = open_folder_log(deployment.spark, deployment.data_dir).ordered_stream(
            deployment.files_per_batch if drain else None
        )
    write_jump_alerts(stream, deployment.warehouse, None if drain else every, threshold)


def stream_live(
    deployment: Deployment, *, every: timedelta = TABLE_INTERVAL, drain: bool = False
) -> None:
    """Keep the latest_prices and live_candles tables up to date."""
    await_queries(
        summary.start(
            deployment.message_stream(), deployment.warehouse, None if drain else every
        )
        for summary in (live.LATEST_PRICES, live.LIVE_CANDLES)
    )


def stream_late(
    deployment: Deployment,
    *,
    wait: timedelta = WATERMARK_DELAY,
    every: timedelta = TABLE_INTERVAL,
    drain: bool = False,
) -> None:
    """Aggregate the stream into on_time_bars and route ticks that arrive too late to late_ticks."""
    warehouse = deployment.warehouse
    query = late.start_bars_with_late_ticks(
        deployment.message_stream(),
        warehouse.table("on_time_bars", BARS_LAYOUT),
        warehouse.table("late_ticks", late.LATE_TICKS),
        warehouse.checkpoint("late_ticks"),
        None if drain else every,
        wait,
    )
    await_queries([query])


def tail(
    deployment: Deployment, *, since: datetime | None = None, drain: bool = False
) -> None:
    """Print and count messages as they are appended to the log, starting from now by default."""
    stream = deployment.message_stream("earliest" if since else "latest")
    recent_messages = stream.where(col("appended_at") >= (since or datetime.now(UTC)))
    checkpoint = new_scratch_path(deployment.spark, "tail")
    await_queries(
        [
            start(
                messages.inspect(recent_messages),
                ConsoleSink(),
                checkpoint,
                None if drain else SECOND,
            )
        ]
    )


def refresh_dashboard(
    deployment: Deployment,
    *,
    as_of: datetime | None = None,
    lookback_minutes: int = DEFAULT_LOOKBACK,
    output: str | None = None,
    every: timedelta | None = None,
    from_scratch: bool = False,
) -> None:
    """Write all dashboard panels, by default once, as of now and to the dashboard folder.

    Refreshes are incremental; use --from-scratch after repairing old ticks or bars. With
    --every, the command refreshes periodically and deletes the panels it has superseded.
    """
    if every is not None and as_of is not None:
        raise ValueError("--every always refreshes as of now")
    path = output or deployment.warehouse.path("dashboard")
    refresher = dashboard.DashboardRefresher(
        deployment.spark, deployment.data_dir, path, lookback_minutes
    )
    refresher.refresh(as_of or datetime.now(UTC), from_scratch)
    if every is not None:
        PeriodicTask(every, lambda: refresher.refresh(datetime.now(UTC))).run_forever()


def check_freshness(
    deployment: Deployment,
    *,
    as_of: datetime | None = None,
    max_age: timedelta = MAX_AGE,
) -> None:
    """Report the number of recent ticks, and fail with an alert if there are none."""
    as_of = as_of or datetime.now(UTC)
    health.check_freshness(deployment.ticks_after(as_of - max_age), as_of, max_age)


def sql(
    deployment: Deployment,
    *,
    statement: str,
    bind: Sequence[str] = (),
    after: datetime | None = None,
    output: str | None = None,
) -> None:
    """Run Spark SQL over the data directory's tables, binding each :name from --bind NAME=VALUE.

    With --after, only ticks and bars after that timestamp are read.
    """
    parameters = dict(map(name_and_value, bind))
    show_or_write(
        run_sql(deployment.spark, deployment.data_dir, statement, parameters, after),
        output,
    )


def backfill(deployment: Deployment, *, partitions: int = DEFAULT_PARTITIONS) -> None:
    """Backfill the log, the tick table and the bar table from landed snapshots in batch mode."""
    snapshots = deployment.read("quote_snapshots")
    producers = deployment.read("producers")
    ticks.backfill_from_quotes(
        snapshots,
        producers,
        deployment.folder_tables(),
        partitions,
        WATERMARK_DELAY,
        deployment.lake,
    )


def import_ticks(
    deployment: Deployment, *, source: str, id_column: str = "tick_id"
) -> None:
    """Import ticks from a Parquet path or, with --jdbc-url, from a database table."""
    non_id_columns = {
        field.name: field.dataType
        for field in schemas.PRICE_TICKS
        if field.name != "tick_id"
    }
    layout = TableLayout(
        schemas.columns(**{id_column: schemas.LONG}, **non_id_columns),
        (id_column,),
        time="event_time",
    )
    source_df = deployment.read_foreign(source, layout).withColumnRenamed(
        id_column, "tick_id"
    )
    print(
        f"imported {imports.import_ticks(source_df, deployment.warehouse.ticks)} ticks"
    )


def import_bars(deployment: Deployment, *, source: str) -> None:
    """Import bars from a Parquet path or, with --jdbc-url, from a database table."""
    print(
        f"imported {imports.import_bars(deployment.read_foreign(source, BARS_LAYOUT), deployment.warehouse.bars)} bars"
    )


def load_unread(deployment: Deployment, *, group: str = "tick_loader") -> None:
    """Load the ticks that a consumer group hasn't read, and commit its new offsets."""
    ticks.load_unread(
        deployment.read("tick_messages"),
        group,
        deployment.warehouse.commits,
        deployment.ticks,
    ).show()


def merge_log(deployment: Deployment) -> None:
    """Scan the full log and insert any ticks missing from the tick table."""
    ticks.merge_log(deployment.read("tick_messages"), deployment.ticks)


def dedupe_ticks(deployment: Deployment) -> None:
    """Rewrite the tick table without duplicates."""
    warehouse = deployment.folder_tables()
    ticks.write_deduplicated_ticks(
        warehouse.ticks.read(), warehouse.table("price_ticks", ticks.DISTINCT_TICKS)
    )


def rebuild_bars(deployment: Deployment) -> None:
    """Recompute the closed bars for the days that the tick table covers."""
    bars.rebuild_days(
        bars.read_closed_minute_ticks(deployment.ticks, deployment.lake),
        deployment.folder_tables().bars,
    )


def append_bars(deployment: Deployment, *, as_of: datetime | None = None) -> None:
    """Append closed bars missing from the bar table. Use --as-of to close the last bars of an ended feed."""
    all_ticks = bars.union_with_archived(
        deployment.ticks.read(), deployment.lake.read(deployment.ticks.days())
    )
    if as_of is None:
        all_ticks = all_ticks.where(
            bars.is_in_closed_minute(deployment.ticks, deployment.lake)
        )
    bars.append_closed_bars(all_ticks, deployment.bars, as_of or datetime.now(UTC))


def repair_bars(deployment: Deployment, *, compact: bool = False) -> None:
    """Upsert the closed bars that are missing or were built from too few ticks."""
    table = deployment.folder_tables().bars
    bars.repair(bars.read_closed_minute_ticks(deployment.ticks, deployment.lake), table)
    if compact:
        table.fold_changes()


def validate_bars(deployment: Deployment) -> None:
    """Validate the stored bars, writing valid ones to sound_bars and invalid ones to offending_bars."""
    invalid_table = deployment.warehouse.table(
        "offending_bars", quarantine.INVALID_BARS
    )
    quarantine.split_bars_by_validity(
        deployment.read("minute_bars"),
        deployment.warehouse.table("sound_bars", BARS_LAYOUT),
        invalid_table,
    )


def quarantine_messages(deployment: Deployment) -> None:
    """Add messages that are not valid ticks to rejected_messages."""
    table = deployment.warehouse.table(
        "rejected_messages", quarantine.REJECTED_MESSAGES
    )
    quarantine.quarantine_messages(deployment.read("tick_messages"), table)


def quarantine_quotes(deployment: Deployment) -> None:
    """Add unpublishable snapshots and quotes to rejected_quotes."""
    table = deployment.warehouse.table("rejected_quotes", quarantine.REJECTED_QUOTES)
    quarantine.quarantine_quotes(
        deployment.read("quote_snapshots"), deployment.read("producers"), table
    )


def archive(deployment: Deployment, *, before: datetime | None = None) -> None:
    """Move old ticks, by default those before the current UTC day, from the tick table to the lake."""
    lake.archive(
        deployment.folder_tables().ticks, deployment.lake, before or _last_midnight()
    )


def keep_up(deployment: Deployment, *, before: datetime | None = None) -> None:
    """Run routine maintenance between ingest runs: repair-bars, then archive."""
    warehouse = deployment.folder_tables()
    upkeep.run_maintenance(
        warehouse.ticks, warehouse.bars, deployment.lake, before or _last_midnight()
    )


def _last_midnight() -> datetime:
    return datetime.now(UTC).replace(hour=0, minute=0, second=0, microsecond=0)


def compact_lake(
    deployment: Deployment, *, output: str, days: Sequence[date] = ()
) -> None:
    """Compact the lake, or selected days of it, into time-sorted files at a new location."""
    lake.compact(
        deployment.read("lake_ticks"), Lake(deployment.spark, output), days or None
    )


def compact_tables(deployment: Deployment) -> None:
    """Compact the tick table and the bar table into fewer files. Stop ingest first."""
    warehouse = deployment.folder_tables()
    for table in (warehouse.ticks, warehouse.bars):
        table.compact()


def list_superseded(deployment: Deployment) -> None:
    """Print the folders superseded by rewrites, so that a retention policy can expire them."""
    for path in deployment.warehouse.superseded_paths():
        print(path)
