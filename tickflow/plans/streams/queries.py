"""Streaming jobs that run over the stored message log until all available data is processed."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lag,
    lit,
    zeroifnull,
)

from tickflow import schemas
from tickflow.functions import ColumnOrName
from tickflow.functions.times import MINUTE, interval_start
from tickflow.jobs.dashboard import DashboardRefresher, read_panels
from tickflow.jobs.feed import LiveFeed
from tickflow.jobs.quarantine import REJECTED_MESSAGES
from tickflow.jobs.upkeep import run_maintenance
from tickflow.operators.bars import BAR_KEY
from tickflow.plans.defaults import AS_OF, DELIVERY_CUTOFFS, MIDNIGHT
from tickflow.sources.message_log import DEFAULT_BATCH_LIMIT
from tickflow.sources.warehouse import (
    Warehouse,
    open_folder_log,
    read_table,
    stream_table,
)
from tickflow.streaming import reports
from tickflow.streaming.alerts import THRESHOLD, write_jump_alerts
from tickflow.streaming.catchup import BATCH_REPORTS, catch_up_folder
from tickflow.streaming.dedupe import DEDUPE_HORIZON, store_first_copies
from tickflow.streaming.ingest import Ingest
from tickflow.streaming.late import LATE_TICKS, start_bars_with_late_ticks
from tickflow.streaming.live import LATEST_PRICES, LIVE_CANDLES
from tickflow.streaming.producer import Publisher
from tickflow.streaming.replay import replay_batches, assign_batch_number
from tickflow.streaming.runner import await_queries

_OUTPUT_COUNTS = ("table_rows", "lake_rows", "bar_rows", "bar_ticks")


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "tick_messages")


def _read_ingested_rows(warehouse: Warehouse) -> DataFrame:
    """Return each row currently in the three sinks as its contribution to the per-symbol counts."""
    return (
        warehouse.ticks.read()
        .selectExpr("symbol", "NULL", "1", "0", "0", "0")
        .union(warehouse.lake.read().selectExpr("symbol", "dt", "0", "1", "0", "0"))
        .union(
            warehouse.bars.read().selectExpr("symbol", "NULL", "0", "0", "1", "n_ticks")
        )
        .toDF("symbol", "lake_day", *_OUTPUT_COUNTS)
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into the tick table, bar table and lake, and return per-symbol counts for each.

    This is the main job. The tick table and lake always have the same tick count. The bars cover fewer
    ticks while the latest windows are open, or if ticks arrived late.
    """
    warehouse = Warehouse.scratch(spark)
    Ingest.into(warehouse, _stream_messages(spark, data_dir)).run(drain=True)
    sum_exprs = [F.sum(name).alias(name) for name in _OUTPUT_COUNTS]
    return (
        _read_ingested_rows(warehouse)
        .groupBy("symbol")
        .agg(*sum_exprs, count_distinct("lake_day").alias("lake_days"))
        .select(
            "symbol", "table_rows", "lake_rows", "lake_days", "bar_rows", "bar_ticks"
        )
    )


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, *, stop_at: datetime = MIDNIGHT
) -> DataFrame:
    """Ingest the log in two runs separated by a restart, and count the rows each run added.

    Simulates a deployment or crash: the second run recovers from the checkpoints alone. It finalizes
    bars that were open at ``stop_at`` and leaves closed bars unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    run_snapshots = []
    for run_no in replay_batches(
        read_table(spark, data_dir, "tick_messages"), [stop_at], warehouse.log
    ):
        Ingest.into(warehouse, warehouse.log.stream()).run(drain=True)
        run_snapshots.append(
            _read_ingested_rows(warehouse).withColumn("run_no", lit(run_no))
        )
    run_window = Window.partitionBy("symbol").orderBy("run_no")
    return (
        reduce(DataFrame.union, run_snapshots)
        .groupBy("run_no", "symbol")
        .agg(*[F.sum(name).alias(name) for name in _OUTPUT_COUNTS])
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(run_window)
                for name in _OUTPUT_COUNTS
            }
        )
        .where(greatest(*_OUTPUT_COUNTS) > 0)
    )


def ingest_with_upkeep(
    spark: SparkSession, data_dir: str, *, midnight: datetime = MIDNIGHT
) -> DataFrame:
    """Run the daily cycle of ingestion, bar repair and archiving twice on the same tables.

    The first run ingests messages before ``midnight``, and both runs archive ticks before it. Returns one
    row per symbol and minute with the tick table and lake counts, plus its bar unless the window is still open.
    """
    warehouse = Warehouse.scratch(spark)
    for _ in replay_batches(
        read_table(spark, data_dir, "tick_messages"), [midnight], warehouse.log
    ):
        Ingest.into(warehouse, warehouse.log.stream()).run(drain=True)
        run_maintenance(
            warehouse.ticks, warehouse.bars, warehouse.lake, archive_before=midnight
        )
    counts = _count_stored_ticks(
        warehouse, "symbol", interval_start("event_time", MINUTE).alias("window_start")
    )
    return counts.join(
        warehouse.bars.read().select(*BAR_KEY, "n_ticks", "avg_price"), BAR_KEY, "left"
    )


def stream_quotes_to_dashboard(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the pipeline on all available data: publish, ingest, refresh the dashboard and check freshness.

    Returns one row per symbol with the tick table and lake counts and its dashboard panel values.
    ``n_recent`` is the health check's count across all symbols.
    """
    warehouse = Warehouse.scratch(spark)
    log = warehouse.log.created()
    panel_path = warehouse.path("dashboard")
    start_publishing = partial(
        Publisher(log).start,
        stream_table(spark, data_dir, "quote_snapshots"),
        partial(read_table, spark, data_dir, "producers"),
        warehouse.checkpoint("publish"),
    )
    refresher = DashboardRefresher(spark, warehouse.root, panel_path)
    n_recent = LiveFeed(
        start_publishing, Ingest.into(warehouse, log.stream()), refresher
    ).drain(as_of)

    panels = read_panels(spark, panel_path)
    return (
        _count_stored_ticks(warehouse, "symbol")
        .join(
            panels["tiles"].select("symbol", "price", "event_time", "pct_change"),
            "symbol",
        )
        .join(
            panels["candles"].groupBy("symbol").agg(count("*").alias("n_candles")),
            "symbol",
            "left",
        )
        .withColumns(
            {
                "n_candles": zeroifnull("n_candles"),
                "n_recent": lit(n_recent).cast("bigint"),
            }
        )
    )


def _count_stored_ticks(warehouse: Warehouse, *keys: ColumnOrName) -> DataFrame:
    table_ticks = warehouse.ticks.read().selectExpr(
        "symbol", "event_time", "true AS in_table"
    )
    return (
        table_ticks.union(
            warehouse.lake.read().selectExpr("symbol", "event_time", "false")
        )
        .groupBy(*keys)
        .agg(
            expr("count_if(in_table) AS table_rows"),
            expr("count_if(NOT in_table) AS lake_rows"),
        )
    )


def stream_ticks_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every tick in the log to the tick table exactly once.

    Returns the table. Ticks are keyed by log partition and offset, so replaying a batch is idempotent,
    while a message that was sent twice produces two rows.
    """
    warehouse = Warehouse.scratch(spark)
    Ingest(
        _stream_messages(spark, data_dir),
        warehouse.checkpoint("ingest"),
        ticks=warehouse.ticks,
    ).run(drain=True)
    return warehouse.ticks.read().select(
        *schemas.LOG_POSITION.names, *schemas.TICK.names
    )


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each one-minute bar to the bar table once it is final.

    Returns the table: average, min, max and count per symbol and minute. A bar is final once any symbol
    has a tick 30 seconds past the window end, so the latest minutes are absent.
    """
    warehouse = Warehouse.scratch(spark)
    Ingest(
        _stream_messages(spark, data_dir),
        warehouse.checkpoint("ingest"),
        bars=warehouse.bars,
    ).run(drain=True)
    return warehouse.bars.read()


def stream_ticks_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every tick in the log to the lake, and return statistics per day and symbol.

    The lake retains history that is too costly for the tick table, including late ticks. The statistics
    are read back from its partitions, which also shows that unusual symbols round-trip as directory names.
    """
    warehouse = Warehouse.scratch(spark)
    Ingest(
        _stream_messages(spark, data_dir),
        warehouse.checkpoint("ingest"),
        lake=warehouse.lake,
    ).run(drain=True)
    by_partition = warehouse.lake.read().groupBy("dt", "symbol")
    return by_partition.agg(
        count("*").alias("n_ticks"),
        count("source").alias("n_with_source"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages as they arrive, and count them per log partition and reason.

    This sink of the ingest job exposes a producer that starts sending invalid data within a minute,
    and retains the raw messages for later repair.
    """
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table("rejected_messages", REJECTED_MESSAGES)
    Ingest(
        _stream_messages(spark, data_dir),
        warehouse.checkpoint("ingest"),
        quarantine=table,
    ).run(drain=True)
    grouped_rejects = table.read().groupBy("log_partition", "reason")
    return grouped_rejects.agg(
        count("*").alias("n_messages"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )


def stream_late_ticks(
    spark: SparkSession, data_dir: str, *, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Replay the log in batches, and capture ticks that arrived after their bar had closed.

    The bar stream silently drops these ticks. Returns one row per late tick with its replay batch
    number. A new batch starts at each cutoff in ``cuts``, based on log append time.
    """
    warehouse = Warehouse.scratch(spark)
    late_table = warehouse.table("late_ticks", LATE_TICKS)
    checkpoint = warehouse.checkpoint("late_ticks")
    for _ in replay_batches(
        read_table(spark, data_dir, "tick_messages"), cuts, warehouse.log
    ):
        await_queries(
            [
                start_bars_with_late_ticks(
                    warehouse.log.stream(), warehouse.bars, late_table, checkpoint
                )
            ]
        )
    return late_table.read().select(
        *schemas.LOG_POSITION.names,
        assign_batch_number(cuts).alias("delivery_no"),
        "symbol",
        "price",
        "event_time"
    )


def stream_throttled_catchup(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_limit: int = DEFAULT_BATCH_LIMIT,
    aim_batches: int = 8
) -> DataFrame:
    """Process the backlog in size-limited batches, and aggregate the batch reports per log partition.

    The limit is raised if the backlog would otherwise need more than about ``aim_batches`` batches.
    """
    warehouse = Warehouse.scratch(spark)
    log = open_folder_log(spark, data_dir)
    limit = max(batch_limit, math.ceil(log.read().count() / aim_batches))
    table = warehouse.table("batch_reports", BATCH_REPORTS)
    catch_up_folder(log, warehouse.ticks, table, warehouse.checkpoint("catchup"), limit)

    batch_reports = table.read()
    batch_sizes = batch_reports.groupBy("started_at", "batch_id").agg(
        F.sum("n_messages").alias("size")
    )
    n_batches, largest_batch = batch_sizes.agg(count("*"), F.max("size")).first()
    return batch_reports.groupBy("log_partition").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_ticks").alias("n_ticks"),
        F.max("last_offset").alias("last_offset"),
        lit(n_batches).cast("bigint").alias("n_batches"),
        lit(largest_batch).cast("bigint").alias("largest_batch"),
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest price for each symbol.

    Dashboard tiles can read this instead of scanning the full history. Returns the latest tick per symbol,
    by event time and then log position, so a late tick is counted but never overwrites a newer price.
    """
    warehouse = Warehouse.scratch(spark)
    await_queries([LATEST_PRICES.start(_stream_messages(spark, data_dir), warehouse)])
    latest = LATEST_PRICES.table(warehouse).read()
    return latest.select("symbol", "price", "source", "event_time", "n_ticks")


def stream_live_candles(
    spark: SparkSession, data_dir: str, *, cuts: Sequence[datetime] = (MIDNIGHT,)
) -> DataFrame:
    """Replay the log in batches, updating OHLC candles as new or late ticks arrive.

    Unlike the bar table, this includes the current minute immediately and accepts arbitrarily late
    ticks. Returns one row per symbol and minute with a valid price.
    """
    warehouse = Warehouse.scratch(spark)
    for _ in replay_batches(
        read_table(spark, data_dir, "tick_messages"), cuts, warehouse.log
    ):
        await_queries([LIVE_CANDLES.start(warehouse.log.stream(), warehouse)])
    return LIVE_CANDLES.table(warehouse).read().drop("opened", "closed", "batch_id")


def stream_dedupe_ticks(
    spark: SparkSession, data_dir: str, *, horizon: timedelta = DEDUPE_HORIZON
) -> DataFrame:
    """Deduplicate the tick stream, appending each distinct tick once.

    Producers resend after a timeout, which would double-count those prices. The deduplication key is
    symbol, price, source and event time. Keys stay in state for about ``horizon``; older ticks are
    looked up in the table.
    """
    messages = _stream_messages(spark, data_dir)
    return store_first_copies(
        messages, Warehouse.scratch(spark), horizon=horizon
    ).read()


def stream_sliding_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price change and range over a ten-minute window that slides every minute.

    This is a history of what the dashboard tiles would have shown. Returns one row per symbol and
    closed window, using valid prices only.
    """
    return reports.SLIDING_CHANGE.run(
        _stream_messages(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closed session windows, using a five-minute inactivity gap.

    Each row is an alert that the symbol went stale at ``stale_at``. Sessions that are still active
    are not emitted.
    """
    return reports.ENDED_SESSIONS.run(
        _stream_messages(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def stream_jump_alerts(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Emit an alert whenever a price has moved by ``threshold`` (default 1%) since the last alert.

    Measuring from the last alert detects both gradual drift and sudden jumps, without firing on small
    fluctuations. ``anchor_price`` is the reference price for the move.
    """
    messages = open_folder_log(spark, data_dir).ordered_stream()
    return write_jump_alerts(
        messages, Warehouse.scratch(spark), threshold=threshold
    ).read()


def stream_source_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread across sources per symbol and minute.

    A wide spread indicates a stale or incorrect venue. Returns one row per closed window with at least
    two named sources; ``spread_ratio`` is the highest per-source average price divided by the lowest.
    """
    return reports.SOURCE_SPREAD.run(
        _stream_messages(spark, data_dir), Warehouse.scratch(spark)
    ).read()
