"""Queries that publish quote snapshots as messages and monitor producer polling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.functions.symbols import decode_key
from tickflow.jobs.quarantine import REJECTED_QUOTES, quarantine_quotes
from tickflow.jobs.ticks import backfill_from_quotes
from tickflow.operators import quotes, tracing
from tickflow.operators.messages import decode
from tickflow.sources.warehouse import Warehouse, read_table, stream_table
from tickflow.streaming.producer import DEFAULT_PARTITIONS, Publisher
from tickflow.streaming.runner import await_queries


def publish_quotes(
    spark: SparkSession, data_dir: str, *, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Stream the snapshots into a message log and return the decoded messages.

    This is the first stage of the pipeline. A quote is published if its poll succeeded, its producer
    watches the symbol and its price is numeric; all others are skipped. One row per message, linked to
    its quote by ``snapshot_id`` and ``quote_pos``.
    """
    warehouse = Warehouse.scratch(spark)
    publisher = Publisher(warehouse.log, partitions)
    snapshots = stream_table(spark, data_dir, "quote_snapshots")
    read_producers = partial(read_table, spark, data_dir, "producers")
    await_queries(
        [publisher.start(snapshots, read_producers, warehouse.checkpoint("publish"))]
    )
    return decode(publisher.published()).select(
        "snapshot_id",
        "quote_pos",
        decode_key("msg_key").alias("key_text"),
        *schemas.WIRE_TICK.names
    )


def quotes_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the one-minute bar table from snapshots, via the log and the tick table.

    Intended for periods the streaming jobs missed. Quotes are encoded and cleaned exactly as in those
    jobs, so the bars match, except that windows still open in streaming are also emitted.
    """
    warehouse = Warehouse.scratch(spark)
    snapshots = read_table(spark, data_dir, "quote_snapshots")
    backfill_from_quotes(snapshots, read_table(spark, data_dir, "producers"), warehouse)
    return warehouse.bars.read()


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine snapshots and quotes that cannot be published, each with a rejection reason.

    Publishing skips these silently, so venue and watchlist problems surface here. A snapshot that is
    rejected as a whole has ``quote_pos`` -1. The quarantine table also stores the raw text.
    """
    quarantine = Warehouse.scratch(spark).table("rejected_quotes", REJECTED_QUOTES)
    snapshots = read_table(spark, data_dir, "quote_snapshots")
    quarantine_quotes(snapshots, read_table(spark, data_dir, "producers"), quarantine)
    return quarantine.read().drop("fetched_at", "raw_text")


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each symbol in each producer's normalized watchlist was quoted.

    One row per producer and watched symbol. A count of 0 suggests a typo or a delisted symbol.
    """
    snapshots = read_table(spark, data_dir, "quote_snapshots")
    return quotes.compute_watchlist_coverage(
        read_table(spark, data_dir, "producers"), snapshots
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and overdue polls per producer.

    A poll fails unless it returns HTTP 200, and is overdue after more than twice the configured interval.
    A producer that never polled is included with zero counts.
    """
    snapshots = read_table(spark, data_dir, "quote_snapshots")
    return quotes.compute_poll_health(
        read_table(spark, data_dir, "producers"), snapshots
    )


def trace_quotes(
    spark: SparkSession, data_dir: str, *, whole_feed: bool = False
) -> DataFrame:
    """Trace each valid quote through the log, tick table and lake, and report the stage where it was lost.

    Reads the ``audit_`` tables, which cover the same time range at all four stages, or the regular tables if
    ``whole_feed`` is set. ``lost_at`` is 'publish', 'ingest', 'table' or 'lake', or null if the quote arrived.
    """
    if whole_feed:
        tables = (
            "quote_snapshots",
            "producers",
            "tick_messages",
            "price_ticks",
            "lake_ticks",
        )
    else:
        tables = (
            "audit_snapshots",
            "producers",
            "audit_messages",
            "audit_ticks",
            "audit_lake",
        )
    return tracing.trace_quotes(*[read_table(spark, data_dir, name) for name in tables])
