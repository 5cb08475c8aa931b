"""Maintenance queries that keep the tick table, bar table and lake complete and consistent."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
)

from tickflow.functions.times import HOUR, MICROSECOND, utc_date
from tickflow.jobs.bars import BARS_WITH_OUTCOME, append_closed_bars, rebuild, repair
from tickflow.jobs.lake import archive, compact
from tickflow.jobs.quarantine import INVALID_BARS, split_bars_by_validity
from tickflow.jobs.ticks import DISTINCT_TICKS, merge_log, write_deduplicated_ticks
from tickflow.operators import copies
from tickflow.operators.bars import BAR_KEY, reconcile, build_time_bars
from tickflow.plans.defaults import (
    AS_OF,
    LAKE_QUERY_AFTER,
    LAKE_QUERY_SYMBOLS,
    MIDNIGHT,
    RETENTION_START,
)
from tickflow.sources.tables import ParquetTable
from tickflow.sources.warehouse import Warehouse, read_after, read_table


def _copy_bar_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    bars = Warehouse.scratch(spark).table("minute_bars", BARS_WITH_OUTCOME)
    bars.append(read_table(spark, data_dir, "minute_bars"))
    return bars


def backfill_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the entire bar table from the stored ticks.

    Use when the table is lost or unrecoverable. Late ticks and open windows are included, so the bars
    account for every tick. Returns the new table.
    """
    bars = Warehouse.scratch(spark).bars
    rebuild(read_table(spark, data_dir, "price_ticks"), bars)
    return bars.read()


def append_new_bars(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Append new bars built from the stored ticks, leaving existing bars unchanged.

    Use after a bar stream outage. Only bars that closed by ``as_of`` are added. Returns the full
    table, with the new bars flagged as ``appended``.
    """
    bars = _copy_bar_table(spark, data_dir)
    append_closed_bars(read_table(spark, data_dir, "price_ticks"), bars, as_of)
    return bars.read().withColumn("appended", isnotnull("outcome")).drop("outcome")


def repair_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar table from the stored ticks, correcting bars that closed too early.

    A stored bar is replaced only by one with more ticks, so bars whose ticks are archived are preserved.
    Returns the full table, with each bar marked 'inserted', 'updated' or 'kept'.
    """
    bars = _copy_bar_table(spark, data_dir)
    repair(read_table(spark, data_dir, "price_ticks"), bars)
    return bars.read().fillna({"outcome": "kept"})


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bars into valid and invalid, and return one row per constraint violation.

    File storage enforces no constraints, so they are checked here. A bar must span one whole minute,
    have ticks, and have finite prices with the average between the min and max.
    """
    warehouse = Warehouse.scratch(spark)
    invalid_bars = warehouse.table("offending_bars", INVALID_BARS)
    split_bars_by_validity(
        read_table(spark, data_dir, "minute_bars"), warehouse.bars, invalid_bars
    )
    return invalid_bars.read().select(
        *BAR_KEY, explode("violations").alias("violation")
    )


def reconcile_bars(
    spark: SparkSession, data_dir: str, *, since: datetime = RETENTION_START
) -> DataFrame:
    """Reconcile the stored bars against bars recomputed from the ticks.

    Shows whether a repair is needed. Returns one row per symbol and minute from ``since`` onward, marked
    'match', 'differs', 'missing' or 'orphan'. Tick history before ``since`` is no longer complete.
    """
    in_scope = col("window_start") >= since
    ticks = read_after(spark, data_dir, "price_ticks", since - MICROSECOND).where(
        col("event_time") >= since
    )
    stored_bars = read_after(spark, data_dir, "minute_bars", since - MICROSECOND)
    return reconcile(
        stored_bars.where(in_scope), build_time_bars(ticks).where(in_scope)
    )


def merge_log_into_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire log, inserting only the ticks missing from the tick table.

    Use to recover from a lost checkpoint. Ticks are matched on symbol, price, source and event time,
    taking duplicate counts into account. Returns the inserted ticks.
    """
    ticks = Warehouse.scratch(spark).ticks
    ticks.append(read_table(spark, data_dir, "price_ticks"))
    inserted_ticks = merge_log(read_table(spark, data_dir, "tick_messages"), ticks)
    return inserted_ticks.select(
        "log_partition", "log_offset", "symbol", "price", "source", "event_time"
    )


def dedupe_stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tick table without the duplicates caused by resends and replays.

    Duplicates bias every average toward their price. For each symbol, price, source and event time,
    the first stored tick is kept, and ``n_copies`` records the number of occurrences.
    """
    deduplicated_table = Warehouse.scratch(spark).table("price_ticks", DISTINCT_TICKS)
    write_deduplicated_ticks(
        read_table(spark, data_dir, "price_ticks"), deduplicated_table
    )
    return deduplicated_table.read().drop("ingest_ts", "log_partition", "log_offset")


def archive_old_ticks(
    spark: SparkSession, data_dir: str, *, before: datetime = MIDNIGHT
) -> DataFrame:
    """Archive completed days from the tick table to the lake, and count the resulting rows in each.

    This keeps the tick table small. Only ticks missing from the lake are inserted, and ticks are deleted
    from the table only after that write. Returns one row per day and symbol.
    """
    warehouse = Warehouse.scratch(spark)
    ticks, lake = warehouse.ticks, warehouse.lake
    ticks.append(read_table(spark, data_dir, "price_ticks"))
    compact(read_table(spark, data_dir, "lake_ticks").drop("dt"), lake)
    inserted_ticks = archive(ticks, lake, before)

    def tag_with_store(df: DataFrame, store: str) -> DataFrame:
        return df.select(
            utc_date("event_time").alias("dt"), "symbol", lit(store).alias("store")
        )

    return (
        tag_with_store(lake.read(), "lake")
        .union(tag_with_store(ticks.read(), "table"))
        .union(tag_with_store(inserted_ticks, "gained"))
        .groupBy("dt", "symbol")
        .agg(
            expr("count_if(store = 'lake') AS lake_rows"),
            expr("count_if(store = 'table') AS table_rows"),
            expr("count_if(store = 'gained') AS rows_added"),
        )
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into time-sorted files per day and symbol, and return statistics per partition.

    The stream adds a small file per symbol every minute, so file-open overhead soon dominates reads.
    Each partition gets one file per million rows, and the data is unchanged.
    """
    lake = Warehouse.scratch(spark).lake
    compact(read_table(spark, data_dir, "lake_ticks"), lake)
    by_partition = lake.read_with_files().groupBy("dt", "symbol")
    return by_partition.agg(
        count("*").alias("n_ticks"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count_distinct("file").alias("n_files"),
    )


def read_lake_range(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] = LAKE_QUERY_SYMBOLS,
    after: datetime = LAKE_QUERY_AFTER,
) -> DataFrame:
    """Write the partitioned lake, then compute hourly prices for ``symbols`` using partition pruning.

    Use this pattern for historical queries: read cost scales with the requested symbols and days, not
    the size of the lake.
    """
    lake = Warehouse.scratch(spark).lake
    compact(read_table(spark, data_dir, "lake_ticks").drop("dt"), lake)
    return build_time_bars(lake.read_symbols(symbols, after), HOUR).selectExpr(
        "symbol",
        "window_start AS hour_start",
        "n_ticks",
        "avg_price",
        "min_price",
        "max_price",
    )


def reconcile_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tick table against the lake, per symbol and hour.

    Both ingest the same log, so where their time ranges overlap every tick should be in both. Ticks are
    matched on symbol, price, source and event time, taking duplicate counts into account.
    """
    lake = read_table(spark, data_dir, "lake_ticks")
    return copies.reconcile_lake(read_table(spark, data_dir, "price_ticks"), lake)
