"""Stateful aggregations over a stream of clean ticks.

A window closes when the watermark (the max event time across all symbols, minus ``wait``) reaches its end.
It is then emitted once, its state is evicted, and late ticks for it are dropped. Every aggregation here
uses partial aggregation before the shuffle, so a hot symbol doesn't overload the task that holds its state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, session_window, struct

from tickflow import schemas
from tickflow.functions.prices import is_valid_price
from tickflow.functions.times import MINUTE, SECOND, format_duration
from tickflow.operators.bars import bar_measures

WATERMARK_DELAY = 30 * SECOND


def build_sortable_tick() -> Column:
    """Return a struct that sorts by event time and log position, so min and max give the first and last tick."""
    return struct("event_time", "log_partition", "log_offset", "price")


def _with_watermark(ticks: DataFrame, wait: timedelta) -> DataFrame:
    return ticks.withWatermark("event_time", format_duration(wait))


def _with_window_bounds(windows: DataFrame) -> DataFrame:
    return windows.selectExpr(
        "*", "window.start AS window_start", "window.end AS window_end"
    )


def build_closed_bars(
    ticks: DataFrame,
    wait: timedelta = WATERMARK_DELAY,
    window_duration: timedelta = MINUTE,
) -> DataFrame:
    """Aggregate ticks into finalized bars per symbol, in the bar table's schema."""
    window = F.window("event_time", format_duration(window_duration))
    bars = _with_watermark(ticks, wait).groupBy("symbol", window).agg(*bar_measures())
    return _with_window_bounds(bars).select(schemas.MINUTE_BARS.names)


def sliding_change(
    ticks: DataFrame,
    span: timedelta = 10 * MINUTE,
    step: timedelta = MINUTE,
    wait: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compute the change and range of valid prices over windows of length ``span`` that slide by ``step``.

    Ticks are pre-aggregated into tumbling windows of ``step``, so only those aggregates are replicated per window.
    """
    if span % step:
        raise ValueError("the span must be a multiple of the step")
    step_aggregates = (
        _with_watermark(ticks.where(is_valid_price("price")), wait)
        .groupBy("symbol", F.window("event_time", format_duration(step)))
        .agg(
            count("*").alias("n"),
            F.min(build_sortable_tick()).alias("first"),
            F.max(build_sortable_tick()).alias("last"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    windows = step_aggregates.groupBy(
        "symbol", F.window("window", format_duration(span), format_duration(step))
    ).agg(
        F.sum("n").alias("n_ticks"),
        F.min("first")["price"].alias("first_price"),
        F.max("last")["price"].alias("last_price"),
        F.min("low").alias("low_price"),
        F.max("high").alias("high_price"),
    )
    return _with_window_bounds(windows).selectExpr(
        "symbol",
        "window_start",
        "window_end",
        *windows.columns[2:],
        "(last_price - first_price) / first_price * 100 AS pct_change",
    )


def source_spread(ticks: DataFrame, wait: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Compute the spread between sources' mean prices for each symbol and minute with two or more named sources."""
    spreads = (
        _with_watermark(
            ticks.where(is_valid_price("price") & (col("source") != "")), wait
        )
        .groupBy("symbol", F.window("event_time", format_duration(MINUTE)), "source")
        .agg(avg("price").alias("mean"))
        .groupBy("symbol", "window")
        .agg(
            count("*").alias("n_sources"),
            F.min("mean").alias("low_mean"),
            F.max("mean").alias("high_mean"),
        )
        .where("n_sources >= 2")
    )
    return _with_window_bounds(spreads).selectExpr(
        "symbol",
        "window_start",
        *spreads.columns[2:],
        "high_mean / low_mean AS spread_ratio",
    )


def ended_sessions(
    ticks: DataFrame, silence: timedelta = 5 * MINUTE, wait: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Sessionize ticks by symbol, emitting each session once an inactivity gap longer than ``silence`` closes it."""
    return (
        _with_watermark(ticks, wait)
        .groupBy("symbol", session_window("event_time", format_duration(silence)))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("n_ticks"),
        )
        .selectExpr(
            "symbol",
            "first_time",
            "last_time",
            "session_window.end AS stale_at",
            "n_ticks",
        )
    )
