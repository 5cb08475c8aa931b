"""Queries that resample per-symbol price series and compute technical indicators."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow.functions.times import MICROSECOND
from tickflow.operators import backtest, bars, drawdown, indicators, sketches
from tickflow.plans.defaults import RETENTION_START
from tickflow.sources.warehouse import read_table, read_ticks_after


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars from the stored ticks.

    Returns the first, highest, lowest and last valid price per symbol and minute. The bar table doesn't
    store true OHLC values.
    """
    return bars.ohlc_bars(read_table(spark, data_dir, "price_ticks"))


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored minute bars into five-minute, hourly and daily bars.

    Intended for charts over long ranges. Means are weighted by tick count, and bars without ticks or
    finite prices are excluded.
    """
    return bars.roll_up(read_table(spark, data_dir, "minute_bars"))


def daily_summary(
    spark: SparkSession, data_dir: str, *, table_from: datetime = RETENTION_START
) -> DataFrame:
    """Summarize daily prices over the full history, combining the lake and the tick table.

    The two stores overlap, so the lake is used before ``table_from`` and the table from then on. One
    candle per symbol and UTC day, with the change from the previous day if that day had ticks.
    """
    is_recent = col("event_time") >= table_from
    archived_ticks = read_table(spark, data_dir, "lake_ticks").where(~is_recent)
    recent_ticks = read_ticks_after(spark, data_dir, table_from - MICROSECOND)
    return bars.daily_summary(
        archived_ticks.unionByName(recent_ticks, allowMissingColumns=True)
    )


def fill_bar_gaps(
    spark: SparkSession, data_dir: str, *, max_age_minutes: int = 60
) -> DataFrame:
    """Forward-fill gaps in the minute series with the last price, for up to ``max_age_minutes``.

    Intended for tools that cannot handle missing minutes. ``age_minutes`` is 0 for an observed bar. No
    rows are generated after a symbol's last bar.
    """
    return bars.fill_gaps(read_table(spark, data_dir, "minute_bars"), max_age_minutes)


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP).

    Unlike a simple mean, it isn't skewed by bursts or duplicates. A price applies until the next tick,
    for at most five minutes; ``covered_seconds`` is how much of the hour had a price.
    """
    return indicators.compute_time_weighted_price(
        read_table(spark, data_dir, "price_ticks")
    )


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-minute moving average with bands at two standard deviations (Bollinger Bands).

    A chart overlay with one row per priced bar. The window is time-based rather than row-based, so
    ``n_bars`` is lower after a gap.
    """
    return indicators.moving_average_bands(read_table(spark, data_dir, "minute_bars"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) and their trend signal.

    The EMAs span 12 and 26 bars and ignore gaps. The trend is 'flat' while they are within 0.01% of
    each other. No row depends on later bars.
    """
    return indicators.compute_exponential_averages(
        read_table(spark, data_dir, "minute_bars")
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI).

    RSI is the upward share of recent movement, from 0 to 100, used to spot overbought and oversold prices.
    It starts at a symbol's 15th bar and is null while the price has not moved.
    """
    return indicators.relative_strength(read_table(spark, data_dir, "minute_bars"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility from one-minute returns.

    This is the square root of the sum of squared log returns, not annualized, so it is comparable across
    price levels. Returns never span a missing minute.
    """
    return indicators.realized_volatility(read_table(spark, data_dir, "minute_bars"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered.

    This is the worst peak-to-trough loss at tick level. Spikes are included, so check extreme results
    against ``price_spikes``.
    """
    return drawdown.compute_max_drawdown(read_table(spark, data_dir, "price_ticks"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price percentiles from the lake, for chart ranges that are robust to spikes.

    One row per symbol and UTC day. Each percentile is an observed price, with a rank error of at most 0.2%.
    """
    return sketches.estimate_price_quantiles(read_table(spark, data_dir, "lake_ticks"))


def backtest_trend_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying on the dashboard's rising signal and selling on its falling signal.

    One row per symbol over its full bar history, excluding fees. The signal outperforms buy-and-hold
    where ``strategy_growth`` exceeds ``hold_growth``.
    """
    return backtest.backtest_trend(read_table(spark, data_dir, "minute_bars"))
