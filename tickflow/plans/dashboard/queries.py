"""Queries for current and point-in-time dashboard data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.dashboard import Feed, summarize_panels, refresh
from tickflow.operators import views
from tickflow.plans.defaults import AS_OF, LEAD_SYMBOL
from tickflow.sources.scratch import new_scratch_path
from tickflow.sources.warehouse import read_table, read_ticks_after


def tiles_at_view_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and percent change as of each past dashboard request.

    Reconstructs what the tile should have shown. One row per view, based on all ticks with an event time
    up to the view, including those loaded later; ``stale_views`` uses load time instead.
    """
    requests = read_table(spark, data_dir, "dashboard_views")
    return views.get_tiles_at_view_time(
        requests, read_table(spark, data_dir, "price_ticks")
    )


def ranges_at_view_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, range and mean of the prices in each past request's lookback.

    One row per view, based on the valid prices after the lookback start, up to and including the view
    time. A view with no valid prices has a count of 0.
    """
    requests = read_table(spark, data_dir, "dashboard_views")
    return views.get_ranges_at_view_time(
        requests, read_table(spark, data_dir, "price_ticks")
    )


def candles_at_view_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candle panel for each past request: its symbol's latest 30 bars at view time.

    Bars qualify if they ended at least 30 seconds before the view, with no age limit. For a single
    request, call ``recent_candles`` and ``recent_bar_report`` with its symbol.
    """
    requests = read_table(spark, data_dir, "dashboard_views")
    bars = read_table(spark, data_dir, "minute_bars")
    return views.candles_at_view_time(requests, bars)
