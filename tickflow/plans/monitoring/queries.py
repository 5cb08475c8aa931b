"""Queries that monitor feed availability, freshness and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import feed_quality, freshness, frozen, sketches, venues
from tickflow.plans.defaults import AS_OF, RETENTION_START
from tickflow.sources.warehouse import read_table


def freshness_check(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the tick count for the last five minutes and the latest tick time.

    This query only reports. Schedulers that need a failure on stale data should call
    ``jobs.health.check_freshness``, exposed as the ``check-freshness`` command.
    """
    return freshness.compute_freshness(
        read_table(spark, data_dir, "price_ticks"), as_of
    )


def freshness_history(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = RETENTION_START,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the five-minute health check over a past period.

    Shows when the alert would have fired and for how many consecutive checks. Each check uses only the
    ticks loaded by that time.
    """
    return freshness.compute_freshness_history(
        read_table(spark, data_dir, "price_ticks"), since, as_of
    )


def feed_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = RETENTION_START,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Find periods with no writes to the tick table, and attribute each to the feed or to storage.

    The health check cannot distinguish these causes, but they have different owners. One row per run of
    consecutive minutes: 'feed_down' means prices were lost, 'storage_stalled' that they were only delayed.
    """
    return freshness.find_outages(
        read_table(spark, data_dir, "price_ticks"), since, as_of
    )


def stale_symbols(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify freshness per watched symbol, since one active symbol masks stale ones in the overall check.

    A symbol is 'fresh' if it has a tick in the last five minutes, 'never' if it has no ticks, and
    'stale' otherwise.
    """
    producers = read_table(spark, data_dir, "producers")
    return freshness.classify_symbol_freshness(
        producers, read_table(spark, data_dir, "price_ticks"), as_of
    )


def stale_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboard requests that showed a stale or missing price, to identify users affected by an outage.

    One row per request made five minutes or more after the symbol's last tick was loaded.
    ``age_seconds`` is null if no tick had been loaded yet.
    """
    requests = read_table(spark, data_dir, "dashboard_views")
    return freshness.find_stale_views(
        requests, read_table(spark, data_dir, "price_ticks")
    )


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's hourly volume, errors and price deviation, to assess its reliability.

    A tick is late if its load latency exceeds one minute. Deviation is measured against
    ``consolidated_prices``, only for minutes that another source also quoted.
    """
    return venues.build_source_scorecard(read_table(spark, data_dir, "price_ticks"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one minute between a symbol's ticks.

    One row per gap, with the prices before and after it to show how much movement was missed.
    """
    return feed_quality.find_feed_gaps(read_table(spark, data_dir, "price_ticks"))


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds that appear fresh but repeat the same price for five minutes or more.

    A venue that serves a cached response passes every freshness check. One row per run for each symbol
    and source; a gap of more than one minute ends a run.
    """
    return frozen.find_frozen_prices(read_table(spark, data_dir, "price_ticks"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid prices and outliers relative to the median of their five-minute window.

    Ingest accepts any number, and one bad price corrupts a bar. A tick is 'unusable' unless its price is
    finite and positive, and a 'spike' if it deviates by over 2% from the median of at least three prices.
    """
    return feed_quality.price_spikes(read_table(spark, data_dir, "price_ticks"))


def misdated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources send implausible timestamps (e.g. seconds instead of milliseconds) and since when.

    These ticks land in the wrong bars and lake partitions, and future-dated ones close every bar
    early. ``first_tick_id`` identifies a sample tick for debugging.
    """
    return feed_quality.summarize_misdated_ticks(
        read_table(spark, data_dir, "price_ticks")
    )


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored symbols that aren't listed pairs, and the listed symbols they normalize to.

    A symbol with the wrong case or extra whitespace becomes a separate series. ``listed_symbol`` is null
    if the trimmed, upper-cased symbol matches no listed pair.
    """
    pairs = read_table(spark, data_dir, "trading_pairs")
    return feed_quality.find_unlisted_symbols(
        read_table(spark, data_dir, "price_ticks"), pairs
    )


def approx_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latency from quote to stored tick, per five-minute window.

    Rising percentiles reveal ingest lag before the health check fails. Windows are based on load
    time. Count and maximum are exact, and percentiles have a rank error of at most 0.1%.
    """
    return sketches.estimate_load_latency(read_table(spark, data_dir, "price_ticks"))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tick and symbol counts across the lake and the tick table.

    The difference from ``n_rows`` is due to duplicates and overlap between the two stores. One row per
    UTC day and one for 'all', each typically accurate to within 1%.
    """
    lake_ticks = read_table(spark, data_dir, "lake_ticks")
    table_ticks = read_table(spark, data_dir, "price_ticks")
    return sketches.estimate_distinct_ticks(
        lake_ticks.unionByName(table_ticks, allowMissingColumns=True)
    )
