"""Data quality checks for issues not caught at ingest: gaps, spikes, bad timestamps and unlisted symbols."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    struct,
    unix_millis,
    unix_seconds,
    when,
)

from tickflow.functions.prices import is_valid_price
from tickflow.functions.symbols import normal_form
from tickflow.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    interval_index,
    interval_start,
    seconds_between,
)
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import RunningAggregate, with_running_aggregates
from tickflow.operators.summaries import summarize
from tickflow.sources.scratch import materialize

# A feed is one symbol from one source.
FEED_KEY = ["symbol", "source"]


def find_feed_gaps(ticks: DataFrame, longer_than: timedelta = MINUTE) -> DataFrame:
    """Return the gaps between a symbol's consecutive ticks that exceed ``longer_than``.

    Such a gap cannot fit inside an interval of that length, so only the first and last tick of each
    interval need to be sorted.
    """
    with_previous = with_running_aggregates(
        summarize(
            ticks, "symbol", interval_start("event_time", longer_than).alias("step")
        ),
        keys=["symbol"],
        order=["step"],
        slice_by=interval_index("step", DAY),
        previous=RunningAggregate(F.max, struct("first", "last"), exclusive=True),
    )
    return with_previous.select(
        "symbol",
        col("previous.last.event_time").alias("gap_start"),
        col("first.event_time").alias("gap_end"),
        seconds_between("previous.last.event_time", "first.event_time").alias(
            "gap_seconds"
        ),
        col("previous.last.price").alias("price_before"),
        col("first.price").alias("price_after"),
    ).where(col("gap_seconds") > longer_than.total_seconds())


def price_spikes(
    ticks: DataFrame,
    width: timedelta = 5 * MINUTE,
    tolerance: float = 0.02,
    min_prices: int = 3,
) -> DataFrame:
    """Return ticks whose price is invalid or deviates from the interval median by more than ``tolerance``.

    An interval whose prices are all within the tolerance of each other cannot contain a spike, so
    exact medians are computed only for the remaining intervals.
    """
    group_keys = ["symbol", "interval_no"]
    ticks = ticks.select(
        "tick_id",
        "symbol",
        "event_time",
        "price",
        interval_index("event_time", width).alias("interval_no"),
        when(is_valid_price("price"), col("price")).alias("usable"),
    )
    has_wide_range = F.max("usable") - F.min("usable") > tolerance * F.min("usable")
    candidate_groups = (
        ticks.groupBy(*group_keys)
        .agg(
            count("usable").alias("n_usable"),
            count("*").alias("n_all"),
            has_wide_range.alias("is_wide"),
        )
        .where("is_wide OR n_usable < n_all")
        .select(*group_keys, "n_usable")
    )
    candidates = materialize(
        lookup_join(ticks, candidate_groups, group_keys, "tick_id")
    )
    median = col("median_price")
    is_spike = (col("n_usable") >= min_prices) & (
        F.abs(col("usable") - median) > tolerance * median
    )
    return (
        lookup_join(
            candidates,
            _compute_exact_medians(candidates, group_keys),
            group_keys,
            "tick_id",
            "left",
        )
        .where(isnull("usable") | is_spike)
        .selectExpr(
            "tick_id",
            "symbol",
            "event_time",
            "price",
            "median_price",
            "if(usable IS NULL, 'unusable', 'spike') AS reason",
        )
    )


def _compute_exact_medians(ticks: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute medians from cumulative counts per distinct price, slicing larger groups more finely."""
    cumulative_counts = with_running_aggregates(
        ticks.where("usable IS NOT NULL")
        .groupBy(*group_keys, "n_usable", "usable")
        .count(),
        keys=group_keys,
        order=["usable"],
        slice_by=expr("floor(ln(usable) * 10 * sqrt(n_usable))"),
        up_to=RunningAggregate(F.sum, "count"),
    )
    return (
        cumulative_counts.where(
            "2 * up_to >= n_usable AND 2 * (up_to - count) <= n_usable"
        )
        .groupBy(*group_keys)
        .agg(expr("min(usable) / 2 + max(usable) / 2 AS median_price"))
    )


def summarize_misdated_ticks(
    ticks: DataFrame, max_ahead: timedelta = 5 * SECOND, max_behind: timedelta = DAY
) -> DataFrame:
    """Summarize ticks whose event time is inconsistent with their load time, by source and ``problem``.

    'clock_ahead' ticks are dated after they were stored, and close every symbol's bars too early.
    'seconds_for_millis' ticks fall in 1970 but are plausible when read as epoch seconds. Any other
    tick dated more than ``max_behind`` before its load time is 'too_old'.
    """
    delay = seconds_between("event_time", "processed_at")
    delay_if_seconds = unix_seconds("processed_at") - unix_millis("event_time")
    problem = (
        when(delay < 0, "clock_ahead")
        .when(
            F.abs(delay_if_seconds) <= max_behind.total_seconds(), "seconds_for_millis"
        )
        .otherwise("too_old")
    )
    return (
        ticks.where(
            ~delay.between(-max_ahead.total_seconds(), max_behind.total_seconds())
        )
        .groupBy("source", problem.alias("problem"))
        .agg(
            count("*").alias("n_ticks"),
            count_distinct("symbol").alias("n_symbols"),
            F.min("processed_at").alias("first_seen"),
            F.max("processed_at").alias("last_seen"),
            F.min("tick_id").alias("first_tick_id"),
        )
    )


def find_unlisted_symbols(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return stored symbols missing from ``pairs``, each with the listed symbol it normalizes to, if any."""
    symbol_stats = ticks.groupBy("symbol").agg(
        count("*").alias("n_ticks"), F.max("event_time").alias("last_time")
    )
    listed = pairs.selectExpr("symbol AS listed_symbol")
    unlisted = symbol_stats.join(pairs, "symbol", "left_anti")
    return unlisted.join(listed, normal_form("symbol") == col("listed_symbol"), "left")
