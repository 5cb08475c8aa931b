"""Maximum drawdown per symbol.

A running peak over all ticks would shuffle and sort the whole table. Per-minute highs and lows are
enough to prune nearly every minute, so only the ticks in the remaining minutes are sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, struct

from tickflow.functions.prices import is_valid_price
from tickflow.functions.times import DAY, MINUTE, interval_index, interval_start
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import (
    RunningAggregate,
    serial_slice,
    with_running_aggregates,
)
from tickflow.sources.scratch import materialize

# Prevents rounding error from pruning a candidate minute.
_ROUNDING_MARGIN = 1e-12


def compute_max_drawdown(ticks: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown in percent, its peak and trough, and when it first regained the peak."""
    ticks = ticks.where(is_valid_price("price")).withColumn(
        "minute", interval_start("event_time", MINUTE)
    )
    recovery_filter = "trough.drawdown > 0 AND (event_time, tick_id) > (trough.event_time, trough.tick_id)"
    return (
        lookup_join(ticks, _find_troughs(ticks), ["symbol"], "tick_id")
        .where("price >= trough.peak")
        .groupBy("symbol", "trough")
        .agg(
            expr("min(event_time) AS peak_time"),
            expr(f"min(event_time) FILTER (WHERE {recovery_filter}) AS recovered_at"),
        )
        .selectExpr(
            "symbol",
            "trough.drawdown AS drawdown_pct",
            "peak_time",
            "trough.peak AS peak_price",
            "trough.event_time AS trough_time",
            "trough.price AS trough_price",
            "recovered_at",
        )
    )


def _find_troughs(ticks: DataFrame) -> DataFrame:
    """Return each symbol's earliest tick with the maximum drawdown, along with the preceding peak."""
    candidates = lookup_join(
        ticks, _find_candidate_trough_minutes(ticks), ["symbol", "minute"], "tick_id"
    )
    with_peaks = with_running_aggregates(
        materialize(
            candidates.select(
                "symbol", "minute", "event_time", "tick_id", "price", "earlier_peak"
            )
        ),
        keys=["symbol", "minute"],
        order=["event_time", "tick_id"],
        slice_by=struct("event_time", serial_slice("tick_id").alias("part")),
        peak=RunningAggregate(F.max, greatest("price", "earlier_peak")),
    )
    return (
        with_peaks.selectExpr("*", "(peak - price) / peak * 100 AS drawdown")
        .groupBy("symbol")
        .agg(
            expr(
                "min(struct(-drawdown, event_time, tick_id, price, peak, drawdown)) AS trough"
            )
        )
    )


def _find_candidate_trough_minutes(ticks: DataFrame) -> DataFrame:
    """Return the minutes that may contain each symbol's maximum drawdown, each with its preceding peak.

    A minute's low always follows the peak of earlier minutes and may follow its own high, which gives
    lower and upper bounds on its drawdown. A minute is pruned if its upper bound is below another's
    lower bound.
    """
    minute_ranges = ticks.groupBy("symbol", "minute").agg(
        F.max("price").alias("high"), F.min("price").alias("low")
    )
    with_peaks = with_running_aggregates(
        minute_ranges,
        keys=["symbol"],
        order=["minute"],
        slice_by=interval_index("minute", DAY),
        highest=RunningAggregate(F.max, struct("high", "low"), exclusive=True),
    )
    drawdown_bounds = materialize(
        with_peaks.selectExpr(
            "symbol",
            "minute",
            "highest.high AS earlier_peak",
            "1 - low / highest.high AS certain",
            "1 - low / greatest(highest.high, high) AS possible",
        )
    )
    max_lower_bounds = drawdown_bounds.groupBy("symbol").agg(
        expr("greatest(max(certain), 0) AS to_beat")
    )
    return (
        lookup_join(drawdown_bounds, max_lower_bounds, ["symbol"], "minute")
        # Always keep the first minute: it contains the trough of a symbol with no drawdown.
        .where(
            f"earlier_peak IS NULL OR (possible > 0 AND possible >= to_beat - {_ROUNDING_MARGIN})"
        ).select("symbol", "minute", "earlier_peak")
    )
