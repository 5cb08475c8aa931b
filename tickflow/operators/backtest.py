"""Backtest the dashboard's trend signal against a buy-and-hold baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, struct, unix_micros

from tickflow.functions.times import DAY, MICROSECOND, MINUTE, interval_index
from tickflow.operators.bars import select_priced_bars
from tickflow.operators.series import (
    RunningAggregate,
    with_overlap,
    with_running_aggregates,
)
from tickflow.sources.scratch import materialize


def backtest_trend(bars: DataFrame, lookback: timedelta = 10 * MINUTE) -> DataFrame:
    """Backtest holding each symbol from every rising bar to the next bar, ignoring fees.

    A bar is rising if its mean is at least that of the first bar in its ``lookback`` window. A trade is a
    maximal run of consecutive held steps. Sorting is partitioned by day, so no task processes a symbol's
    full history.
    """
    window_spec = Window.partitionBy("symbol", "slice").orderBy(
        unix_micros("window_start")
    )
    reference_price = first("avg_price").over(
        window_spec.rangeBetween(1 - lookback // MICROSECOND, 0)
    )
    signals = materialize(
        with_overlap(select_priced_bars(bars), "window_start", DAY, lookback)
        .withColumn("rising", col("avg_price") >= reference_price)
        .where("is_own")
        .drop("slice", "is_own")
    )
    window_args = {
        "keys": ["symbol"],
        "order": ["window_start"],
        "slice_by": interval_index("window_start", DAY),
    }
    positions = materialize(
        with_running_aggregates(
            signals,
            **window_args,
            previous=RunningAggregate(
                F.max, struct("window_start", "rising"), exclusive=True
            ),
            next_start=RunningAggregate(
                F.min, "window_start", ahead=True, exclusive=True
            ),
        ).selectExpr(
            "symbol",
            "window_start",
            "avg_price",
            "rising AND next_start IS NOT NULL AS holds",
            "previous.rising <=> true AS held",
        )
    )
    trade_entry = expr("if(holds AND NOT held, struct(window_start, avg_price), NULL)")
    exit_filter = "FILTER (WHERE held AND NOT holds)"
    return (
        with_running_aggregates(
            positions, **window_args, bought=RunningAggregate(F.max, trade_entry)
        )
        .groupBy("symbol")
        .agg(
            expr("count(*) - 1 AS n_steps"),
            expr("count_if(holds) AS n_held"),
            expr(f"count(*) {exit_filter} AS n_trades"),
            expr(f"count_if(avg_price > bought.avg_price) {exit_filter} AS n_wins"),
            expr(
                f"exp(coalesce(sum(ln(avg_price / bought.avg_price)) {exit_filter}, 0)) AS strategy_growth"
            ),
            expr(
                "max_by(avg_price, window_start) / min_by(avg_price, window_start) AS hold_growth"
            ),
        )
    )
