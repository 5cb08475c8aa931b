"""Measure how different watermark delays for late ticks would affect the bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    unix_seconds,
)

from tickflow.operators.joins import lookup_join
from tickflow.operators.messages import clean_ticks
from tickflow.operators.series import (
    RunningAggregate,
    serial_slice,
    with_running_aggregates,
)
from tickflow.sources.scratch import materialize


def compute_late_tick_loss(
    messages: DataFrame, waits_seconds: Sequence[int] = (0, 10, 30, 60, 300, 900)
) -> DataFrame:
    """Count the ticks that would arrive after their bar closes, and the bars affected, per watermark delay.

    A one-minute window closes at the same time for all symbols. Close times are computed first, so
    ticks are only compared against them and never sorted by arrival time.
    """
    event_second = unix_seconds("event_time").alias("second")
    arrivals = materialize(
        clean_ticks(messages).select(
            "log_offset", "symbol", event_second, "appended_at"
        )
    )
    with_close_times = lookup_join(
        arrivals.selectExpr("*", "floor(second / 60) AS minute"),
        _compute_window_close_times(arrivals, waits_seconds),
        keys=["minute"],
        spread_by=struct("symbol", "log_offset"),
    )
    bar_counts = with_close_times.groupBy("symbol", "minute").agg(
        count("*").alias("n"),
        *[
            expr(f"count_if(appended_at > closed_{wait:d}) AS lost_{wait:d}")
            for wait in waits_seconds
        ],
    )
    loss_metrics = [
        struct(
            lit(wait).alias("wait_seconds"),
            expr("coalesce(sum(n), 0) AS n_ticks"),
            expr(f"coalesce(sum(lost_{wait}), 0) AS n_lost"),
            expr(f"count_if(lost_{wait} > 0) AS n_bars_hit"),
        )
        for wait in waits_seconds
    ]
    return bar_counts.agg(array(loss_metrics).alias("per_wait")).select(
        inline("per_wait")
    )


def _compute_window_close_times(
    arrivals: DataFrame, waits_seconds: Sequence[int]
) -> DataFrame:
    """Compute ``closed_<wait>`` per ``minute``: the first arrival of a tick at least ``wait`` seconds past its end."""
    close_cols = {wait: f"closed_{wait:d}" for wait in waits_seconds}
    agg_exprs = [
        f"min(appended_at) FILTER (WHERE wait = {wait}) AS {name}"
        for wait, name in close_cols.items()
    ]
    # A tick closes every minute before the one containing its watermark (event time minus the wait).
    watermark_arrivals = (
        arrivals.groupBy("second")
        .agg(F.min("appended_at").alias("appended_at"))
        .withColumn("wait", explode(lit(sorted({0, *waits_seconds}))))
        .groupBy(expr("floor((second - wait) / 60) AS minute"))
        .agg(*map(expr, agg_exprs))
    )
    return with_running_aggregates(
        watermark_arrivals,
        keys=[],
        order=["minute"],
        slice_by=serial_slice("minute"),
        **{
            name: RunningAggregate(F.min, name, ahead=True, exclusive=True)
            for name in close_cols.values()
        },
    )
