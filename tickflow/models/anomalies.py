"""Minute-level anomaly detection against per-feed baselines.

A feed is a symbol from one source. Its baseline for each signal is the median and the interdecile
range, both of which are robust to outliers. For feeds with little history, the baseline is shrunk
towards the pooled baseline of all feeds.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickflow.functions.prices import is_valid_price
from tickflow.functions.times import (
    DAY,
    MINUTE,
    interval_index,
    interval_start,
    seconds_between,
)
from tickflow.operators.feed_quality import FEED_KEY
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import RunningAggregate, with_running_aggregates
from tickflow.sources.scratch import materialize


class _Signal(NamedTuple):
    """A monitored metric, with anomaly reasons for high and, optionally, low values.

    ``min_spread`` is a lower bound on the spread, so small changes in a constant feed are not flagged.
    """

    value: str
    min_spread: float
    too_high: str
    too_low: str | None = None


_SIGNALS = {
    "rate": _Signal("ln(n_ticks + 2)", 0.2, too_high="tick_burst", too_low="few_ticks"),
    "silence": _Signal("ln(silence_seconds + 10)", 0.3, too_high="silence"),
    "delay": _Signal(
        "asinh(delay_seconds / 10)", 0.3, too_high="late_load", too_low="clock_ahead"
    ),
    "swing": _Signal(
        "ln(price_swing + 1e-4)", 0.4, too_high="price_swing", too_low="frozen_price"
    ),
    "unusable": _Signal("sign(n_unusable)", 0.2, too_high="unusable_price"),
}

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563

# A gap produces one row per minute up to this limit, then a single row for the remainder.
_MAX_SILENCE_ROWS = 60


def aggregate_feed_minutes(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate ticks by feed and minute, adding rows for gaps up to ``as_of``.

    ``silence_seconds`` runs from the previous tick to the minute's first tick, or ``window_end`` if it has none.
    ``price_swing`` is the log of the high/low price ratio, including the previous active minute's mean price.
    """
    valid_price = when(is_valid_price("price"), col("price"))
    minutes = ticks.groupBy(
        *FEED_KEY, interval_start("event_time", MINUTE).alias("window_start")
    ).agg(
        count("*").alias("n_ticks"),
        count_if(valid_price.isNull()).alias("n_unusable"),
        avg(seconds_between("event_time", "processed_at")).alias("delay_seconds"),
        F.min("event_time").alias("first_time"),
        struct(
            F.max("event_time").alias("time"), avg(valid_price).alias("price")
        ).alias("ending"),
        F.min(valid_price).alias("low"),
        F.max(valid_price).alias("high"),
    )
    active_minutes = materialize(
        with_running_aggregates(
            materialize(minutes),
            keys=FEED_KEY,
            order=["window_start"],
            slice_by=interval_index("window_start", DAY),
            previous=RunningAggregate(F.max, "ending", exclusive=True),
            resumed_at=RunningAggregate(
                F.min, "window_start", ahead=True, exclusive=True
            ),
        )
    )
    return active_minutes.select(
        *FEED_KEY,
        "window_start",
        (col("window_start") + MINUTE).alias("window_end"),
        "n_ticks",
        "n_unusable",
        "delay_seconds",
        seconds_between("previous.time", "first_time").alias("silence_seconds"),
        expr(
            "ln(greatest(high, previous.price) / least(low, previous.price)) AS price_swing"
        ),
    ).unionByName(
        _generate_silent_minutes(active_minutes, as_of), allowMissingColumns=True
    )


def _generate_silent_minutes(active_minutes: DataFrame, as_of: datetime) -> DataFrame:
    """Generate gap rows for the full minutes after each active minute, until the feed resumes or ``as_of``."""
    gap_end = least("resumed_at", interval_start(lit(as_of), MINUTE))
    n_gap_minutes = (
        interval_index(gap_end, MINUTE) - interval_index("window_start", MINUTE) - 1
    )
    start = timestamp_seconds(unix_seconds("window_start") + 60 * col("nth"))
    end = when(col("nth") > _MAX_SILENCE_ROWS, gap_end).otherwise(start + MINUTE)
    return (
        active_minutes.where(n_gap_minutes > 0)
        .withColumn(
            "nth",
            explode(sequence(lit(1), least(n_gap_minutes, lit(_MAX_SILENCE_ROWS + 1)))),
        )
        .select(
            *FEED_KEY,
            start.alias("window_start"),
            end.alias("window_end"),
            lit(0).alias("n_ticks"),
            lit(0).alias("n_unusable"),
            seconds_between("ending.time", end).alias("silence_seconds"),
        )
    )


def fit_baselines(minutes: DataFrame, warmup_minutes: int = 10) -> DataFrame:
    """Compute each signal's 10th, 50th and 90th percentiles per ``feed``, over minutes with ticks.

    Estimates are shrunk towards the pooled percentiles until a feed has ``warmup_minutes`` observations.
    """
    signals = minutes.where("n_ticks > 0").selectExpr(
        *FEED_KEY, *[f"{signal.value} AS {name}" for name, signal in _SIGNALS.items()]
    )
    deciles = {name: percentile_approx(name, [0.1, 0.5, 0.9], 200) for name in _SIGNALS}
    pooled = signals.agg(
        *[value.alias(name) for name, value in deciles.items()]
    ).first()

    def apply_shrinkage(name: str) -> Column:
        weight = least(count(name) / warmup_minutes, lit(1))
        prior = pooled[name] or [0.0] * 3
        feed_deciles = coalesce(deciles[name], lit(prior))
        return array(
            *[
                weight * feed_deciles[i] + (1 - weight) * value
                for i, value in enumerate(prior)
            ]
        ).alias(name)

    return signals.groupBy(struct(*FEED_KEY).alias("feed")).agg(
        *map(apply_shrinkage, _SIGNALS)
    )


def score_minutes(
    minutes: DataFrame, baselines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Add ``score``, the largest robust z-score, and flag rows above ``threshold`` with a ``reason``.

    A row without ticks is anomalous if the feed normally ticks more often, and its reason is "silence".
    """
    score_exprs = []
    for name, signal in _SIGNALS.items():
        spread = f"greatest(({name}[2] - {name}[0]) / {_INTERDECILE_RANGE_SIGMAS}, {signal.min_spread})"
        for sign, reason in (("+", signal.too_high), ("-", signal.too_low)):
            if reason is not None:
                z_score = f"{sign}({signal.value} - {name}[1]) / {spread}"
                score_exprs.append(f"struct({z_score} AS size, '{reason}' AS reason)")
    keyed_minutes = minutes.withColumn("feed", struct(*FEED_KEY))
    is_anomaly = coalesce(col("worst.size") > threshold, lit(False))
    return (
        lookup_join(keyed_minutes, baselines, ["feed"], "window_start", "left")
        .selectExpr(*minutes.columns, f"greatest({', '.join(score_exprs)}) AS worst")
        .select(
            *minutes.columns,
            col("worst.size").alias("score"),
            is_anomaly.alias("is_anomaly"),
            when(is_anomaly, expr("if(n_ticks = 0, 'silence', worst.reason)")).alias(
                "reason"
            ),
        )
    )
