"""Technical indicators per symbol: moving averages, bands, relative strength and volatility."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    expr,
    lit,
    max_by,
    stddev_pop,
    struct,
    unix_micros,
    when,
)

from tickflow.functions.prices import is_valid_price
from tickflow.functions.times import (
    DAY,
    HOUR,
    HOUR_MICROS,
    MICROSECOND,
    MINUTE,
    interval_index,
    interval_start,
)
from tickflow.operators.bars import BAR_KEY, select_priced_bars
from tickflow.operators.returns import compute_minute_returns
from tickflow.operators.series import (
    RunningAggregate,
    with_overlap,
    with_running_aggregates,
)

# Both are natural logarithms: the maximum scale factor of a term within a block of a decayed sum,
# and the decay beyond which even the largest double falls below the smallest.
_MAX_GROWTH = 150
_DOUBLE_LOG_RANGE = 1455


def moving_average_bands(
    bars: DataFrame, span: timedelta = 30 * MINUTE, n_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average and Bollinger bands over the trailing ``span`` for each priced bar."""
    trailing_window = (
        Window.partitionBy("symbol", "slice")
        .orderBy(unix_micros("window_start"))
        .rangeBetween(1 - span // MICROSECOND, 0)
    )
    mean = col("moving_avg")
    band_offset = n_stddevs * col("deviation")
    return (
        with_overlap(
            select_priced_bars(bars), "window_start", width=12 * span, reach=span
        )
        .withColumns(
            {
                "n_bars": count("*").over(trailing_window),
                "moving_avg": avg("avg_price").over(trailing_window),
                "deviation": stddev_pop("avg_price").over(trailing_window),
            }
        )
        .where("is_own")
        .select(
            *BAR_KEY,
            "avg_price",
            "n_bars",
            mean,
            (mean - band_offset).alias("lower_band"),
            (mean + band_offset).alias("upper_band"),
        )
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute the root sum of squared returns and the largest absolute return per symbol and hour."""
    return (
        compute_minute_returns(bars)
        .groupBy("symbol", interval_start("window_start", HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS n_returns"),
            expr("sqrt(sum(log_return * log_return)) AS volatility"),
            expr("max(abs(log_return)) AS largest_move"),
        )
    )


def _number_bars(bars: DataFrame) -> DataFrame:
    """Return priced bars with a 1-based ``bar_no`` per symbol and the ``previous`` bar, regardless of its age."""
    return with_running_aggregates(
        select_priced_bars(bars),
        keys=["symbol"],
        order=["window_start"],
        slice_by=interval_index("window_start", 6 * HOUR),
        bar_no=RunningAggregate(F.sum, lit(1)),
        previous=RunningAggregate(
            F.max, struct("window_start", "avg_price"), exclusive=True
        ),
    )


def _with_decayed_sums(df: DataFrame, **decays: float) -> DataFrame:
    """Replace each named column x with its exponentially decayed sum, s[i] = decay * s[i - 1] + x[i].

    Within a block of bars the recurrence unrolls into a running sum of x / decay**i. Each block is
    seeded with the decayed totals of earlier blocks, looking back until they underflow to zero.
    """
    block_size = max(1, int(_MAX_GROWTH / -math.log(min(decays.values()))))
    lookback_blocks = math.ceil(
        _DOUBLE_LOG_RANGE / (-math.log(max(decays.values())) * block_size)
    )
    offset = expr(f"(bar_no - 1) % {block_size}")
    scaled = df.withColumn("block", expr(f"(bar_no - 1) div {block_size}")).withColumns(
        {name: col(name) / F.pow(lit(decay), offset) for name, decay in decays.items()}
    )

    block_totals = scaled.groupBy("symbol", "block").agg(
        *[F.sum(name).alias(name) for name in decays]
    )
    lookback_window = f"PARTITION BY symbol ORDER BY block ROWS BETWEEN {lookback_blocks} PRECEDING AND 1 PRECEDING"
    block_seeds = block_totals.withColumns(
        {
            name: expr(
                f"aggregate(collect_list({name}) OVER ({lookback_window}), 0D,"
                f" (carry, total) -> (carry + total) * {decay**block_size!r}D)"
            )
            for name, decay in decays.items()
        }
    )

    block_window = Window.partitionBy("symbol", "block").orderBy(
        asc_nulls_first("bar_no")
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    sums = {
        name: F.sum(name).over(running_window) * F.pow(lit(decay), offset)
        for name, decay in decays.items()
    }
    seeded = scaled.unionByName(block_seeds, allowMissingColumns=True)
    return seeded.withColumns(sums).where("bar_no IS NOT NULL").drop("block")


def compute_exponential_averages(
    bars: DataFrame, fast_span: int = 12, slow_span: int = 26, dead_band: float = 0.0001
) -> DataFrame:
    """Compute fast and slow exponential moving averages over each symbol's full history, and the trend."""
    weights = {"fast_avg": 2 / (fast_span + 1), "slow_avg": 2 / (slow_span + 1)}
    terms = {
        name: expr(f"if(bar_no = 1, 1, {weight!r}D) * avg_price")
        for name, weight in weights.items()
    }
    averages = _with_decayed_sums(
        _number_bars(bars).withColumns(terms),
        **{name: 1 - weight for name, weight in weights.items()},
    )
    fast, slow = col("fast_avg"), col("slow_avg")
    trend = when(fast > slow * (1 + dead_band), "up").when(
        fast < slow * (1 - dead_band), "down"
    )
    return averages.select(*BAR_KEY, fast, slow, trend.otherwise("flat").alias("trend"))


def relative_strength(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index, starting once ``period`` price changes are available."""
    decay = (period - 1) / period
    first_bar = period + 1
    # Scale up the initial changes to cancel their remaining decay, so the seed is a simple average.
    weight = f"pow({decay!r}D, least(bar_no - {first_bar}, 0)) / {period:d}"
    changes = _number_bars(bars).selectExpr(
        *BAR_KEY,
        "bar_no",
        f"greatest(avg_price - previous.avg_price, 0) * {weight} AS gain",
        f"greatest(previous.avg_price - avg_price, 0) * {weight} AS loss",
    )
    return (
        _with_decayed_sums(changes, gain=decay, loss=decay)
        .where(f"bar_no >= {first_bar}")
        .selectExpr(*BAR_KEY, "100 * try_divide(gain, gain + loss) AS strength")
    )


def compute_time_weighted_price(
    ticks: DataFrame, max_hold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute hourly average prices, weighted by the time until the next tick, capped at ``max_hold``.

    Hold durations are pre-aggregated per minute. Only a minute's last price can carry over into
    another minute or hour, and that carry-over is computed from the per-minute summaries.
    """
    if max_hold > HOUR:
        raise ValueError("a price can be held for at most an hour")
    max_hold_micros = max_hold // MICROSECOND
    deduplicated = (
        ticks.where(is_valid_price("price"))
        .groupBy("symbol", "event_time")
        .agg(max_by("price", "tick_id").alias("price"))
        .withColumns(
            {
                "at": unix_micros("event_time"),
                "minute": interval_start("event_time", MINUTE),
            }
        )
    )
    minute_summaries = (
        deduplicated.selectExpr(
            "*", "lead(at) OVER (PARTITION BY symbol, minute ORDER BY at) - at AS wait"
        )
        .selectExpr("*", f"least(coalesce(wait, 0), {max_hold_micros}) AS hold")
        .groupBy("symbol", "minute")
        .agg(
            expr("sum(hold) AS inner_hold"),
            expr("sum(hold * price) AS inner_value"),
            expr("min(at) AS first_at"),
            expr("max(at) AS last_at"),
            expr("max_by(price, at) AS last_price"),
        )
    )
    next_tick_time = "lead(first_at) OVER (PARTITION BY symbol, slice ORDER BY minute)"
    hourly_contributions = (
        with_overlap(minute_summaries, "minute", DAY, reach=-(max_hold + MINUTE))
        .selectExpr(
            "*", f"least({next_tick_time} - last_at, {max_hold_micros}) AS last_hold"
        )
        .where("is_own")
        .withColumn("hour", interval_index("minute", HOUR))
        .selectExpr(
            "*", f"least(last_hold, (hour + 1) * {HOUR_MICROS} - last_at) AS this_hour"
        )
        .selectExpr(
            "symbol",
            """stack(2, hour, inner_hold + this_hour, inner_value + this_hour * last_price,
                        hour + 1, last_hold - this_hour, (last_hold - this_hour) * last_price)
               AS (hour, hold, value)""",
        )
    )
    return (
        hourly_contributions.where("hold > 0")
        .groupBy("symbol", expr("timestamp_seconds(hour * 3600) AS hour_start"))
        .agg(
            expr("sum(hold) / 1e6 AS covered_seconds"),
            expr("sum(value) / sum(hold) AS weighted_price"),
        )
    )
