"""Build, validate and resample time bars."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tickflow import schemas
from tickflow.functions.prices import is_finite, is_valid_price, pct_change
from tickflow.functions.times import (
    DAY,
    MINUTE,
    MINUTE_MICROS,
    interval_end,
    interval_index,
    interval_start,
    utc_date,
)
from tickflow.operators.series import RunningAggregate, with_running_aggregates
from tickflow.operators.summaries import summarize

BAR_KEY = ["symbol", "window_start"]
_MEASURES = ["avg_price", "min_price", "max_price", "n_ticks"]

# Relative tolerance for comparing means, since floating-point sums depend on summation order.
MEAN_TOLERANCE = 1e-9


def bar_measures() -> list[Column]:
    """Return a bar's aggregate expressions. NaN propagates to the mean and sorts above every number."""
    return [
        avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        count("*").alias("n_ticks"),
    ]


def build_time_bars(ticks: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute mean, min and max price and tick count per symbol and non-empty, epoch-aligned interval."""
    return (
        ticks.groupBy(
            "symbol", interval_start("event_time", width).alias("window_start")
        )
        .agg(*bar_measures())
        .withColumn("window_end", interval_end("window_start", width))
        .select(schemas.MINUTE_BARS.names)
    )


def ohlc_bars(ticks: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute open, high, low and close from the valid prices of each symbol and interval."""
    window_start = interval_start("event_time", width).alias("window_start")
    return summarize(
        ticks.where(is_valid_price("price")), "symbol", window_start
    ).select(
        *BAR_KEY,
        col("first.price").alias("open_price"),
        col("high").alias("high_price"),
        col("low").alias("low_price"),
        col("last.price").alias("close_price"),
        "n_ticks",
    )


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Build daily OHLC bars with the percentage change from the previous calendar day's close.

    Archived ticks have no id, so timestamp ties are broken by price: lowest for the open, highest for the close.
    """
    daily_bars = (
        ticks.where(is_valid_price("price") & col("event_time").isNotNull())
        .groupBy("symbol", utc_date("event_time").alias("dt"))
        .agg(
            expr("min(struct(event_time, price)).price AS open_price"),
            expr("max(price) AS high_price"),
            expr("min(price) AS low_price"),
            expr("max(struct(event_time, price)).price AS close_price"),
            expr("avg(price) AS avg_price"),
            expr("count(*) AS n_ticks"),
        )
    )
    # With one row per symbol and day, the data is small enough to partition the window by symbol alone.
    prev_day_window = (
        Window.partitionBy("symbol").orderBy(unix_date("dt")).rangeBetween(-1, -1)
    )
    with_prev_close = daily_bars.withColumn(
        "previous", F.max("close_price").over(prev_day_window)
    )
    return with_prev_close.withColumn(
        "pct_change", pct_change("close_price", "previous")
    ).drop("previous")


def _all_finite() -> Column:
    return is_finite("avg_price") & is_finite("min_price") & is_finite("max_price")


def roll_up(
    bars: DataFrame, widths_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Aggregate complete minute bars into wider intervals, weighting each mean by its tick count."""
    widths = explode(lit(list(widths_minutes))).alias("width_minutes")
    width_seconds = "(width_minutes * 60)"
    bucket_start = expr(
        f"timestamp_seconds(floor(unix_seconds(window_start) / {width_seconds}) * {width_seconds})"
    )
    return (
        bars.where((col("n_ticks") > 0) & _all_finite())
        .select("*", widths)
        .groupBy("symbol", "width_minutes", bucket_start.alias("bucket_start"))
        .agg(
            expr("sum(avg_price * n_ticks) / sum(n_ticks) AS avg_price"),
            expr("min(min_price) AS min_price"),
            expr("max(max_price) AS max_price"),
            expr("sum(n_ticks) AS n_ticks"),
            expr("count(*) AS n_bars"),
        )
    )


def select_priced_bars(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key and mean price of bars with a valid mean. This is the input to all indicators."""
    return bars.where(is_valid_price("avg_price")).select(
        *BAR_KEY, "avg_price", *extra_columns
    )


def fill_gaps(bars: DataFrame, max_age_minutes: int = 60) -> DataFrame:
    """Forward-fill each price into the missing minutes before the next bar, up to ``max_age_minutes``."""
    with_next_start = with_running_aggregates(
        select_priced_bars(bars),
        keys=["symbol"],
        order=["window_start"],
        slice_by=interval_index("window_start", DAY),
        next_start=RunningAggregate(F.min, "window_start", ahead=True, exclusive=True),
    )
    gap_minutes = (
        f"(unix_micros(next_start) - unix_micros(window_start) - 1) div {MINUTE_MICROS}"
    )
    fill_minutes = (
        f"CAST(least(coalesce({gap_minutes}, 0), {max_age_minutes:d}) AS int)"
    )
    return with_next_start.selectExpr(
        "*", f"explode(sequence(0, {fill_minutes})) AS age_minutes"
    ).selectExpr(
        "symbol",
        f"timestamp_micros(unix_micros(window_start) + age_minutes * {MINUTE_MICROS}L) AS window_start",
        "avg_price AS price",
        "age_minutes",
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each minute-bar validation rule to its failure condition. Null means the rule doesn't apply."""
    all_finite = _all_finite()
    start = unix_micros("window_start")
    end = unix_micros("window_end")
    mean, low, high, n_ticks = map(col, _MEASURES)
    excess = greatest(low - mean, mean - high)
    return {
        "off_minute": start % MINUTE_MICROS != 0,
        "bad_width": end - start != MINUTE_MICROS,
        "null_measure": mean.isNull() | low.isNull() | high.isNull() | n_ticks.isNull(),
        "not_finite": ~all_finite,
        "no_ticks": n_ticks <= 0,
        "inverted_range": all_finite & (low > high),
        "mean_outside": all_finite
        & (low <= high)
        & (excess > MEAN_TOLERANCE * F.abs(mean)),
    }


def _is_invalid_bar() -> Column:
    return reduce(or_, _violation_conditions().values()).eqNullSafe(True)


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the minute bars that pass every validation rule."""
    return bars.where(~_is_invalid_bar())


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return the minute bars that fail validation, with the names of the failed rules in ``violations``."""
    violations = array(
        [when(condition, name) for name, condition in _violation_conditions().items()]
    )
    return bars.where(_is_invalid_bar()).withColumn(
        "violations", array_compact(violations)
    )


def _pack_measures(bars: DataFrame, struct_name: str) -> DataFrame:
    return bars.select(*BAR_KEY, struct(*_MEASURES).alias(struct_name))


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare stored and computed bars, labelling each key 'missing', 'orphan', 'match' or 'differs'."""
    status_expr = f"""
        CASE WHEN stored IS NULL THEN 'missing'
             WHEN computed IS NULL THEN 'orphan'
             WHEN stored.n_ticks = computed.n_ticks
              AND stored.min_price = computed.min_price
              AND stored.max_price = computed.max_price
              AND (stored.avg_price = computed.avg_price
                   OR abs(try_divide(stored.avg_price - computed.avg_price, computed.avg_price))
                      <= {MEAN_TOLERANCE}) THEN 'match'
             ELSE 'differs'
        END"""
    return (
        _pack_measures(stored, "stored")
        .join(_pack_measures(computed, "computed"), BAR_KEY, "full")
        .selectExpr(
            *BAR_KEY,
            f"{status_expr} AS status",
            "stored.n_ticks AS stored_ticks",
            "computed.n_ticks AS computed_ticks",
        )
    )


def find_corrections(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Return the computed bars to upsert: those that are new or have more ticks than the stored bar.

    ``outcome`` is 'inserted' or 'updated' accordingly.
    """
    return (
        computed.join(_pack_measures(stored, "stored"), BAR_KEY, "left")
        .where("stored.n_ticks IS NULL OR stored.n_ticks < n_ticks")
        .selectExpr(
            *computed.columns, "if(stored IS NULL, 'inserted', 'updated') AS outcome"
        )
    )
