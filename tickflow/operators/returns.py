"""One-minute log returns computed from bars, used by the market statistics and the models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, unix_micros, when

from tickflow.functions.times import DAY, MINUTE, MINUTE_MICROS, interval_index
from tickflow.operators.bars import select_priced_bars
from tickflow.operators.series import with_overlap


def with_lagged_columns(bars: DataFrame, **lags: tuple[str, int]) -> DataFrame:
    """Add a per-symbol lagged column for each ``name=(column, minutes)`` argument.

    The value is null unless the lagged bar and every bar in between exist. Bars not aligned to the
    minute form separate series, so a task sorts at most one day of minute bars at a time.
    """
    micros = unix_micros("window_start")
    window = Window.partitionBy("symbol", "slice", "phase").orderBy("window_start")

    def lag_if_contiguous(column: str, minutes: int) -> Column:
        elapsed_micros = micros - unix_micros(
            F.lag("window_start", minutes).over(window)
        )
        return when(
            elapsed_micros == minutes * MINUTE_MICROS,
            F.lag(column, minutes).over(window),
        )

    lookback = max(minutes for _, minutes in lags.values()) * MINUTE
    return (
        with_overlap(bars, "window_start", DAY, lookback)
        .withColumn("phase", pmod(micros, lit(MINUTE_MICROS)))
        .withColumns({name: lag_if_contiguous(*lag) for name, lag in lags.items()})
        .where("is_own")
        .drop("slice", "phase", "is_own")
    )


def compute_minute_returns(bars: DataFrame) -> DataFrame:
    """Compute ``log_return`` between priced bars exactly one minute apart, never across a gap."""
    return (
        with_lagged_columns(select_priced_bars(bars), previous=("avg_price", 1))
        .where("previous IS NOT NULL")
        .selectExpr("symbol", "window_start", "ln(avg_price / previous) AS log_return")
    )


def pack_returns(returns: DataFrame, bucket_minutes: int) -> DataFrame:
    """Collect returns into one row per symbol and time bucket, for array operations within tasks.

    ``origin`` is the bucket start in epoch microseconds, ``slots`` holds the minute offsets that have
    a return, and ``returns`` holds the matching values. Neither array is longer than ``bucket_minutes``.
    """
    slot = pmod(interval_index("window_start", MINUTE), lit(bucket_minutes)).cast("int")
    return (
        returns.withColumn("slot", slot)
        .groupBy(
            "symbol",
            expr(f"unix_micros(window_start) - slot * {MINUTE_MICROS}L AS origin"),
        )
        .agg(expr("collect_list(struct(slot, log_return)) AS points"))
        .selectExpr(
            "symbol", "origin", "points.slot AS slots", "points.log_return AS returns"
        )
    )
