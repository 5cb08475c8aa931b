"""Per-symbol least-squares regressions, solved from sums that Spark pre-aggregates before the shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, regr_sxx, regr_sxy

from tickflow.functions.times import MINUTE
from tickflow.operators.bars import BAR_KEY, select_priced_bars
from tickflow.operators.joins import lookup_join
from tickflow.operators.returns import compute_minute_returns, with_lagged_columns


def fit_symbol_betas(
    bars: DataFrame, lead_symbol: str, min_pairs: int = 30
) -> DataFrame:
    """Fit each symbol's return as ``alpha + beta * (the lead symbol's return)``."""
    is_lead = col("symbol") == lit(lead_symbol)
    lead_returns = compute_minute_returns(bars.where(is_lead)).selectExpr(
        "window_start", "log_return AS x"
    )
    other_returns = compute_minute_returns(bars.where(~is_lead)).withColumnRenamed(
        "log_return", "y"
    )
    return (
        lookup_join(other_returns, lead_returns, ["window_start"], "symbol")
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("if(min(y) = max(y), min(y), regr_intercept(y, x)) AS alpha"),
            expr("if(min(y) = max(y), 0, regr_slope(y, x)) AS beta"),
            expr("if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared"),
            expr("min(x) < max(x) AS lead_moves"),
        )
        .where(f"lead_moves AND n_pairs >= {min_pairs:d}")
        .drop("lead_moves")
    )


def _build_examples(bars: DataFrame) -> DataFrame:
    """Add each bar's return as the target ``y``, and the one- and two-minute lagged returns as ``x1`` and ``x2``."""
    price_lags = {f"p{lag}": ("avg_price", lag) for lag in (1, 2, 3)}
    return (
        with_lagged_columns(select_priced_bars(bars), **price_lags)
        .where("p3 IS NOT NULL")
        .selectExpr(
            "*", "ln(avg_price / p1) AS y", "ln(p1 / p2) AS x1", "ln(p2 / p3) AS x2"
        )
    )


def fit_autoregression(
    bars: DataFrame, ridge: float = 1e-8, min_examples: int = 10
) -> DataFrame:
    """Fit an AR(2) model to each symbol's returns, producing ``intercept``, ``slope1`` and ``slope2``.

    ``ridge`` is an L2 penalty on the slopes, which keeps the solution unique when the price is constant.
    """
    moments = (
        _build_examples(bars)
        .groupBy("symbol")
        .agg(
            count("*").alias("n"),
            *[avg(name).alias(f"mean_{name}") for name in ("y", "x1", "x2")],
            (regr_sxx("y", "x1") + ridge).alias("s11"),
            (regr_sxx("y", "x2") + ridge).alias("s22"),
            regr_sxy("x1", "x2").alias("s12"),
            regr_sxy("y", "x1").alias("s1y"),
            regr_sxy("y", "x2").alias("s2y"),
        )
        .where(col("n") >= min_examples)
    )
    return moments.selectExpr(
        "*",
        "try_divide(s22 * s1y - s12 * s2y, s11 * s22 - s12 * s12) AS slope1",
        "try_divide(s11 * s2y - s12 * s1y, s11 * s22 - s12 * s12) AS slope2",
    ).selectExpr(
        "symbol",
        "mean_y - slope1 * mean_x1 - slope2 * mean_x2 AS intercept",
        "slope1",
        "slope2",
    )


def forecast(bars: DataFrame, models: DataFrame, start: datetime) -> DataFrame:
    """Return the actual and predicted mean price of each bar from ``start`` onwards, for symbols in ``models``."""
    examples = _build_examples(bars.where(col("window_start") >= start - 3 * MINUTE))
    return lookup_join(examples, models, ["symbol"], "window_start").selectExpr(
        *BAR_KEY,
        "avg_price AS actual_price",
        "p1 * exp(intercept + slope1 * x1 + slope2 * x2) AS predicted_price",
    )
