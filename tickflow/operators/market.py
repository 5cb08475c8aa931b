"""Market-wide analytics: an equal-weight index, cross-rate checks and asset valuation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from tickflow.functions.prices import is_valid_price
from tickflow.functions.times import DAY, interval_index
from tickflow.operators.bars import select_priced_bars
from tickflow.operators.joins import lookup_join
from tickflow.operators.returns import compute_minute_returns
from tickflow.operators.series import RunningAggregate, with_running_aggregates
from tickflow.operators.summaries import summarize
from tickflow.sources.scratch import materialize

# Returns up to this magnitude are rounding noise, so the price is treated as unchanged.
FLAT_RETURN = 1e-12


def compute_market_index(bars: DataFrame) -> DataFrame:
    """Compute an equal-weight index (base 100) and the number of rising and falling symbols per minute."""
    minute_stats = (
        compute_minute_returns(bars)
        .groupBy("window_start")
        .agg(
            expr("count(*) AS n_symbols"),
            expr(f"count_if(log_return > {FLAT_RETURN}) AS n_rising"),
            expr(f"count_if(log_return < -{FLAT_RETURN}) AS n_falling"),
            expr("avg(log_return) AS market_return"),
        )
    )
    return with_running_aggregates(
        minute_stats,
        keys=[],
        order=["window_start"],
        slice_by=interval_index("window_start", DAY),
        growth=RunningAggregate(F.sum, "market_return"),
    ).selectExpr(
        "window_start",
        "n_symbols",
        "n_rising",
        "n_falling",
        "100 * exp(growth) AS index_level",
    )


def cross_rate_gaps(
    pairs: DataFrame, bars: DataFrame, hub: str, tolerance: float = 0.001
) -> DataFrame:
    """Compare each cross pair's price with the rate implied by its assets' prices in ``hub``."""
    legs = pairs.where(col("quote_asset") == hub)
    triangles = (
        pairs.where((col("base_asset") != hub) & (col("quote_asset") != hub))
        .join(legs.selectExpr("base_asset", "symbol AS base_symbol"), "base_asset")
        .join(
            legs.selectExpr("base_asset AS quote_asset", "symbol AS quote_symbol"),
            "quote_asset",
        )
        .select("symbol", "base_symbol", "quote_symbol")
    )
    prices = select_priced_bars(bars)
    cross_prices = lookup_join(prices, triangles, ["symbol"], "window_start")
    for leg in ("base", "quote"):
        leg_prices = prices.selectExpr(
            f"symbol AS {leg}_symbol", "window_start", f"avg_price AS {leg}_price"
        )
        cross_prices = cross_prices.join(leg_prices, [f"{leg}_symbol", "window_start"])
    ratio = expr("avg_price * quote_price / base_price")
    return cross_prices.groupBy(triangles.columns).agg(
        count("*").alias("n_minutes"),
        avg(ratio).alias("mean_ratio"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
        count_if(~ratio.between(1 - tolerance, 1 + tolerance)).alias("n_wide"),
    )


def compute_asset_values(pairs: DataFrame, ticks: DataFrame, hub: str) -> DataFrame:
    """Compute each asset's ``value`` in ``hub`` along the shortest conversion path, at the latest prices.

    Runs a breadth-first search with one join per hop. Assets unreachable through priced pairs stay null.
    """
    rates = summarize(ticks.where(is_valid_price("price")), "symbol").selectExpr(
        "symbol", "last.price AS rate"
    )
    edges = materialize(
        pairs.join(rates, "symbol").selectExpr(
            "symbol AS via_symbol",
            "rate",
            """stack(2, base_asset, quote_asset, true,
                        quote_asset, base_asset, false) AS (asset, neighbour, is_base)""",
        )
    )
    assets = pairs.selectExpr(
        "explode(array(base_asset, quote_asset)) AS asset"
    ).distinct()
    root = assets.where(col("asset") == hub)
    levels = [
        materialize(
            root.selectExpr(
                "*", "0 AS hops", "string(NULL) AS via_symbol", "1D AS value"
            )
        )
    ]
    while not (level := materialize(_expand_frontier(edges, levels))).isEmpty():
        levels.append(level)
    return assets.join(reduce(DataFrame.unionByName, levels), "asset", "left")


def _expand_frontier(edges: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the next BFS level, valuing each asset through the pair whose symbol sorts first."""
    frontier = levels[-1].selectExpr("asset AS neighbour", "value")
    # Edges are bidirectional, so any visited neighbour of the frontier is in the last two levels.
    visited = reduce(DataFrame.unionByName, levels[-2:]).select("asset")
    return (
        lookup_join(edges, frontier, ["neighbour"], "via_symbol")
        .groupBy("asset")
        .agg(
            expr(
                "min(struct(via_symbol, if(is_base, rate * value, value / rate) AS value)) AS route"
            )
        )
        .join(visited, "asset", "left_anti")
        .selectExpr("asset", f"{len(levels)} AS hops", "route.*")
    )
