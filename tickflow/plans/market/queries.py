"""Queries for cross-symbol and cross-asset analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import correlation, market, venues
from tickflow.plans.defaults import MAIN_QUOTE_ASSET
from tickflow.sources.warehouse import read_table


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index of all symbols, with advance and decline counts per minute.

    Helps distinguish single-symbol moves from market-wide ones. The index starts at 100 and compounds
    the mean log return of each minute.
    """
    return market.compute_market_index(read_table(spark, data_dir, "minute_bars"))


def consolidated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price across sources per symbol and minute, so no single source can skew it.

    Each named source contributes only its last valid price of the minute, regardless of polling rate.
    """
    return venues.consolidate_prices(read_table(spark, data_dir, "price_ticks"))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all symbol pairs with highly correlated one-minute returns.

    Useful for finding hedges and duplicate listings. A pair needs a correlation of at least 0.7 over
    at least 30 minutes in which both symbols have a return.
    """
    return correlation.correlated_pairs(read_table(spark, data_dir, "minute_bars"))


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of highly correlated symbols.

    Groups ``correlated_pairs`` into sectors. One row per symbol with a return; each group is named after
    its first symbol, and an isolated symbol forms its own group.
    """
    return correlation.comoving_groups(read_table(spark, data_dir, "minute_bars"))


def cross_rate_gaps(
    spark: SparkSession, data_dir: str, *, asset: str = MAIN_QUOTE_ASSET
) -> DataFrame:
    """Compare each cross pair's price with the rate implied by the main quote asset.

    The ratio should be 1, so a persistent gap indicates a stale feed or an arbitrage opportunity. One row
    per triangle of pairs; ``n_wide`` counts the minutes that deviate by more than 0.1%.
    """
    pairs = read_table(spark, data_dir, "trading_pairs")
    return market.cross_rate_gaps(
        pairs, read_table(spark, data_dir, "minute_bars"), asset
    )


def asset_values(
    spark: SparkSession, data_dir: str, *, asset: str = MAIN_QUOTE_ASSET
) -> DataFrame:
    """Value every asset in ``asset``, using the latest prices along the shortest conversion path.

    Makes holdings comparable even without a direct quote. Pairs are traversed in either direction, and
    ``via_symbol`` is the first pair on the path. Unreachable assets have a null value.
    """
    pairs = read_table(spark, data_dir, "trading_pairs")
    values = market.compute_asset_values(
        pairs, read_table(spark, data_dir, "price_ticks"), asset
    )
    return values.withColumnRenamed("value", f"value_in_{asset.lower()}")
