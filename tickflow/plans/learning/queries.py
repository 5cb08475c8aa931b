"""Queries that fit models to the stored bars and ticks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow.models import anomalies, clusters, factor, regimes, regression
from tickflow.models.direction import DirectionModel
from tickflow.plans.defaults import AS_OF, LEAD_SYMBOL, TRAINING_END
from tickflow.sources.warehouse import read_table


def symbol_betas(
    spark: SparkSession, data_dir: str, *, lead_symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """Estimate the beta of each symbol's returns against those of the lead symbol.

    Fits a least-squares regression per symbol over at least 30 overlapping minutes. ``r_squared`` is
    the fraction of variance explained by the lead symbol.
    """
    return regression.fit_symbol_betas(
        read_table(spark, data_dir, "minute_bars"), lead_symbol
    )


def next_bar_forecast(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Forecast the next mean price with a per-symbol model trained only on earlier bars.

    Each return is regressed on the previous two. Returns the bars from ``training_end`` onward, with
    actual and predicted prices for evaluating the fit.
    """
    bars = read_table(spark, data_dir, "minute_bars")
    models = regression.fit_autoregression(
        bars.where(col("window_start") < training_end)
    )
    return regression.forecast(bars, models, training_end)


def direction_classifier(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that the next mean price rises, training on earlier bars of all symbols.

    Returns the bars from ``training_end`` onward, with the prediction and the actual outcome. An
    unchanged price counts as rising.
    """
    bars = read_table(spark, data_dir, "minute_bars")
    return DirectionModel.fit(bars.where(col("window_start") < training_end)).score(
        bars, training_end
    )


def symbol_clusters(spark: SparkSession, data_dir: str, *, k: int = 4) -> DataFrame:
    """Cluster symbols by volatility and tick rate.

    Symbols in the same cluster can share alert thresholds and polling intervals. One row per symbol
    with at least ten returns; cluster IDs are unordered labels.
    """
    profiles = clusters.build_symbol_profiles(
        read_table(spark, data_dir, "minute_bars")
    )
    return clusters.cluster_profiles(profiles, k)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the factor that explains the most variance in returns, with each symbol's loading.

    The factor is the first principal component of the returns, with all symbols on the same scale. A
    high ``explained_share`` means that symbols largely move together.
    """
    return factor.fit_market_factor(read_table(spark, data_dir, "minute_bars"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each minute of each symbol as calm or turbulent.

    Regimes are fitted per symbol with a two-state hidden Markov model. Labels also depend on later
    minutes (look-ahead bias), so they are retrospective and cannot serve as a trading signal.
    """
    return regimes.label_volatility_regimes(read_table(spark, data_dir, "minute_bars"))


def feed_anomaly_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each minute of each feed for anomalies in tick rate, gaps, latency and price.

    Each symbol and source is compared with its own baseline, to catch anomalies that a global threshold
    would miss. ``score`` is in deviations; a minute above 4 is flagged with a ``reason``. Minutes
    without ticks are also scored, up to ``as_of``, so ongoing outages are detected.
    """
    feed_minutes = anomalies.aggregate_feed_minutes(
        read_table(spark, data_dir, "price_ticks"), as_of
    )
    return anomalies.score_minutes(feed_minutes, anomalies.fit_baselines(feed_minutes))
