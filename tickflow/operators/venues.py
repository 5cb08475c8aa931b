"""Price consolidation across sources, and per-source reliability metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, median

from tickflow.functions.prices import is_valid_price
from tickflow.functions.times import HOUR, MINUTE, interval_start, seconds_between
from tickflow.operators.bars import BAR_KEY
from tickflow.operators.summaries import summarize
from tickflow.sources.scratch import materialize


def consolidate_prices(ticks: DataFrame) -> DataFrame:
    """Compute the median of the named sources' last valid prices, per symbol and minute.

    Unlike a bar's mean, it is not biased towards sources that poll faster and is robust to a single outlier.
    """
    return _aggregate_across_sources(_get_source_closes(ticks))


def build_source_scorecard(
    ticks: DataFrame, late_after: timedelta = MINUTE
) -> DataFrame:
    """Report total, invalid and late tick counts and price deviation per source and hour.

    ``mean_gap_pct`` is the mean absolute percentage deviation from the consolidated price over the
    ``n_compared`` minutes in which another source quoted the same symbol.
    """
    is_late = seconds_between("event_time", "processed_at") > late_after.total_seconds()
    tick_counts = ticks.groupBy(
        "source", interval_start("event_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_ticks"),
        count_distinct("symbol").alias("n_symbols"),
        count_if(~is_valid_price("price")).alias("n_unusable"),
        count_if(is_late).alias("n_late"),
    )
    closes = materialize(_get_source_closes(ticks))
    deviations = (
        closes.join(_aggregate_across_sources(closes).where("n_sources > 1"), BAR_KEY)
        .groupBy("source", interval_start("window_start", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_compared"),
            expr("avg(abs(price - median_price) / median_price * 100) AS mean_gap_pct"),
        )
    )
    return tick_counts.join(deviations, ["source", "hour_start"], "left").fillna(
        {"n_compared": 0}
    )


def _get_source_closes(ticks: DataFrame) -> DataFrame:
    valid_ticks = ticks.where(is_valid_price("price") & (col("source") != ""))
    window_start = interval_start("event_time", MINUTE).alias("window_start")
    return summarize(valid_ticks, "symbol", window_start, "source").select(
        *BAR_KEY, "source", "last.price"
    )


def _aggregate_across_sources(closes: DataFrame) -> DataFrame:
    return closes.groupBy(*BAR_KEY).agg(
        count("*").alias("n_sources"),
        median("price").alias("median_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
