"""Approximate statistics from mergeable sketches, whose size doesn't grow with the data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    isnotnull,
    isnull,
    percentile_approx,
    xxhash64,
)

from tickflow.functions.prices import is_finite
from tickflow.functions.symbols import key_or_empty
from tickflow.functions.times import HOUR, MINUTE, interval_start, utc_date
from tickflow.operators.copies import DEDUP_KEY

# Quantile rank error is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 5000

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_REGISTER_BITS = 15

# Tracking this many keys bounds each estimate's error at 0.1% of the group's row count.
_MAX_TRACKED_KEYS = 4000


def estimate_load_latency(ticks: DataFrame, width: timedelta = 5 * MINUTE) -> DataFrame:
    """Estimate quote-to-storage latency percentiles in milliseconds, bucketed by load time."""
    return (
        ticks.where("processed_at IS NOT NULL")
        .selectExpr(
            "processed_at",
            "unix_millis(processed_at) - unix_millis(event_time) AS latency",
        )
        .groupBy(interval_start("processed_at", width).alias("bucket_start"))
        .agg(
            count("*").alias("n_ticks"),
            percentile_approx("latency", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
                "p"
            ),
            F.max("latency").alias("max_ms"),
        )
        .selectExpr(
            "bucket_start",
            "n_ticks",
            "p[0] AS p50_ms",
            "p[1] AS p95_ms",
            "p[2] AS p99_ms",
            "max_ms",
        )
    )


def estimate_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of finite prices per symbol and UTC day."""
    return (
        ticks.where(isnotnull("event_time") & is_finite("price"))
        .groupBy("symbol", utc_date("event_time").alias("dt"))
        .agg(
            count("*").alias("n_ticks"),
            percentile_approx("price", [0.01, 0.5, 0.99], _PERCENTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "symbol", "dt", "n_ticks", "p[0] AS p01", "p[1] AS p50", "p[2] AS p99"
        )
    )


def estimate_distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ticks and symbols per UTC day, and overall by merging daily sketches."""
    daily_sketches = (
        ticks.where("event_time IS NOT NULL")
        .groupBy(utc_date("event_time").alias("dt"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(
                xxhash64(*DEDUP_KEY, isnull("source")), _REGISTER_BITS
            ).alias("ticks"),
            hll_sketch_agg(xxhash64("symbol"), _REGISTER_BITS).alias("symbols"),
        )
        .selectExpr("string(dt) AS scope", "n_rows", "ticks", "symbols")
    )
    merged_sketches = daily_sketches.selectExpr(
        "'all'",
        "coalesce(sum(n_rows), 0)",
        "hll_union_agg(ticks)",
        "hll_union_agg(symbols)",
    )
    return daily_sketches.union(merged_sketches).selectExpr(
        "scope",
        "n_rows",
        "hll_sketch_estimate(ticks) AS distinct_ticks",
        "hll_sketch_estimate(symbols) AS distinct_symbols",
    )


def estimate_hot_keys(messages: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the keys estimated to account for at least ``min_share`` of an hour's messages."""
    # Upper bound on the number of keys that can reach min_share, allowing for sketch error.
    top_k = min(int(2 / min_share), _MAX_TRACKED_KEYS)
    return (
        messages.select(
            interval_start("appended_at", HOUR).alias("hour_start"),
            F.hex(key_or_empty("msg_key")).alias("key_hex"),
        )
        .groupBy("hour_start")
        .agg(
            expr(f"approx_top_k(key_hex, {top_k}, {_MAX_TRACKED_KEYS}) AS busiest"),
            count("*").alias("hour_messages"),
        )
        .selectExpr(
            "hour_start", "inline(busiest) AS (key_hex, est_messages)", "hour_messages"
        )
        .where(col("est_messages") >= min_share * col("hour_messages"))
    )
