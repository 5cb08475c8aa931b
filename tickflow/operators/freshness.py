"""Tick freshness checks: current, historical, per watched symbol and per dashboard view."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickflow.functions.times import (
    MICROSECOND,
    MINUTE,
    MINUTE_MICROS,
    interval_index,
    seconds_between,
)
from tickflow.operators.joins import lookup_join
from tickflow.operators.quotes import explode_watchlists
from tickflow.operators.series import (
    RunningAggregate,
    serial_slice,
    with_running_aggregates,
)
from tickflow.sources.scratch import materialize

MAX_AGE = 5 * MINUTE


def compute_freshness(
    ticks: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return the count of ticks newer than ``max_age`` and the latest event time as one row, even for empty input."""
    n_recent = count_if(col("event_time") > as_of - max_age)
    return ticks.agg(
        n_recent.alias("n_recent"),
        (n_recent > 0).alias("is_fresh"),
        F.max("event_time").alias("last_update"),
    )


def compute_freshness_history(
    ticks: DataFrame,
    start: datetime,
    end: datetime,
    check_interval: timedelta = 5 * MINUTE,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Replay the freshness check at regular intervals from ``start`` to ``end``.

    A tick counts from the first check after it was stored until it expires. Ticks are aggregated by
    that range of checks, so only the ranges are exploded rather than individual ticks.
    """
    step_micros = check_interval // MICROSECOND
    n_checks = (end - start) // check_interval + 1
    start_micros = unix_micros(lit(start))

    def get_next_check_index(micros: Column) -> Column:
        return least(
            greatest(ceil((micros - start_micros) / step_micros), lit(0)), lit(n_checks)
        )

    first_check = get_next_check_index(
        unix_micros(coalesce("processed_at", "event_time"))
    )
    expiry_check = get_next_check_index(
        unix_micros("event_time") + max_age // MICROSECOND
    )
    counts = (
        ticks.groupBy(first_check.alias("stored"), expiry_check.alias("expired"))
        .count()
        .where("stored < expired")
        .selectExpr("explode(sequence(stored, expired - 1)) AS check_no", "count")
        .union(ticks.sparkSession.range(n_checks).selectExpr("id", "0L"))
        .groupBy("check_no")
        .agg(F.sum("count").alias("n_recent"))
    )
    checks = with_running_aggregates(
        counts,
        keys=[],
        order=["check_no"],
        slice_by=serial_slice("check_no"),
        last_fresh=RunningAggregate(F.max, expr("if(n_recent > 0, check_no, -1)")),
    )
    return checks.select(
        timestamp_micros(start_micros + col("check_no") * step_micros).alias(
            "check_time"
        ),
        "n_recent",
        expr("n_recent > 0 AS is_fresh"),
        expr("int(check_no - last_fresh) AS failures_in_a_row"),
    )


def find_outages(
    ticks: DataFrame, start: datetime, end: datetime, threshold_ratio: float = 0.1
) -> DataFrame:
    """Return runs of consecutive whole minutes with low tick volume from ``start`` to ``end``.

    Volume is low if a minute has at most ``threshold_ratio`` of the period's mean ticks per minute.
    Low volume by event time means 'feed_down': those prices are lost. Low volume only by load time
    means 'storage_stalled': prices were quoted but stored later.
    """
    n_minutes = (end - start) // MINUTE
    start_micros = unix_micros(lit(start))
    minute_index = floor((unix_micros("time") - start_micros) / MINUTE_MICROS).alias(
        "minute_no"
    )
    minute_counts = materialize(
        ticks.selectExpr(
            "stack(2, event_time, 1, 0, processed_at, 0, 1) AS (time, quoted, stored)"
        )
        .select(minute_index, "quoted", "stored")
        .where(col("minute_no").between(0, n_minutes - 1))
        .union(ticks.sparkSession.range(n_minutes).selectExpr("id", "0", "0"))
        .groupBy("minute_no")
        .agg(F.sum("quoted").alias("n_quoted"), F.sum("stored").alias("n_stored"))
    )
    threshold = minute_counts.agg(avg("n_quoted") * threshold_ratio).scalar()
    n_quoted = col("n_quoted")
    n_stored = col("n_stored")
    cause = when(n_quoted <= threshold, "feed_down").when(
        n_stored <= threshold, "storage_stalled"
    )
    outage_minutes = with_running_aggregates(
        minute_counts.withColumn("cause", cause).where("cause IS NOT NULL"),
        keys=["cause"],
        order=["minute_no"],
        slice_by=serial_slice("minute_no"),
        quiet_no=RunningAggregate(F.sum, lit(1)),
    )
    return (
        outage_minutes.groupBy("cause", expr("minute_no - quiet_no AS stretch"))
        .agg(
            timestamp_micros(start_micros + F.min("minute_no") * MINUTE_MICROS).alias(
                "outage_start"
            ),
            timestamp_micros(
                start_micros + (F.max("minute_no") + 1) * MINUTE_MICROS
            ).alias("outage_end"),
            F.sum("n_quoted").alias("n_quoted"),
            F.sum("n_stored").alias("n_stored"),
        )
        .drop("stretch")
    )


def classify_symbol_freshness(
    producers: DataFrame,
    ticks: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Classify each watched symbol as 'fresh', 'stale' or 'never' (no ticks received)."""
    watched = (
        explode_watchlists(producers)
        .groupBy("symbol")
        .agg(count("*").alias("n_producers"))
    )
    activity = ticks.groupBy("symbol").agg(
        F.max("event_time").alias("last_time"),
        count_if(col("event_time") > as_of - max_age).alias("recent"),
    )
    return watched.join(activity, "symbol", "left").selectExpr(
        "symbol",
        "n_producers",
        "last_time",
        "coalesce(recent, 0) AS n_recent",
        "CASE WHEN recent > 0 THEN 'fresh' WHEN recent = 0 THEN 'stale' ELSE 'never' END AS status",
    )


def find_stale_views(
    views: DataFrame, ticks: DataFrame, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return dashboard requests whose symbol had no tick stored in the preceding ``max_age``, or ever.

    Such a gap cannot fit inside an interval of that length, so only each interval's first and last
    load times are sorted with the requests. A missing load time falls back to the event time.
    """
    stored_at = coalesce("processed_at", "event_time")
    load_times = (
        ticks.groupBy("symbol", interval_index(stored_at, max_age))
        .agg(array(F.min(stored_at), F.max(stored_at)).alias("ends"))
        .select("symbol", explode("ends").alias("time"))
    )
    requests = (
        views.where("symbol IS NOT NULL").select("symbol", "viewed_at").distinct()
    )
    timeline = with_running_aggregates(
        load_times.unionByName(
            requests.selectExpr("*", "viewed_at AS time"), allowMissingColumns=True
        ),
        keys=["symbol"],
        order=["time", "viewed_at"],
        slice_by=interval_index("time", MINUTE),
        last_stored_at=RunningAggregate(
            F.max, expr("if(viewed_at IS NULL, time, NULL)")
        ),
    ).withColumn("age_seconds", seconds_between("last_stored_at", "time"))
    is_stale = isnull("age_seconds") | (col("age_seconds") >= max_age.total_seconds())
    stale_requests = timeline.where(isnotnull("viewed_at") & is_stale)
    return lookup_join(views, stale_requests, requests.columns, "view_id").select(
        "view_id", "symbol", "viewed_at", "last_stored_at", "age_seconds"
    )
