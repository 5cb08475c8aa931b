"""Detect frozen feeds, which keep sending ticks with an unchanged price.

A *run* is a maximal sequence of a feed's ticks with the same price and no long gap. Sorting all ticks
to find the few long runs would shuffle the whole table. Instead, time is bucketed into *steps* as
long as the maximum allowed gap, and runs are detected from one summary row per step. Individual ticks
are needed only in the first and last step of a long run, to find its exact boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    max_by,
    struct,
)

from tickflow.functions.prices import is_finite
from tickflow.functions.times import (
    DAY,
    MINUTE,
    interval_index,
    interval_start,
    seconds_between,
)
from tickflow.operators.feed_quality import FEED_KEY
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import (
    RunningAggregate,
    with_overlap,
    with_running_aggregates,
)
from tickflow.operators.summaries import summarize, tick_point
from tickflow.sources.scratch import materialize


def find_frozen_prices(
    ticks: DataFrame, at_least: timedelta = 5 * MINUTE, max_pause: timedelta = MINUTE
) -> DataFrame:
    """Return runs where a feed repeats one price for ``at_least`` or longer, with no gap over ``max_pause``."""
    if at_least < max_pause:
        raise ValueError("a run must last at least as long as the pause it may contain")
    ticks = ticks.where(is_finite("price")).withColumn(
        "step", interval_start("event_time", max_pause)
    )
    is_candidate = (
        seconds_between("first_step", "last_step")
        > (at_least - max_pause).total_seconds()
    )
    runs = _group_steps_into_runs(_flag_step_continuity(ticks, max_pause)).where(
        is_candidate
    )
    return (
        _get_run_boundary_ticks(ticks, runs)
        .groupBy("feed", "first_step", "inner_ticks")
        .agg(
            F.min("tick").alias("first"),
            F.max("tick.event_time").alias("run_end"),
            count("*").alias("outer_ticks"),
        )
        .selectExpr(
            "first.tick_id AS first_tick_id",
            "feed.*",
            "first.price",
            "first.event_time AS run_start",
            "run_end",
            "inner_ticks + outer_ticks AS n_ticks",
        )
        .where(seconds_between("run_start", "run_end") >= at_least.total_seconds())
    )


def _flag_step_continuity(ticks: DataFrame, max_pause: timedelta) -> DataFrame:
    """Flag, per feed and step, whether the first tick ``continues`` a run and whether the price ``is_flat``."""
    prev_tick = lag("last").over(Window.partitionBy(*FEED_KEY, "slice").orderBy("step"))
    gap_seconds = seconds_between(prev_tick["event_time"], "first.event_time")
    continues_run = (prev_tick["price"] == col("first.price")) & (
        gap_seconds <= max_pause.total_seconds()
    )
    return (
        with_overlap(summarize(ticks, *FEED_KEY, "step"), "step", DAY, reach=max_pause)
        .withColumn("continues", coalesce(continues_run, lit(False)))
        .where("is_own")
        .selectExpr(
            *FEED_KEY,
            "step",
            "first.price",
            "n_ticks",
            "continues",
            "low = high AS is_flat"
        )
    )


def _group_steps_into_runs(steps: DataFrame) -> DataFrame:
    """Return the first and last step of each multi-step run, and the tick count of the steps in between."""
    # A run continuing into a step began in the latest earlier step that is not a flat continuation.
    with_run_start = with_running_aggregates(
        materialize(steps),
        keys=FEED_KEY,
        order=["step"],
        slice_by=interval_index("step", DAY),
        first_step=RunningAggregate(
            F.max, expr("if(continues AND is_flat, NULL, step)"), exclusive=True
        ),
    )
    n_inner_ticks = F.sum("n_ticks") - max_by("n_ticks", "step")
    return (
        with_run_start.where("continues")
        .groupBy(*FEED_KEY, "first_step", "price")
        .agg(F.max("step").alias("last_step"), n_inner_ticks.alias("inner_ticks"))
    )


def _get_run_boundary_ticks(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the ticks that belong to each run in its first and last step.

    In the first step they follow the last tick with a different price, and in the last step they
    precede the first such tick.
    """
    # Use a struct as the join key so that feeds with a null source still match.
    feed = struct(*FEED_KEY).alias("feed")
    boundary_step = explode(array("first_step", "last_step")).alias("step")
    run_boundaries = runs.select(
        feed, "first_step", "price", "inner_ticks", boundary_step
    )
    points = ticks.select(feed, "step", tick_point().alias("tick"))
    boundary_ticks = materialize(
        lookup_join(points, run_boundaries, ["feed", "step"], "tick.tick_id")
    )

    boundary_keys = ["feed", "first_step", "step"]
    other_prices = (
        boundary_ticks.where("tick.price != price")
        .groupBy(*boundary_keys)
        .agg(F.min("tick").alias("first_other"), F.max("tick").alias("last_other"))
    )
    is_in_run = (
        "coalesce(if(step = first_step, tick > last_other, tick < first_other), true)"
    )
    return lookup_join(
        boundary_ticks, other_prices, boundary_keys, "tick.tick_id", "left"
    ).where(is_in_run)
