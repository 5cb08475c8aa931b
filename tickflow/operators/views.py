"""Point-in-time results for historical dashboard requests, computed in batch.

A range join on symbol and time would pair every view of a high-volume symbol with all of its ticks.
Instead, each lookback is reduced to its start and end *edges*, and ticks are pre-aggregated into
*segments* that never span an edge. Edges and segments are sorted into one timeline, and running
aggregates give the result at each edge. Cost scales with ticks plus views, and most ticks are
aggregated before any shuffle.

Views with the same symbol, time and lookback are deduplicated into one *request* and computed once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    when,
)

from tickflow.functions.prices import is_valid_price, pct_change
from tickflow.functions.times import DAY, MINUTE, MINUTE_MICROS, SECOND, interval_index
from tickflow.operators.dashboard import BARS_SHOWN, candle_columns, recent_bars
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import RunningAggregate, with_running_aggregates
from tickflow.operators.summaries import summarize_parts
from tickflow.sources.scratch import materialize

_LOOKBACK_START_EXPR = (
    f"timestamp_micros(unix_micros(viewed_at) - lookback_minutes * {MINUTE_MICROS}L)"
)

_REQUEST_EXPR = "struct(symbol, viewed_at, lookback_minutes) AS request"
_SEGMENT_KEY = ["symbol", "minute", "cuts_before", "instant"]

# Ticks sort before edges with the same timestamp, so a lookback excludes its start and includes its end.
_TIMELINE_ORDER = ["event_time", "is_edge"]

# Merge function for each partial aggregate of a price range.
_RANGE_AGGREGATES = {"n": F.sum, "total": F.sum, "low": F.min, "high": F.max}

# Whole minutes are pre-aggregated in aligned blocks of 1, 8, 64, ... minutes.
_FAN_OUT = 8


def get_tiles_at_view_time(views: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the latest price as of each view and its percent change over the view's lookback."""
    edges = _get_lookback_edges(_get_distinct_requests(views))
    segments = summarize_parts(_with_segment_key(ticks, edges), *_SEGMENT_KEY)
    edges_with_prices = with_running_aggregates(
        _build_timeline(
            materialize(segments.select("symbol", "first.event_time", "first", "last")),
            edges,
        ),
        keys=["symbol"],
        order=_TIMELINE_ORDER,
        slice_by="minute",
        before=RunningAggregate(F.max, "last"),
        after=RunningAggregate(F.min, "first", ahead=True),
    ).where("is_edge")
    is_first_in_lookback = "NOT is_end AND after.event_time <= request.viewed_at"
    results = edges_with_prices.groupBy("request").agg(
        expr("max(before.price) FILTER (WHERE is_end) AS price"),
        expr("max(before.event_time) FILTER (WHERE is_end) AS event_time"),
        expr(f"max(after.price) FILTER (WHERE {is_first_in_lookback}) AS ref_price"),
    )
    return _join_results_to_views(views, results).withColumn(
        "pct_change", pct_change("price", "ref_price")
    )


def candles_at_view_time(
    views: DataFrame,
    bars: DataFrame,
    delay: timedelta = 30 * SECOND,
    count: int = BARS_SHOWN,
) -> DataFrame:
    """Return each view's candles: its symbol's latest ``count`` bars that ended at least ``delay`` earlier.

    Bars that end no later than any newer bar become visible in order, and are ranked by a running count.
    Each view gets its highest visible rank and is joined to at most two blocks of ranks leading up to it.
    An oversized bar shares the previous bar's rank, which is close enough for the join to match it.
    """
    window_args = {
        "keys": ["symbol"],
        "order": ["window_start"],
        "slice_by": interval_index("window_start", DAY),
    }
    with_first_end = with_running_aggregates(
        bars, **window_args, first_end=RunningAggregate(F.min, "window_end", ahead=True)
    )
    is_in_order = (col("window_end") == col("first_end")).cast("long")
    ranked_bars = materialize(
        with_running_aggregates(
            materialize(with_first_end),
            **window_args,
            rank=RunningAggregate(F.sum, is_in_order),
        )
    )

    view_cutoffs = views.where("symbol IS NOT NULL").select(
        "view_id", "symbol", (col("viewed_at") - delay).alias("cutoff")
    )
    bar_ends = ranked_bars.selectExpr("symbol", "window_end AS cutoff", "rank")
    timeline = bar_ends.unionByName(view_cutoffs, allowMissingColumns=True)
    view_ranks = with_running_aggregates(
        timeline,
        ["symbol"],
        ["cutoff", "view_id"],
        interval_index("cutoff", MINUTE),
        reached=RunningAggregate(F.max, "rank"),
    ).where("view_id IS NOT NULL AND reached IS NOT NULL")
    blocks_expr = f"explode(sequence(greatest(reached - {count - 1:d}, 0) DIV {count:d}, reached DIV {count:d})) AS block"
    candidate_bars = lookup_join(
        materialize(view_ranks.selectExpr("view_id", "symbol", "cutoff", blocks_expr)),
        ranked_bars.withColumn("block", expr(f"rank DIV {count:d}")),
        ["symbol", "block"],
        "view_id",
    )
    visible_bars = recent_bars(
        candidate_bars.where("window_end <= cutoff"), count, per="view_id"
    )
    return visible_bars.select(
        "view_id", "bar_no", *candle_columns(per="view_id"), "n_ticks"
    )


def get_ranges_at_view_time(views: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the count, min, max and mean of the valid prices in each view's lookback.

    Each lookback is split into a partial first minute, the whole minutes in between, and a partial
    last minute.
    """
    requests = _get_distinct_requests(views.where("lookback_minutes > 0"))
    min_start_micros, max_end_micros, max_lookback_minutes = requests.selectExpr(
        f"unix_micros(min({_LOOKBACK_START_EXPR}))",
        "unix_micros(max(viewed_at))",
        "max(lookback_minutes)",
    ).first()
    in_time_range = col("event_time").between(
        timestamp_micros(lit(min_start_micros or 0)),
        timestamp_micros(lit(max_end_micros or 0)),
    )
    edges = _get_lookback_edges(requests)
    segments = materialize(
        _with_segment_key(ticks.where(in_time_range & is_valid_price("price")), edges)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.min("event_time").alias("event_time"),
            F.count("*").alias("n"),
            F.sum("price").alias("total"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .select("symbol", "minute", "event_time", *_RANGE_AGGREGATES)
    )
    partials = _aggregate_edge_minutes(segments, edges).unionByName(
        _aggregate_whole_minutes(segments, requests, max_lookback_minutes or 1)
    )
    return _join_results_to_views(
        views, _merge_partial_aggregates(partials, "request")
    ).selectExpr(
        "view_id",
        "coalesce(n, 0) AS n_ticks",
        "low AS low_price",
        "high AS high_price",
        "total / n AS avg_price",
    )


def _get_distinct_requests(views: DataFrame) -> DataFrame:
    """Return the distinct requests with a non-null symbol, as a ``request`` struct plus its fields."""
    requests = views.where("symbol IS NOT NULL").selectExpr(_REQUEST_EXPR).distinct()
    return materialize(requests).select("request", "request.*")


def _join_results_to_views(views: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each ``view_id`` to the result of its request. Unmatched views get nulls."""
    view_requests = views.selectExpr("view_id", _REQUEST_EXPR)
    return lookup_join(view_requests, results, ["request"], "view_id", "left").drop(
        "request"
    )


def _get_lookback_edges(requests: DataFrame) -> DataFrame:
    """Return two rows per request, with the start and the end of its lookback as ``event_time``."""
    edges_expr = f"stack(2, false, {_LOOKBACK_START_EXPR}, true, viewed_at) AS (is_end, event_time)"
    return requests.selectExpr("request", "symbol", edges_expr)


def _with_segment_key(ticks: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``_SEGMENT_KEY`` columns, so that no edge falls between two ticks with the same key.

    One bitmask per symbol and minute marks the seconds that contain an edge, however many edges there
    are. In a marked second each timestamp is its own segment; ticks between marked seconds share one.
    """
    minute = interval_index("event_time", MINUTE).alias("minute")
    second_bit = expr("shiftleft(1L, int(pmod(unix_seconds(event_time), 60)))")
    masks_by_minute = edges.groupBy("symbol", minute).agg(
        bit_or(second_bit).alias("cut_seconds")
    )
    edge_mask = col("cut_seconds")
    return lookup_join(
        ticks.select("*", minute),
        masks_by_minute,
        ["symbol", "minute"],
        "tick_id",
        "left",
    ).withColumns(
        {
            "cuts_before": bit_count(edge_mask.bitwiseAND(second_bit - 1)),
            "instant": when(edge_mask.bitwiseAND(second_bit) != 0, col("event_time")),
        }
    )


def _build_timeline(segments: DataFrame, edges: DataFrame) -> DataFrame:
    return segments.unionByName(edges, allowMissingColumns=True).withColumns(
        {
            "is_edge": isnotnull("request"),
            "minute": interval_index("event_time", MINUTE),
        }
    )


def _merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    return partials.groupBy(*keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in _RANGE_AGGREGATES.items()]
    )


def _aggregate_edge_minutes(segments: DataFrame, edges: DataFrame) -> DataFrame:
    """For each request and edge, aggregate the part of the edge's minute that is inside the lookback."""
    minute_window = Window.partitionBy("symbol", "minute").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = minute_window.orderBy(*_TIMELINE_ORDER)
    desc_window = minute_window.orderBy(*map(desc, _TIMELINE_ORDER))
    edge_aggregates = {
        name: when(col("is_end"), agg_func(name).over(asc_window)).otherwise(
            agg_func(name).over(desc_window)
        )
        for name, agg_func in _RANGE_AGGREGATES.items()
    }
    return (
        _build_timeline(segments, edges)
        .withColumns(edge_aggregates)
        .where("is_edge")
        .select("request", *_RANGE_AGGREGATES)
    )


def _aggregate_whole_minutes(
    segments: DataFrame, requests: DataFrame, max_lookback_minutes: int
) -> DataFrame:
    """Return partial aggregates for the fewest aligned blocks that cover each request's whole minutes.

    For example, minutes 5 to 25 split into the single minutes 5, 6, 7, 24 and 25 and the eight-minute
    blocks starting at 8 and 16. The number of blocks grows logarithmically with the lookback.
    """
    block_sizes = [1]
    while block_sizes[-1] * _FAN_OUT < max_lookback_minutes:
        block_sizes.append(block_sizes[-1] * _FAN_OUT)
    size_col = explode(lit(block_sizes)).alias("size")
    blocks = segments.select("*", size_col).selectExpr(
        "*", "floor(minute / size) AS block"
    )

    # Select the blocks in [start, stop) that no larger block covers. These can only occur near
    # either end of the range.
    candidate_blocks_expr = f"array_union(sequence(start, start + {_FAN_OUT}), sequence(stop - {_FAN_OUT}, stop))"
    first_sibling_expr = f"(block - pmod(block, {_FAN_OUT}))"
    required_blocks = (
        requests.select(
            "*", interval_index("viewed_at", MINUTE).alias("end_minute"), size_col
        )
        .selectExpr(
            "*",
            "ceil((end_minute - lookback_minutes + 1) / size) AS start",
            "floor(end_minute / size) AS stop",
        )
        .selectExpr("*", f"explode({candidate_blocks_expr}) AS block")
        .where("block >= start AND block < stop")
        .where(
            f"{first_sibling_expr} < start OR {first_sibling_expr} + {_FAN_OUT} > stop"
        )
    )
    join_keys = ["symbol", "size", "block"]
    matched_blocks = lookup_join(
        required_blocks.select("request", *join_keys),
        _merge_partial_aggregates(blocks, *join_keys),
        join_keys,
        "request",
    )
    return matched_blocks.select("request", *_RANGE_AGGREGATES)
