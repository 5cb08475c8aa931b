"""Conversion of landed quote service responses to tick messages, and polling reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    from_json,
    lit,
    regexp_replace,
    transform,
    unix_millis,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from tickflow import schemas
from tickflow.functions.prices import parse_price
from tickflow.functions.strict_json import (
    evaluate_once,
    may_be_number,
    parse_json,
    quote_numbers,
)
from tickflow.functions.symbols import parse_watchlist
from tickflow.functions.times import (
    MINUTE,
    interval_index,
    format_iso_timestamp,
    seconds_between,
)
from tickflow.operators.joins import lookup_join
from tickflow.operators.messages import encode
from tickflow.operators.series import RunningAggregate, with_running_aggregates

_QUOTE_SCHEMA = schemas.columns(symbol=schemas.STRING, price=schemas.STRING)

_SNAPSHOT_REJECT_REASON_EXPR = """
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed_poll'
         WHEN watched IS NULL THEN 'unknown_producer'
         WHEN quotes IS NULL THEN 'bad_payload'
    END"""
_QUOTE_REJECT_REASON_EXPR = """
    CASE WHEN symbol IS NULL THEN 'no_symbol'
         WHEN NOT array_contains(watched, symbol) THEN 'not_watched'
         WHEN price IS NULL THEN 'bad_price'
    END"""


def _parse_quotes(payload: str) -> Column:
    """Parse a JSON array into symbol and price strings, or return null if the payload is not an array.

    A non-object element breaks the typed parse, and an unquoted numeric symbol loses its original
    formatting. Such payloads fall back to per-element parsing.
    """

    def parse_element(element: Column, masked: Column) -> Column:
        # With escapes masked, a string that only looks like an object has no quotation marks left.
        return when(masked.contains('"'), parse_json(element, _QUOTE_SCHEMA))

    def null_if_numeric_symbol(quotes: Column) -> Column:
        has_numeric_symbol = coalesce(
            exists(quotes["symbol"], may_be_number), lit(False)
        )
        return when(~has_numeric_symbol, quotes)

    array_schema = ArrayType(schemas.STRING)
    elements = parse_json(quote_numbers(payload, "symbol"), array_schema)
    fallback = zip_with(
        elements,
        parse_json(regexp_replace(payload, r"\\.", "x"), array_schema),
        parse_element,
    )
    return coalesce(
        transform(
            array(parse_json(payload, ArrayType(_QUOTE_SCHEMA))), null_if_numeric_symbol
        )[0],
        fallback,
    )


def validate_quotes(snapshots: DataFrame, producers: DataFrame) -> DataFrame:
    """Return one row per quote with ``reason``: the first failed validation rule, or null if valid.

    A snapshot rejected as a whole produces one row with ``quote_pos`` -1. Snapshots that landed more
    than once are deduplicated.
    """
    settings = producers.select(
        "producer_id", "source", parse_watchlist("watchlist").alias("watched")
    )
    enriched = lookup_join(
        snapshots.distinct(), settings, ["producer_id"], "snapshot_id", "left"
    )
    parsed = enriched.withColumn(
        "quotes", evaluate_once(_parse_quotes("payload"))
    ).withColumns(
        {
            "fault": expr(_SNAPSHOT_REJECT_REASON_EXPR),
            "elements": from_json("payload", "array<string>"),
            "time_text": format_iso_timestamp("fetched_at"),
        }
    )
    quotes = parsed.selectExpr(
        "*", "posexplode_outer(if(fault IS NULL, quotes, NULL)) AS (pos, quote)"
    )
    # An unquoted NaN or Infinity gains quotation marks when parsed as a string.
    price_text = regexp_replace("quote.price", r'\A"(NaN|-?Infinity)"\z', "$1")
    return (
        quotes.where("fault IS NOT NULL OR pos IS NOT NULL")
        .withColumns(
            {
                "symbol": col("quote.symbol"),
                "price": evaluate_once(parse_price(price_text)),
            }
        )
        .selectExpr(
            "snapshot_id",
            "coalesce(pos, -1) AS quote_pos",
            "producer_id",
            "fetched_at",
            "time_text",
            "source",
            "symbol",
            "price",
            f"coalesce(fault, {_QUOTE_REJECT_REASON_EXPR}) AS reason",
            "if(pos IS NULL, payload, coalesce(get(elements, pos), 'null')) AS raw_text",
        )
    )


def build_quote_messages(snapshots: DataFrame, producers: DataFrame) -> DataFrame:
    """Build one keyed message per valid quote, timestamped with its snapshot's fetch time."""
    wire_ticks = (
        validate_quotes(snapshots, producers)
        .where("reason IS NULL")
        .withColumns(
            {"event_time": col("time_text"), "ingest_ts": unix_millis("fetched_at")}
        )
    )
    return encode(
        wire_ticks.select(
            "snapshot_id", "quote_pos", "fetched_at", *schemas.WIRE_TICK.names
        )
    )


def find_rejected_quotes(snapshots: DataFrame, producers: DataFrame) -> DataFrame:
    """Return the snapshots and quotes that ``build_quote_messages`` rejects, with reason and raw text."""
    return (
        validate_quotes(snapshots, producers)
        .where("reason IS NOT NULL")
        .drop("time_text", "source", "price")
    )


def explode_watchlists(producers: DataFrame) -> DataFrame:
    """Return one row per producer and watchlist symbol."""
    return producers.select(
        "producer_id", explode(parse_watchlist("watchlist")).alias("symbol")
    )


def compute_watchlist_coverage(producers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the successful polls quoting each watchlist symbol per producer, with the latest quote time."""
    symbols = explode(array_distinct(_parse_quotes("payload")["symbol"]))
    coverage = (
        snapshots.where("http_status = 200")
        .distinct()
        .select("producer_id", "fetched_at", symbols.alias("symbol"))
        .groupBy("producer_id", "symbol")
        .agg(
            count("*").alias("n_snapshots"), F.max("fetched_at").alias("last_quoted_at")
        )
    )
    return (
        explode_watchlists(producers)
        .join(coverage, ["producer_id", "symbol"], "left")
        .fillna({"n_snapshots": 0})
    )


def compute_poll_health(producers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report each producer's failed polls and gaps longer than twice its configured poll interval."""
    poll_counts = (
        snapshots.select("producer_id", "fetched_at", "snapshot_id", "http_status")
        .distinct()
        .groupBy("producer_id", "fetched_at")
        .agg(
            count("*").alias("polls"), expr("count_if(http_status = 200) AS successes")
        )
    )
    poll_intervals = producers.select("producer_id", "poll_seconds")
    poll_gaps = with_running_aggregates(
        lookup_join(poll_counts, poll_intervals, ["producer_id"], "fetched_at"),
        keys=["producer_id"],
        order=["fetched_at"],
        slice_by=interval_index("fetched_at", MINUTE),
        previous=RunningAggregate(F.max, "fetched_at", exclusive=True),
    ).withColumn("gap", seconds_between("previous", "fetched_at"))
    # Each additional poll with the same timestamp counts as a gap of zero.
    health = poll_gaps.groupBy("producer_id").agg(
        expr("sum(polls) AS n_polls"),
        expr("sum(polls - successes) AS n_failed"),
        expr(
            "count_if(gap > 2 * poll_seconds) + sum(if(poll_seconds < 0, polls - 1, 0)) AS n_overdue"
        ),
        expr("if(sum(polls) > 1, coalesce(max(gap), 0), NULL) AS longest_gap_seconds"),
        expr("max(fetched_at) FILTER (WHERE successes > 0) AS last_success_at"),
    )
    all_producers = producers.select("producer_id").join(health, "producer_id", "left")
    return all_producers.fillna(0, ["n_polls", "n_failed", "n_overdue"])
