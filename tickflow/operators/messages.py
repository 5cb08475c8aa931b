"""Encoding, decoding and validation of keyed JSON tick messages.

All transformations are row-level, so batch and streaming jobs share one definition of a tick.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    timestamp_millis,
    to_json,
    when,
)

from tickflow import schemas
from tickflow.functions.prices import is_finite
from tickflow.functions.strict_json import (
    preserve_number_literal,
    evaluate_once,
    parse_json,
)
from tickflow.functions.symbols import decode_key, decode_utf8
from tickflow.functions.times import MAX_EPOCH_MILLIS

# IDs derived from a tick's log position start here; lower values are reserved for serial IDs.
FIRST_POSITION_ID = 1 << 62
_OFFSET_BITS = 48

_REJECT_REASON_EXPR = f"""
    CASE WHEN symbol IS NULL THEN 'no_symbol'
         WHEN price IS NULL THEN 'no_price'
         WHEN ingest_ts IS NULL OR ingest_ts < 0 OR ingest_ts > {MAX_EPOCH_MILLIS} THEN 'no_time'
    END"""


def encode(wire_ticks: DataFrame) -> DataFrame:
    """Replace the five wire fields with UTF-8 encoded ``msg_key`` (the symbol) and ``msg_value`` (JSON)."""
    fields = schemas.WIRE_TICK.names
    payload = to_json(struct(*fields), {"ignoreNullFields": "false"})
    # Spark quotes NaN and the infinities, but the wire format does not treat a quoted price as a number.
    unquoted = regexp_replace(payload, ',"price":"(NaN|-?Infinity)"', ',"price":$1')
    payload = when(is_finite("price"), payload).otherwise(unquoted)
    key = nullif(col("symbol"), lit(""))
    encoded_cols = {"msg_key": key.cast("binary"), "msg_value": payload.cast("binary")}
    return wire_ticks.withColumns(encoded_cols).drop(*fields)


def decode(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the five wire fields. Missing or mistyped fields are null; bad input never raises."""
    payload = decode_utf8("msg_value")

    def undo_coercion(wire: Column) -> Column:
        fields = {name: wire[name] for name in schemas.WIRE_TICK.names}
        fields |= {
            name: preserve_number_literal(wire[name], payload, name)
            for name in ("symbol", "source", "event_time")
        }
        fields["price"] = _null_if_quoted(wire["price"], payload)
        return struct(
            wire.isNotNull().alias("is_object"),
            *[value.alias(name) for name, value in fields.items()],
        )

    # Both steps use generators so that Spark does not inline them into downstream filters.
    parsed = messages.withColumn(
        "wire", evaluate_once(parse_json(payload, schemas.WIRE_TICK))
    )
    return parsed.select(*messages.columns, inline(array(undo_coercion(col("wire")))))


def _null_if_quoted(price: Column, payload: Column) -> Column:
    """Return ``price``, or null if it was a quoted string in the payload.

    Spark also parses a quoted "NaN" or "Infinity" as a number. Reparsing with a digit in its place
    distinguishes the quoted form from the unquoted one.
    """
    reparsed = from_json(
        regexp_replace(payload, "NaN|Infinity|INF", "0"), "price double"
    )
    return when(
        price.isNull() | is_finite(price) | reparsed["price"].isNotNull(), price
    )


def with_reject_reason(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``reason``: the first failed validation rule, or null for a valid tick."""
    return decode(messages).withColumn("reason", expr(_REJECT_REASON_EXPR))


def clean_ticks(messages: DataFrame) -> DataFrame:
    """Return the messages that have a symbol, a price and a timestamp, with their fields as columns.

    ``event_time`` is derived from ``ingest_ts``; the original timestamp string moves to ``time_text``.
    Unusual but well-formed values, such as an empty symbol or a negative price, are kept.
    """
    return select_valid_ticks(with_reject_reason(messages))


def select_valid_ticks(validated: DataFrame) -> DataFrame:
    """Select the valid ticks from the output of ``with_reject_reason``."""
    time_cols = {
        "time_text": col("event_time"),
        "event_time": timestamp_millis("ingest_ts"),
    }
    return (
        validated.where("reason IS NULL")
        .withColumns(time_cols)
        .drop("reason", "is_object")
    )


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that ``clean_ticks`` rejects, each with its ``reason``."""
    validated = with_reject_reason(messages)
    return validated.where("reason IS NOT NULL").select(*messages.columns, "reason")


def as_table_rows(ticks: DataFrame) -> DataFrame:
    """Convert cleaned ticks to the tick table schema, adding an ID and a load timestamp.

    The ID packs the partition (below 2**14) and offset (below 2**48). It needs no counter, is stable
    across replays, and preserves each symbol's log order.
    """
    tick_id_expr = (
        f"{FIRST_POSITION_ID} | shiftleft(log_partition, {_OFFSET_BITS}) | log_offset"
    )
    return ticks.selectExpr(
        f"{tick_id_expr} AS tick_id",
        *schemas.TICK.names,
        "current_timestamp() AS processed_at",
        *schemas.LOG_POSITION.names,
    )


def inspect(messages: DataFrame) -> DataFrame:
    """Return every message with its log position, decoded key and any parseable fields."""
    return decode(messages).select(
        *schemas.LOG_POSITION.names,
        decode_key("msg_key").alias("key_text"),
        length("msg_value").alias("value_bytes"),
        "is_object",
        *schemas.WIRE_TICK.names,
    )
