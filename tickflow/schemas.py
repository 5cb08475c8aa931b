"""Explicit schemas for the feed's tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


LOG_POSITION = columns(log_partition=LONG, log_offset=LONG)
TICK = columns(
    symbol=STRING, price=DOUBLE, source=STRING, event_time=TIMESTAMP, ingest_ts=LONG
)

# Wire format of a tick in a message, where event_time is an ISO-8601 string.
WIRE_TICK = columns(
    symbol=STRING, price=DOUBLE, source=STRING, event_time=STRING, ingest_ts=LONG
)

PRICE_TICKS = columns(columns(tick_id=LONG), TICK, processed_at=TIMESTAMP)
LAKE_TICKS = columns(TICK, dt=DATE)
TICK_MESSAGES = columns(
    LOG_POSITION, msg_key=BINARY, msg_value=BINARY, appended_at=TIMESTAMP
)
MINUTE_BARS = columns(
    symbol=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    avg_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    n_ticks=LONG,
)
QUOTE_SNAPSHOTS = columns(
    snapshot_id=LONG,
    producer_id=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=STRING,
)
PRODUCERS = columns(
    producer_id=LONG, source=STRING, watchlist=STRING, poll_seconds=DOUBLE
)
CONSUMER_OFFSETS = columns(
    consumer_group=STRING, log_partition=LONG, next_offset=LONG, committed_at=TIMESTAMP
)
DASHBOARD_VIEWS = columns(
    view_id=LONG, viewed_at=TIMESTAMP, symbol=STRING, lookback_minutes=INT
)
TRADING_PAIRS = columns(symbol=STRING, base_asset=STRING, quote_asset=STRING)
SYMBOL_LABELS = columns(symbol=STRING, display_name=STRING)

BY_TABLE = {
    "price_ticks": PRICE_TICKS,
    "lake_ticks": LAKE_TICKS,
    "tick_messages": TICK_MESSAGES,
    "minute_bars": MINUTE_BARS,
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "producers": PRODUCERS,
    "consumer_offsets": CONSUMER_OFFSETS,
    "dashboard_views": DASHBOARD_VIEWS,
    "trading_pairs": TRADING_PAIRS,
    "symbol_labels": SYMBOL_LABELS,
    "audit_snapshots": QUOTE_SNAPSHOTS,
    "audit_messages": TICK_MESSAGES,
    "audit_ticks": PRICE_TICKS,
    "audit_lake": LAKE_TICKS,
}
