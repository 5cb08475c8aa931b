import json
import math

from tests.building import T0, make_df, to_epoch_millis, make_raw_message
from tests.comparing import to_sorted_rows
from tickflow import schemas
from tickflow.operators import log_audit, messages, quotes
from tickflow.sources.message_log import KafkaTopic, from_kafka


def value(**overrides: str | None) -> bytes:
    """Build a message value from valid defaults, overriding fields with raw JSON text (None omits a field)."""
    fields = {
        "symbol": '"AAA"',
        "price": "1.5",
        "ingest_ts": str(to_epoch_millis(T0)),
        **overrides,
    }
    return (
        "{"
        + ",".join(
            f'"{name}":{raw_json}' for name, raw_json in fields.items() if raw_json
        )
        + "}"
    ).encode()


# Synthetic messages, many deliberately malformed, mapped to their rejection reason (None if valid).
REJECTION_REASONS = {
    value(): None,
    value(event_time='"1999"', extra='{"price":"x"}'): None,
    value(symbol='""', price="-1"): None,
    value(symbol="7", price="NaN"): None,
    value(price="-Infinity", ingest_ts="0"): None,
    value(price="1e999", ingest_ts="253402300799999"): None,
    b" \n" + value() + b"\r\n": None,
    None: "no_symbol",
    b"": "no_symbol",
    value()[:-1]: "no_symbol",
    value() + b"]": "no_symbol",
    value() + b"," + value(): "no_symbol",
    value() + b"," + value() + b"]": "no_symbol",
    value() + b",null] junk": "no_symbol",
    value(symbol="007"): "no_symbol",
    value()[:-1] + b",}": "no_symbol",
    b"[" + value() + b"]": "no_symbol",
    value(symbol=None, Symbol='"AAA"'): "no_symbol",
    value(symbol="null", price=None): "no_symbol",
    value(price='"1.5"'): "no_price",
    value(price='"NaN"'): "no_price",
    value(price='"Infinity"', other="NaN"): "no_price",
    value(price=None, ingest_ts=None): "no_price",
    value(ingest_ts='"5"'): "no_time",
    value(ingest_ts="1e3"): "no_time",
    value(ingest_ts="-1"): "no_time",
    value(ingest_ts="253402300800000"): "no_time",
    value(ingest_ts=str(2**63 - 1)): "no_time",
}


def make_log_df(spark, values):
    return make_df(
        spark,
        schemas.TICK_MESSAGES,
        [make_raw_message(*offset_and_value) for offset_and_value in enumerate(values)],
    )


def test_each_message_is_accepted_or_rejected_by_first_failed_check(spark):
    log_df = make_log_df(spark, REJECTION_REASONS)
    valid_df = messages.clean_ticks(log_df).selectExpr("msg_value", "string(NULL)")
    outcomes = to_sorted_rows(
        valid_df.union(
            messages.find_rejected_messages(log_df).select("msg_value", "reason")
        )
    )
    assert len(outcomes) == len(REJECTION_REASONS)
    assert dict(outcomes) == REJECTION_REASONS


def test_decode_preserves_numeric_literals_in_string_fields(spark):
    literals = ["7.50", "1e3", "NaN", "-Infinity", "-0", "7"]
    values = [
        value(symbol=literal, source=literal, event_time=literal)
        for literal in literals
    ]
    decoded_df = messages.decode(
        make_log_df(spark, [*values, value(symbol='"\\"NaN\\""', source='"7.50"')])
    )
    assert [
        tuple(row)
        for row in decoded_df.select("symbol", "source", "event_time").collect()
    ] == [
        *[(literal,) * 3 for literal in literals],
        ('"NaN"', "7.50", None),
    ]


def test_quote_payloads_are_parsed_strictly_and_validated_per_element(spark):
    # Synthetic payloads, most deliberately malformed, mapped to the (symbol, reason) of each output row.
    valid_quote = '{"symbol":"A","price":"1"}'
    payloads = {
        f"[{valid_quote}],[]] junk": [(None, "bad_payload")],
        f"[{valid_quote}],[{valid_quote}]]": [(None, "bad_payload")],
        f'[5,{{"symbol":"B","symbol":"A","price":1}},{valid_quote}]': [
            (None, "no_symbol"),
            ("A", None),
            ("A", None),
        ],
        f'[{json.dumps(valid_quote)},[{valid_quote}],null,{{"symbol":"A","price":NaN}}]': [
            (None, "no_symbol")
        ]
        * 3
        + [("A", None)],
        '[{"symbol":7.50,"price":1},{"symbol" : 1e3},{"symbol":NaN}]': [
            ("7.50", None),
            ("1e3", "not_watched"),
            ("NaN", "not_watched"),
        ],
    }
    snapshots_df = make_df(
        spark,
        schemas.QUOTE_SNAPSHOTS,
        [(i, 1, T0, 200, payload) for i, payload in enumerate(payloads)],
    )
    validated_df = quotes.validate_quotes(
        snapshots_df, make_df(spark, schemas.PRODUCERS, [(1, None, "a,7.50", 2.0)])
    )
    outcomes = to_sorted_rows(
        validated_df.select("snapshot_id", "quote_pos", "symbol", "reason")
    )
    assert [row[2:] for row in outcomes] == [
        outcome for expected in payloads.values() for outcome in expected
    ]


def test_encode_decode_round_trip(spark):
    prices = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        math.nan,
        math.inf,
        -math.inf,
    ]
    symbols = ["AAA", "", '雲"\\\n', ',"price":"NaN"']
    ticks = [(symbol, price, None, "text", 7) for symbol in symbols for price in prices]
    encoded_df = messages.encode(make_df(spark, schemas.WIRE_TICK, ticks))

    decoded_df = messages.decode(encoded_df).select(schemas.WIRE_TICK.names)
    assert repr([tuple(row) for row in decoded_df.collect()]) == repr(ticks)
    for (key, body), tick in zip(encoded_df.collect(), ticks):
        assert key == (tick[0].encode() or None)
        assert repr(tuple(json.loads(body).values())) == repr(tick)


def test_json_field_profile_uses_last_value_of_duplicate_key(spark):
    long_text = json.dumps('"quoted" \\ ' * 50_000).encode()
    profile_df = log_audit.profile_json_fields(
        make_log_df(spark, [b'{"a":1,"b":' + long_text + b',"a":"1"}'])
    )
    assert to_sorted_rows(
        profile_df.select("field_name", "json_type", "n_messages")
    ) == [
        ("a", "string", 1),
        ("b", "string", 1),
    ]


def test_from_kafka_maps_records_to_log_schema(spark):
    kafka_df = spark.createDataFrame(
        [(b"AAA", value(), "prices", 3, 9, T0, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, kind int",
    )
    log_df = from_kafka(kafka_df)
    assert log_df.schema == schemas.TICK_MESSAGES
    assert to_sorted_rows(log_df) == [(3, 9, b"AAA", value(), T0)]


def test_kafka_options_can_be_overridden(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "prices", {"kafka.retries": "9"})
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert topic.writer_options()["kafka.acks"] == "all"
    assert topic.writer_options()["kafka.retries"] == "9"
