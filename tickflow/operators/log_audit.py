"""Content and data quality reports on the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    unix_millis,
)
from pyspark.sql.types import MapType, NumericType

from tickflow import schemas
from tickflow.functions.strict_json import evaluate_once, parse_json
from tickflow.functions.symbols import key_or_empty, decode_key, decode_utf8
from tickflow.functions.times import parse_iso_timestamp
from tickflow.operators.messages import clean_ticks
from tickflow.operators.series import (
    RunningAggregate,
    serial_slice,
    with_running_aggregates,
)
from tickflow.sources.scratch import materialize

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Infers a value's JSON type from its first character. Strings must already be prefixed with "s".
_JSON_TYPE_EXPR = """
    CASE WHEN initial IS NULL THEN 'null'
         WHEN initial = 's' THEN 'string'
         WHEN initial = '{' THEN 'object'
         WHEN initial = '[' THEN 'array'
         WHEN initial IN ('t', 'f') THEN 'boolean'
         ELSE 'number'
    END"""


def summarize_topic(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and payload size per partition and key."""
    key_stats = messages.groupBy(
        "log_partition", key_or_empty("msg_key").alias("key")
    ).agg(
        expr("count(*) AS n_messages"),
        expr("min(log_offset) AS first_offset"),
        expr("max(log_offset) AS last_offset"),
        expr("sum(coalesce(length(msg_value), 0)) AS value_bytes"),
        expr("max(appended_at) AS last_appended_at"),
    )
    return key_stats.select(
        "log_partition",
        F.hex("key").alias("key_hex"),
        decode_key("key").alias("key_text"),
        *key_stats.columns[2:],
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times per top-level field and JSON type.

    Parsing an object as a string map drops the quotes that distinguish "1" from 1, so every string
    is first prefixed with "s". Messages are aggregated by field signature (field names and the first
    character of each value), so only distinct signatures are exploded.
    """
    prefixed_json = regexp_replace(
        decode_utf8("msg_value"), _JSON_STRING_PATTERN, '"s$1"'
    )
    fields = parse_json(prefixed_json, MapType(schemas.STRING, schemas.STRING))
    signature_stats = (
        messages.select("appended_at", evaluate_once(fields).alias("fields"))
        .groupBy(
            expr("map_keys(fields) AS names"),
            expr("transform(map_values(fields), value -> left(value, 1)) AS initials"),
        )
        .agg(
            count("*").alias("n_messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    expected_types = [
        (field.name, "number" if isinstance(field.dataType, NumericType) else "string")
        for field in schemas.WIRE_TICK
    ]
    return (
        signature_stats.selectExpr("*", "explode(array_distinct(names)) AS name")
        # If an object has duplicate field names, use the last occurrence.
        .selectExpr(
            "*",
            "element_at(initials, -int(array_position(reverse(names), name))) AS initial",
        )
        .groupBy(
            expr("substring(name, 2) AS field_name"),
            expr(f"{_JSON_TYPE_EXPR} AS json_type"),
        )
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "expected",
            array("field_name", "json_type").isin(
                [lit(list(e)) for e in expected_types]
            ),
        )
    )


def clock_mismatches(messages: DataFrame) -> DataFrame:
    """Return ticks whose ISO timestamp is missing, unparseable or not equal to ``ingest_ts`` in milliseconds."""
    problem_expr = """
        CASE WHEN time_text IS NULL THEN 'missing'
             WHEN skew_ms IS NULL THEN 'unreadable'
             ELSE 'skewed'
        END"""
    skew_ms = unix_millis(parse_iso_timestamp("time_text")) - col("ingest_ts")
    return (
        clean_ticks(messages)
        .withColumn("skew_ms", evaluate_once(skew_ms))
        .where("skew_ms IS DISTINCT FROM 0")
        .selectExpr(
            "log_partition",
            "log_offset",
            "symbol",
            f"{problem_expr} AS problem",
            "skew_ms",
        )
    )


def audit_integrity(messages: DataFrame) -> DataFrame:
    """Count missing offsets, cross-partition keys, key/symbol mismatches and out-of-order ticks per partition."""
    key_stats = messages.groupBy(
        "log_partition", key_or_empty("msg_key").alias("key")
    ).agg(
        count("*").alias("n"),
        F.min("log_offset").alias("low"),
        F.max("log_offset").alias("high"),
    )
    partition_stats = (
        key_stats.selectExpr(
            "*", "length(key) > 0 AND count(*) OVER (PARTITION BY key) > 1 AS is_shared"
        )
        .groupBy("log_partition")
        .agg(
            expr("sum(n) AS n_messages"),
            expr("max(high) - min(low) + 1 - sum(n) AS n_missing_offsets"),
            expr("count_if(is_shared) AS n_shared_keys"),
        )
    )

    is_wrong_key = (key_or_empty("msg_key") != col("symbol").cast("binary")).alias(
        "is_wrong_key"
    )
    ticks = clean_ticks(messages).select(
        "log_partition", "log_offset", "symbol", "ingest_ts", is_wrong_key
    )
    ticks_with_max_ts = with_running_aggregates(
        materialize(ticks),
        keys=["log_partition", "symbol"],
        order=["log_offset"],
        slice_by=serial_slice("log_offset"),
        newest=RunningAggregate(F.max, "ingest_ts"),
    )
    tick_stats = ticks_with_max_ts.groupBy("log_partition").agg(
        expr("count_if(is_wrong_key) AS n_wrong_key"),
        expr("count_if(ingest_ts < newest) AS n_out_of_order"),
    )
    return partition_stats.join(tick_stats, "log_partition", "left").fillna(
        0, ["n_wrong_key", "n_out_of_order"]
    )
