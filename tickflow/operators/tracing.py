"""Quote tracing across the log, tick table and lake. They share no ID, so records are matched by content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from tickflow.operators.copies import DEDUP_KEY
from tickflow.operators.joins import lookup_join
from tickflow.operators.messages import clean_ticks
from tickflow.operators.quotes import validate_quotes
from tickflow.operators.series import (
    RunningAggregate,
    serial_slice,
    with_running_aggregates,
)
from tickflow.sources.scratch import materialize

_QUOTE_KEY = ["snapshot_id", "quote_pos"]
_LOST_AT_EXPR = """
    CASE WHEN in_table AND in_lake THEN NULL
         WHEN in_table THEN 'lake'
         WHEN in_lake THEN 'table'
         WHEN in_log THEN 'ingest'
         ELSE 'publish'
    END AS lost_at"""


def trace_quotes(
    snapshots: DataFrame,
    producers: DataFrame,
    messages: DataFrame,
    ticks: DataFrame,
    lake: DataFrame,
) -> DataFrame:
    """Return each valid quote with ``in_log``, ``in_table`` and ``in_lake`` flags and its ``lost_at`` stage.

    The nth quote with a given dedup key has reached a store if that store holds at least n ticks with
    the key. Per-key counts are enough for unique quotes, so only duplicates are sorted and numbered.
    """
    valid_quotes = validate_quotes(snapshots, producers).where("reason IS NULL")
    quotes = materialize(
        valid_quotes.withColumn(
            "event_time", timestamp_millis(unix_millis("fetched_at"))
        ).select(*_QUOTE_KEY, *DEDUP_KEY)
    )
    stores = {"log": clean_ticks(messages), "table": ticks, "lake": lake}
    combined = quotes
    for name, store_df in stores.items():
        combined = combined.unionByName(
            store_df.select(*DEDUP_KEY, lit(name).alias("store")),
            allowMissingColumns=True,
        )
    count_cols = [f"n_{name}" for name in stores]
    # Grouping normalizes -0.0 to 0.0, so preserve the quote's original price as an aggregate.
    key_counts = materialize(
        combined.groupBy(
            "event_time", "symbol", "source", col("price").alias("equal_price")
        )
        .agg(
            count("snapshot_id").alias("n_quotes"),
            expr("max(price) FILTER (WHERE store IS NULL) AS price"),
            *[F.max(name).alias(name) for name in _QUOTE_KEY],
            *[
                count_if(col("store") == name).alias(count_col)
                for name, count_col in zip(stores, count_cols)
            ],
        )
        .where("n_quotes > 0")
    )

    # Wrap the join key in a struct so that rows with a null source still match.
    join_key = struct(*DEDUP_KEY).alias("kind")
    duplicate_keys = key_counts.where("n_quotes > 1").select(join_key, *count_cols)
    duplicates = materialize(
        lookup_join(
            quotes.select("*", join_key), duplicate_keys, ["kind"], struct(*_QUOTE_KEY)
        ).drop("kind")
    )
    numbered = with_running_aggregates(
        duplicates,
        DEDUP_KEY,
        _QUOTE_KEY,
        serial_slice("snapshot_id"),
        nth=RunningAggregate(F.sum, lit(1)),
    )
    unique_quotes = key_counts.where("n_quotes = 1").withColumn("nth", lit(1))
    return (
        numbered.union(unique_quotes.select(numbered.columns))
        .selectExpr(
            *_QUOTE_KEY,
            "symbol",
            "price",
            "source",
            "event_time",
            *[f"nth <= n_{s} AS in_{s}" for s in stores],
        )
        .selectExpr("*", _LOST_AT_EXPR)
    )
