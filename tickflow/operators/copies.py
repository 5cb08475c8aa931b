"""Deduplicate and compare ticks by content.

Ticks are duplicates if symbol, price, source and event time (the dedup key) are equal; null equals null
and NaN equals NaN. Duplicates are counted before any shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from tickflow.functions.times import HOUR, interval_start
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import (
    RunningAggregate,
    serial_slice,
    with_running_aggregates,
)
from tickflow.sources.scratch import materialize

DEDUP_KEY = ["event_time", "symbol", "price", "source"]


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the tick with the lowest id for each dedup key, with the key's row count in ``n_copies``."""
    non_key_columns = [name for name in ticks.columns if name not in DEDUP_KEY]
    deduplicated = ticks.groupBy(*DEDUP_KEY).agg(
        *[min_by(name, "tick_id").alias(name) for name in non_key_columns],
        count("*").alias("n_copies"),
    )
    return deduplicated.select(*ticks.columns, "n_copies")


def subtract_stored_ticks(
    incoming: DataFrame, stored: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the multiset difference of ``incoming`` minus ``stored``, compared on the dedup key.

    For each key, the first duplicates in ``order`` are treated as already stored. ``order`` must be unique
    and end in a sequence number, which is used to split a key's duplicates into slices of bounded size.

    A single count per key resolves nearly all rows. Sorting is only needed for keys that occur more than
    once in ``incoming``, and more often than in ``stored``. The result is materialized, so it is
    unaffected by later changes to the inputs.
    """
    # Grouping normalises -0.0 to 0.0, so the price is also kept as a value column.
    value_columns = [
        name for name in incoming.columns if name == "price" or name not in DEDUP_KEY
    ]
    key_counts = materialize(
        incoming.withColumn("is_offered", lit(True))
        .unionByName(stored.select(*DEDUP_KEY), allowMissingColumns=True)
        .groupBy("event_time", "symbol", "source", col("price").alias("equal_price"))
        .agg(
            expr("count(is_offered) AS n_offered"),
            expr("count_if(is_offered IS NULL) AS n_stored"),
            *[F.max(name).alias(name) for name in value_columns],
        )
        .where("n_offered > n_stored")
        .drop("equal_price")
    )
    # Wrap the join key in a struct so that it still matches when the source is null.
    join_key = struct(*DEDUP_KEY).alias("kind")
    duplicate_keys = key_counts.where("n_offered > 1").select(join_key, "n_stored")
    duplicates = lookup_join(
        incoming.select("*", join_key),
        duplicate_keys,
        ["kind"],
        spread_by=struct(*order),
    )
    ranked = with_running_aggregates(
        materialize(duplicates.drop("kind")),
        keys=DEDUP_KEY,
        order=order,
        slice_by=struct(*order[:-1], serial_slice(order[-1]).alias("part")),
        copy_no=RunningAggregate(F.sum, lit(1)),
    )
    unique_ticks = key_counts.where("n_offered = 1").select(incoming.columns)
    return unique_ticks.union(
        ranked.where("copy_no > n_stored").select(incoming.columns)
    )


def reconcile_lake(table: DataFrame, lake: DataFrame) -> DataFrame:
    """Count the ticks in both stores, only in the table and only in the lake, per symbol and hour."""
    combined = table.selectExpr(*DEDUP_KEY, "true AS is_table").unionByName(
        lake.where("event_time IS NOT NULL").selectExpr(*DEDUP_KEY, "false AS is_table")
    )
    return (
        combined.groupBy(*DEDUP_KEY)
        .agg(
            expr("count_if(is_table) AS in_table"),
            expr("count_if(NOT is_table) AS in_lake"),
        )
        .groupBy("symbol", interval_start("event_time", HOUR).alias("hour_start"))
        .agg(
            expr("sum(least(in_table, in_lake)) AS in_both"),
            expr("sum(greatest(in_table - in_lake, 0)) AS only_in_table"),
            expr("sum(greatest(in_lake - in_table, 0)) AS only_in_lake"),
        )
    )
