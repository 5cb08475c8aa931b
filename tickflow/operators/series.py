"""Skew-resistant window calculations that avoid processing a whole key in one task.

A window partitioned by ``symbol`` would sort all of a hot symbol's rows on a single core. These
functions split each key's series into slices and run the window per slice. State is passed between
slices as one aggregate row (``with_running_aggregates``) or as a short overlap (``with_overlap``).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    unix_seconds,
)

from tickflow.functions import ColumnOrName, as_column
from tickflow.functions.times import SECOND, interval_index, to_whole_seconds
from tickflow.operators.joins import lookup_join
from tickflow.sources.scratch import materialize

# Slices of a unique serial number, such as an offset or a tick ID, hold at most 2**16 rows.
_SERIAL_SLICE_BITS = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the current and all preceding rows.

    ``ahead`` uses the following rows instead, and ``exclusive`` excludes the current row. The exclusive
    maximum of a struct whose first field is the sort key therefore gives the previous row.
    """

    combine: Callable[[str], Column]
    value: ColumnOrName
    ahead: bool = False
    exclusive: bool = False


def serial_slice(serial: ColumnOrName) -> Column:
    """Return a slice number that is non-decreasing in ``serial``."""
    return shiftright(serial, _SERIAL_SLICE_BITS)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: ColumnOrName,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate per keyword argument, partitioned by ``keys`` and sorted by ``order``.

    ``slice_by`` must be non-decreasing in ``order``. Each slice gets a seed row with the aggregate of
    the preceding slices, so a window partition holds either one slice or one row per slice of a key.

    ``df`` is read twice, for the slice totals and for the rows themselves. Spark reuses an upstream
    shuffle only if the aggregates need all of its columns; otherwise, materialize expensive input first.
    """
    value_cols = {name: as_column(agg.value) for name, agg in aggregates.items()}
    sliced = df.withColumns(
        {"_slice": as_column(slice_by), "_is_row": lit(True), **value_cols}
    )
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *[agg.combine(name).alias(name) for name, agg in aggregates.items()]
    )

    seed_cols, running_cols = {}, {}
    for name, agg in aggregates.items():
        direction = desc if agg.ahead else asc
        key_window = Window.partitionBy(*keys).orderBy(direction("_slice"))
        seed_cols[name] = agg.combine(name).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(
            "_is_row", *map(direction, order)
        )
        frame = slice_window.rowsBetween(
            Window.unboundedPreceding, -1 if agg.exclusive else 0
        )
        running_cols[name] = agg.combine(name).over(frame)

    seed_rows = slice_totals.withColumns({"_is_row": lit(False), **seed_cols})
    combined = sliced.unionByName(seed_rows, allowMissingColumns=True)
    return combined.withColumns(running_cols).where("_is_row").drop("_slice", "_is_row")


def with_balanced_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order``, adding the partition ID as ``slice`` and a sequential ``place`` within it.

    Use this when the sort key has no natural boundaries. Slices are roughly equal in size. Spark finds
    their bounds by sampling, so the result is materialized to keep them stable for downstream steps.
    """
    position_cols = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order``, regardless of data distribution.

    Rows are shuffled once. Their positions are then offset by the sizes of the preceding slices.
    """
    sliced = with_balanced_slices(df, [*keys, *order])
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(*keys, "slice").alias("part")
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(count("*").alias("size"), F.max("place").alias("last_place"))
        .select(join_key, (running_count - col("last_place")).alias("shift"))
    )
    joined = lookup_join(sliced.select("*", join_key), offsets, ["part"], "place")
    return joined.select(*df.columns, (col("place") + col("shift")).alias(output_col))


def with_overlap(
    df: DataFrame, time_col: str, width: timedelta, reach: timedelta
) -> DataFrame:
    """Assign rows to a time ``slice`` of ``width`` and replicate them into other slices within ``reach``.

    A window partitioned by key and slice can then look back up to ``reach`` from each row, or ahead if
    ``reach`` is negative. Filter on ``is_own`` afterwards to drop the replicated rows.
    """
    own_slice = interval_index(time_col, width)
    end_slice = floor(
        (unix_seconds(time_col) + reach // SECOND) / to_whole_seconds(width)
    )
    replicated = df.withColumn("slice", explode(sequence(own_slice, end_slice)))
    return replicated.withColumn("is_own", col("slice") == own_slice)
