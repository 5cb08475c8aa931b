"""Batch loading and deduplication jobs for the tick table."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from tickflow import schemas
from tickflow.functions.times import MICROSECOND, MINUTE, interval_start
from tickflow.jobs.bars import (
    is_in_closed_minute,
    get_latest_event_time,
    repair,
    union_with_archived,
)
from tickflow.operators.consumers import get_committed_offsets
from tickflow.operators.copies import subtract_stored_ticks, deduplicate_ticks
from tickflow.operators.joins import lookup_join
from tickflow.operators.messages import FIRST_POSITION_ID, as_table_rows, clean_ticks
from tickflow.sources.scratch import cached, materialize
from tickflow.sources.tables import TICKS_LAYOUT, ParquetTable, Table
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming.producer import DEFAULT_PARTITIONS, Publisher

BACKFILL_GROUP = "backfill"

# Layout of the deduplicated tick table. Readers using the standard tick layout ignore the extra column.
DISTINCT_TICKS = replace(
    TICKS_LAYOUT, schema=schemas.columns(TICKS_LAYOUT.schema, n_copies=schemas.LONG)
)


def backfill_from_quotes(
    snapshots: DataFrame,
    producers: DataFrame,
    warehouse: Warehouse,
    n_partitions: int = DEFAULT_PARTITIONS,
    wait: timedelta | None = None,
    lake: Table | None = None,
) -> None:
    """Backfill the log, the tick table and the bar table from quote snapshots.

    Only messages since the last backfill are read, and only the affected bars are repaired.
    Ticks already archived in ``lake`` (the warehouse's by default) are not reloaded. If ``wait`` is set,
    minutes that are still open are left to the streaming job.
    """
    publisher = Publisher(warehouse.log, n_partitions)
    ticks = warehouse.ticks
    lake = lake or warehouse.lake
    publisher.publish(snapshots, producers)
    committed_offsets = _get_committed_offsets(warehouse.commits, BACKFILL_GROUP)
    end_offsets = {
        p: end
        for p, end in enumerate(publisher.next_offsets())
        if end > committed_offsets.get(p, 0)
    }
    if not end_offsets:
        return

    is_unread = " OR ".join(
        f"log_partition = {p} AND log_offset >= {committed_offsets.get(p, 0)}"
        for p in end_offsets
    )
    with cached(
        as_table_rows(clean_ticks(warehouse.log.read().where(is_unread)))
    ) as batch:
        prev_max_time = (
            get_latest_event_time(ticks, lake)
            if ticks.exists() or lake.exists()
            else None
        )
        ticks.append(lake.missing(ticks.missing(batch)))
        affected = (
            batch
            if prev_max_time is None
            else _read_affected_minute_ticks(batch, prev_max_time, wait, ticks, lake)
        )
        repair(
            (
                affected
                if wait is None
                else affected.where(is_in_closed_minute(ticks, lake, wait))
            ),
            warehouse.bars,
        )
    commit_values = ", ".join(f"({p}, {end})" for p, end in end_offsets.items())
    warehouse.commits.append(
        warehouse.spark.sql(
            f"SELECT '{BACKFILL_GROUP}' AS consumer_group, *, current_timestamp() AS committed_at "
            f"FROM VALUES {commit_values} AS ends (log_partition, next_offset)"
        ).coalesce(1)
    )


def _get_committed_offsets(commits: Table, group: str) -> dict[int, int]:
    """Return the next offset for ``group`` to read in each partition."""
    if not commits.exists():
        return {}
    committed_offsets = get_committed_offsets(
        commits.read().where(col("consumer_group") == group)
    )
    return dict(committed_offsets.select("log_partition", "next_offset").collect())


def _read_affected_minute_ticks(
    batch: DataFrame,
    prev_max_time: Column,
    wait: timedelta | None,
    ticks: Table,
    lake: Table,
) -> DataFrame:
    """Read all stored and archived ticks for the minutes that ``batch`` spans or that were previously open."""
    times = ("event_time", prev_max_time, prev_max_time - (wait or timedelta(0)))
    starts = [interval_start(time, MINUTE) for time in times]
    bounds = batch.select(
        array(*starts, *[start + (MINUTE - MICROSECOND) for start in starts]).alias(
            "bounds"
        )
    )
    boundary_times = bounds.distinct().select(explode("bounds").alias("event_time"))
    return union_with_archived(
        ticks.read_around(boundary_times), lake.read_around(boundary_times)
    )


def merge_log(messages: DataFrame, ticks: Table) -> DataFrame:
    """Append and return the ticks in the log that are missing from the table, matching by content.

    Use this to recover from a lost checkpoint. A tick that appears three times in the log and once in
    the table is appended twice. New rows continue the table's serial IDs in log order, with gaps.
    """
    position_cols = schemas.LOG_POSITION.names
    log_ticks = materialize(
        clean_ticks(messages).select(*position_cols, *schemas.TICK.names)
    )
    missing_ticks = subtract_stored_ticks(
        log_ticks, ticks.read_around(log_ticks), position_cols
    )
    serial_id_ticks = ticks.read().where(col("tick_id") < FIRST_POSITION_ID)
    next_id = (serial_id_ticks.agg(F.max("tick_id")).first()[0] or 0) + 1
    # Log position gives a total order, so a retried task assigns the same IDs.
    metadata_cols = {
        "tick_id": monotonically_increasing_id() + next_id,
        "processed_at": current_timestamp(),
    }
    ticks.append(missing_ticks.orderBy(*position_cols).withColumns(metadata_cols))
    return ticks.read().where(col("tick_id").between(next_id, FIRST_POSITION_ID - 1))


def write_deduplicated_ticks(ticks: DataFrame, target: ParquetTable) -> None:
    """Deduplicate ``ticks`` and overwrite ``target``, which may also be their source table."""
    target.replace(deduplicate_ticks(ticks))


def load_unread(
    messages: DataFrame, group: str, commits: Table, ticks: Table
) -> DataFrame:
    """Load a consumer group's unread ticks, then commit its new offsets.

    Returns the offset range and the message and tick counts per partition. If a run fails between the
    two writes, the next run rereads the same messages and skips the ticks that are already stored.
    """
    committed_offsets = get_committed_offsets(
        commits.read().where(col("consumer_group") == lit(group))
    )
    is_unread = "next_offset IS NULL OR log_offset >= next_offset"
    # Materialize the offset ranges first, since the topic may grow between reads.
    offset_ranges = materialize(
        lookup_join(
            messages, committed_offsets, ["log_partition"], "log_offset", "left"
        )
        .groupBy("log_partition", "committed_at", "next_offset")
        .agg(
            expr("coalesce(next_offset, min(log_offset)) AS start_offset"),
            expr("greatest(next_offset, max(log_offset) + 1) AS end_offset"),
            expr(f"count_if({is_unread}) AS n_messages"),
        )
        .drop("next_offset")
    )
    unread_messages = lookup_join(
        messages, offset_ranges, ["log_partition"], "log_offset"
    ).where("log_offset >= start_offset AND log_offset < end_offset")
    batch = materialize(as_table_rows(clean_ticks(unread_messages)))
    ticks.append(ticks.missing(batch))
    commits.append(
        offset_ranges.where("n_messages > 0").select(
            lit(group).alias("consumer_group"),
            "log_partition",
            col("end_offset").alias("next_offset"),
            # The new commit must supersede the previous one, even under clock skew.
            expr(
                "greatest(current_timestamp(), committed_at + INTERVAL 1 MILLISECOND) AS committed_at"
            ),
        )
    )
    return offset_ranges.join(
        batch.groupBy("log_partition").count(), "log_partition", "left"
    ).selectExpr(
        "log_partition",
        "start_offset",
        "n_messages",
        "coalesce(count, 0) AS n_ticks",
        "end_offset AS next_offset",
    )
