"""Idempotent ``foreachBatch`` sinks for exactly-once writes.

Spark replays a batch that was written but not committed to the checkpoint. That only happens right after a
query starts, so steady-state batches can skip the duplicate check against stored rows. Create a new sink
instance every time a query is started.
"""

import logging
import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tickflow.functions.times import utc_date
from tickflow.sources.scratch import cached
from tickflow.sources.tables import ParquetTable, Table, join_on_key

logger = logging.getLogger(__name__)

_ROWS_PER_TASK = 100_000


class IdempotentAppendSink:
    """Append each batch to a table, skipping rows whose key already exists.

    The first time it sees a date, the sink records high-water marks for that date's stored rows: the max
    offset per log partition or, if the table isn't keyed by offset, the max timestamp. Keys are compared
    for every batch that is not entirely above these marks. This handles both replayed batches and rows
    that a batch job added while the stream was stopped.

    A stateful query spreads even a few rows over all its state partitions. With
    ``merge_partitions``, each batch is counted and then coalesced to avoid small files.
    """

    def __init__(self, table: Table, merge_partitions: bool = False):
        self._table = table
        self._merge_partitions = merge_partitions
        self._began_empty = not table.exists()
        self._marks: dict[date | None, dict[int, int]] = {}

        layout, placeholder = table.layout, lit(0)
        self._day = utc_date(layout.time) if layout.time else lit(None).cast("date")
        if "log_offset" in layout.key:
            self._lane = col("log_partition")
            self._progress = col("log_offset")
        else:
            self._lane = placeholder
            self._progress = unix_micros(layout.time) if layout.time else placeholder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._began_empty and not self._merge_partitions:
            n_written = self._table.append_and_count(batch)
        else:
            with cached(batch):
                n_written = self._append_cached(batch)
        if n_written:
            logger.info(
                "batch %d: wrote %d rows to %s", batch_id, n_written, self._table.name
            )

    def _append_cached(self, batch: DataFrame) -> int:
        partition_stats = self._by_lane(
            batch, F.min(self._progress).alias("first"), F.count("*").alias("n_rows")
        )
        if not partition_stats:
            return 0
        coalesced = batch.coalesce(
            math.ceil(sum(row.n_rows for row in partition_stats) / _ROWS_PER_TASK)
        )
        return self._table.append_and_count(
            self._table.missing(coalesced)
            if self._may_overlap(partition_stats)
            else coalesced
        )

    def _may_overlap(self, partition_stats: list[Row]) -> bool:
        if self._began_empty:
            return False
        if new_days := {row.day for row in partition_stats} - self._marks.keys():
            existing = self._table.read(None if None in new_days else new_days)
            self._marks |= {day: {} for day in new_days}
            for day, partition, high_water_mark in self._by_lane(
                existing.where(self._progress.isNotNull()), F.max(self._progress)
            ):
                self._marks.setdefault(day, {})[partition] = high_water_mark
        return any(
            row.first <= self._marks[row.day].get(row.lane, -math.inf)
            for row in partition_stats
        )

    def _by_lane(self, df: DataFrame, *aggregations: Column) -> list[Row]:
        return (
            df.groupBy(self._day.alias("day"), self._lane.alias("lane"))
            .agg(*aggregations)
            .collect()
        )


class IdempotentMergeSink:
    """Upsert each batch into a table with one summary row per key.

    ``summarize`` aggregates rows to one per key and must accept its own output. The table is the only
    state, so late ticks are never dropped. Each row records the last ``batch_id`` merged into it, which
    ties the table to one checkpoint. Modified date partitions are compacted after ``compact_after`` batches.
    """

    def __init__(
        self,
        table: ParquetTable,
        summarize: Callable[[DataFrame], DataFrame],
        compact_after: int,
    ):
        self._table = table
        self._summarize = summarize
        self._compact_after = compact_after
        self._may_be_replay = True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._may_be_replay and self._holds_later_batch_than(batch_id):
            raise ValueError(
                f"{self._table.name} was filled from another checkpoint; use a new table"
            )
        with cached(self._summarize(batch)) as updates:
            count = updates.count()
            if count:
                merged = (
                    self._merged(updates, batch_id) if self._table.exists() else updates
                )
                with_batch_id = merged.withColumn("batch_id", lit(batch_id))
                self._table.upsert(with_batch_id.hint("rebalance"))
                logger.info(
                    "batch %d: merged %d rows into %s",
                    batch_id,
                    count,
                    self._table.name,
                )
        self._may_be_replay = False
        if self._table.pending_revisions() >= self._compact_after:
            self._table.fold_changes()

    def _holds_later_batch_than(self, batch_id: int) -> bool:
        return (
            self._table.exists()
            and not self._table.read().where(col("batch_id") > batch_id).isEmpty()
        )

    def _merged(self, updates: DataFrame, batch_id: int) -> DataFrame:
        key = self._table.layout.key
        existing = join_on_key(
            self._table.read_around(updates), updates, key, "left_semi"
        )
        merged = self._summarize(updates.unionByName(existing.drop("batch_id")))
        if not self._may_be_replay:
            return merged
        return join_on_key(
            merged, existing.where(col("batch_id") >= batch_id), key, "left_anti"
        )


class ConsoleSink:
    """Print the first rows of each batch and log a running count, for inspecting a stream manually."""

    def __init__(self, num_rows: int = 50):
        self._rows_shown = num_rows
        self.total = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            count = batch.count()
            if count:
                self.total += count
                batch.show(self._rows_shown, truncate=False)
                logger.info("batch %d: %d rows, %d so far", batch_id, count, self.total)
