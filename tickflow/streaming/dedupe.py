"""Streaming deduplication: store each distinct tick once, however often or late it arrives.

The query keeps state for the ticks emitted in the current processing-time window and evicts it afterwards.
Eviction is safe because any tick that may already be stored is checked against the table. State retention
never depends on message timestamps, so producer clock skew has no effect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_millis, window

from tickflow import schemas
from tickflow.functions.times import HOUR, format_duration
from tickflow.operators.copies import DEDUP_KEY
from tickflow.operators.messages import clean_ticks
from tickflow.sources.scratch import cached
from tickflow.sources.tables import TableLayout, ParquetTable, Table
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming.runner import await_queries, start
from tickflow.streaming.sinks import IdempotentAppendSink

DEDUPE_HORIZON = HOUR

DEDUPLICATED_TICKS = TableLayout(
    schemas.TICK[:4], key=tuple(DEDUP_KEY), time="event_time"
)


def store_first_copies(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    horizon: timedelta = DEDUPE_HORIZON,
) -> ParquetTable:
    """Resume deduplicating into ``first_copies`` and return it when done. State spans at most ``2 * horizon``."""
    table = warehouse.table("first_copies", DEDUPLICATED_TICKS)
    deduplicated = _deduplicate_within_horizon(clean_ticks(messages), horizon)
    await_queries(
        [
            start(
                deduplicated,
                _DeduplicatingSink(table),
                warehouse.checkpoint("first_copies"),
                every,
                "update",
            )
        ]
    )
    return table


def _deduplicate_within_horizon(ticks: DataFrame, horizon: timedelta) -> DataFrame:
    """Emit each distinct tick once per processing-time window (``stretch``), in the first batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate to the task that holds the tick's state. Partial aggregation
    combines duplicates before the shuffle. A tick is new if its first and latest batch timestamps are equal.
    """
    return (
        ticks.select(
            *DEDUP_KEY,
            current_timestamp().alias("clock"),
            unix_millis(current_timestamp()).alias("batch")
        )
        .withWatermark("clock", format_duration(horizon))
        .groupBy(window("clock", format_duration(horizon)), *DEDUP_KEY)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .where("is_new")
        .select(unix_millis("window.start").alias("stretch"), *DEDUP_KEY)
    )


class _DeduplicatingSink:
    """Use a new ``IdempotentAppendSink`` per window, so ticks evicted from state are checked against the table."""

    def __init__(self, table: Table):
        self._table = table
        self._stretch: int | None = None
        self._append: IdempotentAppendSink | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            (window_start,) = batch.agg(F.max("stretch")).first()
            if window_start is None:
                return
            if window_start != self._stretch:
                self._stretch, self._append = window_start, IdempotentAppendSink(
                    self._table, merge_partitions=True
                )
            self._append(batch.drop("stretch"), batch_id)
