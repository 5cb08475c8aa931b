"""Main ingest job: clean the message stream and write it to the tick table, the bar table and the lake."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import MINUTE, SECOND
from tickflow.operators.messages import (
    as_table_rows,
    clean_ticks,
    find_rejected_messages,
)
from tickflow.sources.lake import StreamedLake
from tickflow.sources.tables import Table
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming.runner import await_queries, start, start_writer
from tickflow.streaming.sinks import IdempotentAppendSink
from tickflow.streaming.windows import WATERMARK_DELAY, build_closed_bars

TABLE_INTERVAL = 10 * SECOND

# Every batch writes one file per symbol to the lake, so it uses a longer trigger interval.
LAKE_INTERVAL = MINUTE


@dataclass(frozen=True)
class Ingest:
    """Configuration for the ingest job. Outputs set to None are skipped.

    ``messages`` is a stream from a ``FolderLog`` or a ``KafkaTopic``. ``ticks`` and ``bars`` are a
    ``ParquetTable`` or a ``JdbcTable``, and ``lake`` is a ``Lake``. Each output runs as a separate
    query with its own checkpoint, so a slow lake doesn't block the tables. Only the bar query uses a
    watermark, waiting for late ticks and dropping those that arrive too late. ``quarantine`` receives
    messages that fail validation, which are otherwise dropped.
    """

    messages: DataFrame
    checkpoint_root: str
    ticks: Table | None = None
    bars: Table | None = None
    lake: Table | None = None
    quarantine: Table | None = None
    wait: timedelta = WATERMARK_DELAY
    table_interval: timedelta = TABLE_INTERVAL
    lake_interval: timedelta = LAKE_INTERVAL

    @classmethod
    def into(cls, warehouse: Warehouse, messages: DataFrame) -> "Ingest":
        """Create a job that writes to the warehouse's tick table, bar table and lake."""
        return cls(
            messages,
            warehouse.checkpoint("ingest"),
            warehouse.ticks,
            warehouse.bars,
            warehouse.lake,
        )

    def run(self, drain: bool = False) -> None:
        """Run until a query fails or, with ``drain``, until all available messages are stored."""
        await_queries(self.start(drain))

    def start(self, drain: bool = False) -> Iterator[StreamingQuery]:
        """Lazily start and yield one query per output, for use with ``await_queries``."""
        ticks = clean_ticks(self.messages)
        tick_rows = as_table_rows(ticks)
        outputs = {
            "ticks": (self.ticks, tick_rows, self.table_interval),
            "bars": (
                self.bars,
                build_closed_bars(ticks, self.wait),
                self.table_interval,
            ),
            "lake": (
                self.lake,
                tick_rows.drop("tick_id", "processed_at"),
                self.lake_interval,
            ),
            "quarantine": (
                self.quarantine,
                find_rejected_messages(self.messages),
                self.lake_interval,
            ),
        }
        for name, (table, stream, interval) in outputs.items():
            checkpoint = f"{self.checkpoint_root}/{name}"
            trigger_interval = None if drain else interval
            if isinstance(table, StreamedLake):
                yield start_writer(table.writer(stream), checkpoint, trigger_interval)
            elif table is not None:
                yield start(
                    stream,
                    IdempotentAppendSink(table, merge_partitions=table is self.bars),
                    checkpoint,
                    trigger_interval,
                )
