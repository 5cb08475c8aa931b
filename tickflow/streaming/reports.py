"""Streaming jobs that each derive one append-only table from the ticks."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tickflow.operators.messages import clean_ticks
from tickflow.sources.tables import TableLayout, ParquetTable
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming import windows
from tickflow.streaming.runner import await_queries, start
from tickflow.streaming.sinks import IdempotentAppendSink


@dataclass(frozen=True)
class StreamReport:
    """A transformation of the tick stream, with the name, key and time column of its output table."""

    name: str
    derive: Callable[..., DataFrame]
    key: tuple[str, ...]
    time: str

    def run(
        self,
        messages: DataFrame,
        warehouse: Warehouse,
        every: timedelta | None = None,
        **parameters
    ) -> ParquetTable:
        """Start or resume the job and return its table when done. ``parameters`` are passed to ``derive``."""
        report = self.derive(clean_ticks(messages), **parameters)
        table = warehouse.table(
            self.name, TableLayout(report.schema, self.key, time=self.time)
        )
        sink = IdempotentAppendSink(table, merge_partitions=True)
        await_queries([start(report, sink, warehouse.checkpoint(self.name), every)])
        return table


_WINDOW_KEY = ("symbol", "window_start")

SLIDING_CHANGE = StreamReport(
    "sliding_change", windows.sliding_change, _WINDOW_KEY, "window_start"
)
SOURCE_SPREAD = StreamReport(
    "source_spread", windows.source_spread, _WINDOW_KEY, "window_start"
)
ENDED_SESSIONS = StreamReport(
    "ended_sessions", windows.ended_sessions, ("symbol", "first_time"), "stale_at"
)

WINDOWED = {
    report.name: report for report in (SLIDING_CHANGE, SOURCE_SPREAD, ENDED_SESSIONS)
}
