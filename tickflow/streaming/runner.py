"""Start streaming queries and run several of them as one job."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickflow.functions.times import format_duration
from tickflow.session import temporary_settings
from tickflow.sources.scratch import scratch_block

logger = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.2

# Each default applies only if the session doesn't already set that key.
STREAM_DEFAULTS = {
    # State grows with the number of symbols and with any backlog, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, session windows shuffle all of a symbol's ticks to one task with no partial aggregation.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes ``stream`` to ``sink``, resuming from ``checkpoint``.

    ``every`` is the trigger interval. If it is None, the query processes all available data and stops.
    Any scratch data the sink materializes is removed after each batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_block(batch.sparkSession):
            sink(batch, batch_id)

    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, default) for name, default in STREAM_DEFAULTS.items()
    }
    with temporary_settings(spark, settings):
        return start_writer(
            stream.writeStream.outputMode(output_mode).foreachBatch(write_batch),
            checkpoint,
            every,
        )


def start_writer(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a writer whose sink is already configured. ``checkpoint`` and ``every`` work as in ``start``."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_duration(every)}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class PeriodicTask:
    """An action that is due immediately and then at intervals of ``every``."""

    def __init__(self, every: timedelta, action: Callable[[], object]):
        self._every = every
        self._action = action
        self._due = time.monotonic()

    def run_if_due(self) -> None:
        if time.monotonic() >= self._due:
            self._due = time.monotonic() + self._every.total_seconds()
            self._action()

    def run_forever(self) -> None:
        while True:
            time.sleep(max(self._due - time.monotonic(), 0))
            self.run_if_due()


def await_queries(
    queries: Iterable[StreamingQuery], periodic_tasks: Sequence[PeriodicTask] = ()
) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error.

    Given a generator, this also stops the earlier queries when a later one fails to start. While waiting,
    it runs ``periodic_tasks`` and logs warnings for late rows dropped by the watermark.
    """
    running, last_reported_batch = [], {}
    try:
        running.extend(queries)
        while running:
            for query in list(running):
                if query.awaitTermination(_POLL_SECONDS):
                    running.remove(query)
                last_reported_batch[query.id] = _report_dropped_rows(
                    query, after_batch=last_reported_batch.get(query.id, -1)
                )
            for task in periodic_tasks:
                task.run_if_due()
    finally:
        for query in running:
            query.stop()


def _report_dropped_rows(query: StreamingQuery, after_batch: int) -> int:
    """Warn about late rows dropped since ``after_batch``, and return the last completed batch ID."""
    last_progress = query.lastProgress
    # An idle query reports progress with the ID of its next batch.
    last_batch_id = (
        after_batch
        if last_progress is None
        else last_progress.batchId - ("addBatch" not in last_progress.durationMs)
    )
    for progress in query.recentProgress if last_batch_id > after_batch else []:
        n_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if n_dropped and after_batch < progress.batchId <= last_batch_id:
            message = "batch %d: ignored %d groups of late rows; the watermark is at %s"
            logger.warning(
                message,
                progress.batchId,
                n_dropped,
                progress.eventTime.get("watermark"),
            )
    return last_batch_id
