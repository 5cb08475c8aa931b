"""Aggregate the stream into bars and route ticks dropped by the watermark to a side table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct, unix_millis, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.functions.times import MINUTE, interval_end, to_whole_seconds
from tickflow.operators.messages import clean_ticks
from tickflow.sources.scratch import cached
from tickflow.sources.tables import TableLayout, ParquetTable, Table
from tickflow.streaming.runner import start
from tickflow.streaming.sinks import IdempotentAppendSink
from tickflow.streaming.windows import WATERMARK_DELAY, build_closed_bars

LATE_TICKS = TableLayout(
    schemas.columns(schemas.LOG_POSITION, schemas.TICK, appended_at=schemas.TIMESTAMP),
    key=("log_partition", "log_offset"),
    time="event_time",
)
_MAX_EVENT_TIMES = TableLayout(
    schemas.columns(batch_id=schemas.LONG, newest=schemas.LONG), key=("batch_id",)
)


def start_bars_with_late_ticks(
    messages: DataFrame,
    bars: Table,
    late_ticks: Table,
    checkpoint: str,
    every: timedelta | None = None,
    wait: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Write closed bars to ``bars``, and ticks dropped by the watermark to ``late_ticks``.

    Bars and ticks are unioned in one query so that they share micro-batches. Each tick therefore ends
    up either in a bar or in the side table, regardless of batch boundaries.
    """
    ticks = clean_ticks(messages)
    bars_and_ticks = (
        build_closed_bars(ticks, wait)
        .selectExpr("struct(*) AS bar")
        .unionByName(
            ticks.select(struct(*LATE_TICKS.schema.names).alias("tick")),
            allowMissingColumns=True,
        )
    )
    max_event_times = ParquetTable(
        messages.sparkSession, f"{checkpoint}/fronts", _MAX_EVENT_TIMES
    )
    return start(
        bars_and_ticks,
        _BarAndLateTickSink(bars, late_ticks, max_event_times, wait),
        f"{checkpoint}/query",
        every,
    )


class _BarAndLateTickSink:
    """Write bars and late ticks, reconstructing the watermark because Spark doesn't expose it to sinks.

    Batch N closes bars using the max event time through batch N-1, but still adds its own ticks to
    those bars. Lateness is therefore determined by the max event time through batch N-2.
    """

    def __init__(
        self,
        bars: Table,
        late_ticks: Table,
        max_event_times: ParquetTable,
        wait: timedelta,
    ):
        self._write_bars = IdempotentAppendSink(bars, merge_partitions=True)
        self._write_late = IdempotentAppendSink(late_ticks)
        self._fronts = max_event_times
        self._wait_millis = to_whole_seconds(wait) * 1000
        self._last_two_fronts: tuple[int, int] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lagged_max_ts, previous_max_ts = self._last_two_fronts or self._stored_fronts(
            batch_id
        )
        is_late = (
            unix_millis(interval_end("tick.event_time", MINUTE))
            <= lagged_max_ts - self._wait_millis
        )
        with cached(batch):
            batch_max_ts, n_bars, n_late = batch.agg(
                zeroifnull(F.max("tick.ingest_ts")), count("bar"), count_if(is_late)
            ).first()
            if n_bars:
                self._write_bars(
                    batch.where("bar IS NOT NULL").select("bar.*"), batch_id
                )
            if n_late:
                self._write_late(batch.where(is_late).select("tick.*"), batch_id)
        if batch_max_ts > previous_max_ts:
            one_row = batch.sparkSession.range(0, 1, numPartitions=1)
            self._fronts.append(
                one_row.selectExpr(
                    f"{batch_id} AS batch_id", f"{batch_max_ts} AS newest"
                )
            )
        self._last_two_fronts = previous_max_ts, max(previous_max_ts, batch_max_ts)

    def _stored_fronts(self, batch_id: int) -> tuple[int, int]:
        max_ts_exprs = [
            f"coalesce(max(newest) FILTER (WHERE batch_id <= {batch_id - lag}), 0)"
            for lag in (2, 1)
        ]
        return tuple(self._fronts.read().selectExpr(*max_ts_exprs).first())
