"""The producer job: publish landed quote snapshots to the message log."""

import logging
from collections.abc import Callable, Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.operators.quotes import build_quote_messages
from tickflow.operators.series import with_row_number
from tickflow.sources.message_log import ROWS_PER_FILE, FolderLog, KafkaTopic
from tickflow.sources.scratch import cached
from tickflow.streaming.runner import start

logger = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 8

PUBLISHED_MESSAGE_SCHEMA = schemas.columns(
    schemas.TICK_MESSAGES, snapshot_id=schemas.LONG, quote_pos=schemas.INT
)

_FETCH_ORDER = ("fetched_at", "snapshot_id", "quote_pos")


class _LogEnd(NamedTuple):
    """The last offset of each partition (-1 if empty) and the highest snapshot ID in the log."""

    offsets: list[int]
    snapshot_id: int | None

    def moved_by(
        self, partition_stats: Iterable[tuple[int, int, int | None]]
    ) -> "_LogEnd":
        """Return the log end advanced by the given (partition, new offset count, max snapshot ID) tuples."""
        offsets = list(self.offsets)
        snapshot_ids = {self.snapshot_id}
        for partition, count, snapshot_id in partition_stats:
            if partition >= len(offsets):
                raise ValueError(f"the log has more than {len(offsets)} partitions")
            offsets[partition] += count
            snapshot_ids.add(snapshot_id)
        return _LogEnd(offsets, max(snapshot_ids - {None}, default=None))


class Publisher:
    """Publish each quote to a folder log exactly once. Must be the log's only writer.

    Each message records its quote's snapshot ID and position, so quotes are deduplicated against the log
    itself. This handles both restarts and redelivered snapshots, however late. Messages are
    hash-partitioned by symbol into ``num_partitions`` partitions, with offsets assigned in fetch order.

    If ``mirror`` is set, new messages are also sent to that topic first. The send is not atomic with the
    log's commit, so a crash between the two steps duplicates that batch in the topic.
    """

    def __init__(
        self,
        log: FolderLog,
        num_partitions: int = DEFAULT_PARTITIONS,
        mirror: KafkaTopic | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self._log = log
        self._partitions = num_partitions
        self._mirror = mirror
        self._rows_per_file = rows_per_file
        self._end: _LogEnd | None = None

    def published(self) -> DataFrame:
        """Return the log's messages with their source ``snapshot_id`` and ``quote_pos``."""
        return self._log.read(PUBLISHED_MESSAGE_SCHEMA)

    def next_offsets(self) -> list[int]:
        """Return the next offset to be assigned in each partition."""
        return [
            last_offset + 1 for last_offset in (self._end or self._stored_end()).offsets
        ]

    def start(
        self,
        snapshots: DataFrame,
        read_producers: Callable[[], DataFrame],
        checkpoint: str,
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Publish a stream of snapshots. Producers are reloaded per batch, so new ones take effect immediately."""
        return start(
            snapshots,
            lambda batch, _: self.publish(batch, read_producers()),
            checkpoint,
            every,
        )

    def publish(self, snapshots: DataFrame, producers: DataFrame) -> int:
        """Publish the valid quotes in ``snapshots`` that aren't in the log yet, and return their count."""
        # The log end is cached between batches. Clearing it here forces a reload after any failure.
        log_end, self._end = self._end or self._stored_end(), None
        messages = self._unpublished(
            build_quote_messages(snapshots, producers), snapshots, log_end
        )
        partitioned = messages.withColumn(
            "log_partition", pmod(xxhash64("msg_key"), lit(self._partitions))
        )
        with cached(partitioned):
            partition_stats = (
                partitioned.groupBy("log_partition")
                .agg(F.count("*"), F.max("snapshot_id"))
                .collect()
            )
            if partition_stats:
                self._append(
                    self._numbered(
                        partitioned, max(count for _, count, _ in partition_stats)
                    ),
                    log_end,
                )
        self._end = log_end.moved_by(partition_stats)
        total = sum(count for _, count, _ in partition_stats)
        logger.info("published %d messages to %s", total, self._log.path)
        return total

    def _unpublished(
        self, messages: DataFrame, snapshots: DataFrame, log_end: _LogEnd
    ) -> DataFrame:
        """Drop already published messages, scanning the log only for the snapshot ID range that may overlap."""
        if log_end.snapshot_id is None:
            return messages
        possible_duplicates = snapshots.where(col("snapshot_id") <= log_end.snapshot_id)
        min_id, max_id = possible_duplicates.agg(
            F.min("snapshot_id"), F.max("snapshot_id")
        ).first()
        if min_id is None:
            return messages
        published = self.published().where(col("snapshot_id").between(min_id, max_id))
        return messages.join(published, ["snapshot_id", "quote_pos"], "left_anti")

    def _numbered(self, messages: DataFrame, max_partition_rows: int) -> DataFrame:
        """Add a per-partition row number, ``position``. Use one task per partition only if each fits in one file."""
        if max_partition_rows > self._rows_per_file:
            return with_row_number(
                messages, "position", _FETCH_ORDER, keys=["log_partition"]
            )
        window_spec = Window.partitionBy("log_partition").orderBy(*_FETCH_ORDER)
        return messages.withColumn(
            "position", row_number().over(window_spec).cast("long")
        )

    def _append(self, numbered: DataFrame, log_end: _LogEnd) -> None:
        messages = numbered.withColumns(
            {
                "log_offset": lit(log_end.offsets)[col("log_partition")]
                + col("position"),
                "appended_at": current_timestamp(),
            }
        )
        if self._mirror is not None:
            self._mirror.append(messages)
        self._log.append(
            messages.select(PUBLISHED_MESSAGE_SCHEMA.names), self._rows_per_file
        )

    def _stored_end(self) -> _LogEnd:
        partition_stats = (
            self.published()
            .groupBy("log_partition")
            .agg(F.max("log_offset") + 1, F.max("snapshot_id"))
        )
        return _LogEnd([-1] * self._partitions, None).moved_by(
            partition_stats.collect()
        )


def start_sending(
    snapshots: DataFrame,
    read_producers: Callable[[], DataFrame],
    topic: KafkaTopic,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish a stream of snapshots directly to a Kafka topic, without a folder log.

    Delivery is at-least-once: sends aren't tracked, so retried batches and redelivered snapshots are sent again.
    """

    def send_batch(batch: DataFrame, _: int) -> None:
        topic.append(
            build_quote_messages(batch, read_producers()).orderBy(
                "msg_key", *_FETCH_ORDER
            )
        )

    return start(snapshots, send_batch, checkpoint, every)
