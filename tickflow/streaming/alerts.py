"""Streaming alerts for price jumps relative to the *anchor*, the price at the previous alert.

Ticks are processed in offset order per log partition and symbol. The first valid price is the initial
anchor, and each alert resets it. Each alert therefore depends on the previous one. To avoid sending all of
a hot symbol's ticks to one task, each batch is split into offset blocks and processed in three steps:

1. Scan each block independently for candidate ticks, which would alert under some anchor. Only a few of
   them, the *openers*, can be the block's first alert, which determines the block's final anchor.
2. Shuffle one summary row per block to the symbol's task, which propagates the anchor across blocks.
3. Detect the alerts in each alerting block independently, now that its starting anchor is known.

A slowly drifting price makes every tick an opener. Such a block's summary carries only its price range,
and its openers are sent in another iteration if the block turns out to contain an alert.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, size, timestamp_millis, when
from pyspark.sql.pandas.types import from_arrow_schema

from tickflow import schemas
from tickflow.functions.prices import is_valid_price
from tickflow.operators.joins import lookup_join
from tickflow.operators.jumps import (
    find_alert_indices,
    has_jumped,
    find_alert_candidates,
)
from tickflow.operators.messages import clean_ticks
from tickflow.operators.series import serial_slice
from tickflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP
from tickflow.sources.scratch import materialize
from tickflow.sources.tables import TableLayout, ParquetTable
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming.runner import await_queries, start
from tickflow.streaming.sinks import IdempotentAppendSink

THRESHOLD = 0.01
MAX_OPENERS_SENT = 2048

ALERTS_LAYOUT = TableLayout(
    schemas.columns(
        schemas.LOG_POSITION,
        symbol=STRING,
        event_time=TIMESTAMP,
        price=DOUBLE,
        anchor_price=DOUBLE,
        direction=STRING,
    ),
    key=("log_partition", "log_offset"),
    time="event_time",
)
ANCHORS_LAYOUT = TableLayout(
    schemas.columns(
        log_partition=LONG,
        symbol=STRING,
        last_offset=LONG,
        anchor=DOUBLE,
        batch_id=LONG,
    ),
    key=("log_partition", "symbol"),
)

_ANCHOR_KEY = list(ANCHORS_LAYOUT.key)
_COMPACT_AFTER = 20
_BLOCK_SUMMARY_SCHEMA = """log_partition long, symbol string, first_offset long, last_offset long, first_price double,
    low double, high double, openers array<double>, end_anchors array<double>,
    candidates array<struct<log_offset: long, ingest_ts: long, price: double>>"""
_ANCHOR_UPDATE_SCHEMA = pa.schema(
    {
        "log_partition": pa.int64(),
        "symbol": pa.string(),
        "last_offset": pa.int64(),
        "anchor": pa.float64(),
        "broken_anchor": pa.float64(),
        "waits": pa.bool_(),
    }
)


def write_jump_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    threshold: float = THRESHOLD,
) -> ParquetTable:
    """Stream alerts into ``jump_alerts`` from the last checkpoint, and return the table when the job ends.

    Offsets must not decrease across batches, which Kafka and ``FolderLog.ordered_stream`` guarantee.
    On out-of-order offsets, the job fails rather than emit incorrect alerts.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, got {threshold}")
    alerts = warehouse.table("jump_alerts", ALERTS_LAYOUT)
    sink = _JumpAlertSink(
        alerts, warehouse.table("jump_anchors", ANCHORS_LAYOUT), threshold
    )
    ticks = clean_ticks(messages).where(is_valid_price("price"))
    input_df = ticks.select(*schemas.LOG_POSITION.names, "symbol", "ingest_ts", "price")
    await_queries([start(input_df, sink, warehouse.checkpoint("jump_alerts"), every)])
    return alerts


class _JumpAlertSink:
    """Writes a batch's alerts before its anchor state, so that a retried batch produces the same alerts."""

    def __init__(self, alerts: ParquetTable, anchors: ParquetTable, threshold: float):
        self._append_alerts = IdempotentAppendSink(alerts)
        self._anchors = anchors
        self._threshold = threshold

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        threshold = self._threshold
        ticks_by_block = ticks.groupBy("log_partition", serial_slice("log_offset"))
        blocks = materialize(
            ticks_by_block.applyInArrow(
                lambda block: _summarize_block(block, threshold), _BLOCK_SUMMARY_SCHEMA
            )
        )
        anchor_updates = reduce(DataFrame.union, self._rounds(blocks, batch_id))

        alerting_blocks = blocks.join(
            anchor_updates.where("broken_anchor IS NOT NULL"),
            [*_ANCHOR_KEY, "last_offset"],
        )
        alerts = alerting_blocks.select(
            *_ANCHOR_KEY, "broken_anchor", "candidates"
        ).mapInArrow(
            partial(_detect_alerts, threshold=threshold),
            "log_partition long, symbol string, log_offset long, ingest_ts long, price double, anchor_price double",
        )
        direction = expr("if(price > anchor_price, 'up', 'down')")
        self._append_alerts(
            alerts.withColumns(
                {"event_time": timestamp_millis("ingest_ts"), "direction": direction}
            ),
            batch_id,
        )

        latest_anchors = anchor_updates.groupBy(_ANCHOR_KEY).agg(
            F.max("last_offset").alias("last_offset"),
            max_by("anchor", "last_offset").alias("anchor"),
        )
        self._anchors.upsert(latest_anchors.withColumn("batch_id", lit(batch_id)))
        if self._anchors.pending_revisions() >= _COMPACT_AFTER:
            self._anchors.compact()

    def _rounds(self, blocks: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield each block's final ``anchor`` and, if it alerts, its starting anchor as ``broken_anchor``."""
        anchors = self._anchors.read()
        pending_blocks = blocks.withColumn("is_awaited", lit(False))
        include_openers = col("is_awaited") | (size("openers") <= MAX_OPENERS_SENT)
        while True:
            summaries = pending_blocks.withColumns(
                {
                    name: when(include_openers, col(name))
                    for name in ("openers", "end_anchors")
                }
            )
            anchor_updates = materialize(
                summaries.drop("candidates")
                .unionByName(anchors, allowMissingColumns=True)
                .repartition(*_ANCHOR_KEY)
                .sortWithinPartitions(*_ANCHOR_KEY, "first_offset")
                .mapInArrow(
                    partial(_hand_on, threshold=self._threshold, batch_id=batch_id),
                    from_arrow_schema(_ANCHOR_UPDATE_SCHEMA),
                )
            )
            yield anchor_updates.where("NOT waits")
            if (deferred_updates := anchor_updates.where("waits")).isEmpty():
                return
            anchors = deferred_updates.selectExpr(
                *_ANCHOR_KEY, "anchor", "bigint(NULL) AS batch_id"
            )
            resume_offsets = deferred_updates.selectExpr(
                *_ANCHOR_KEY, "last_offset AS awaited_offset"
            )
            pending_blocks = (
                lookup_join(blocks, resume_offsets, _ANCHOR_KEY, "last_offset")
                .where("last_offset >= awaited_offset")
                .withColumn("is_awaited", expr("last_offset = awaited_offset"))
            )


def _summarize_block(block: pa.Table, threshold: float) -> pa.Table:
    """Return one summary row per symbol in ``block``."""
    (ticks,) = (
        block.sort_by([("symbol", "ascending"), ("log_offset", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    prices = ticks["price"].to_numpy()
    bounds = np.flatnonzero(
        np.diff(
            ticks["symbol"].dictionary_encode().indices.to_numpy(),
            prepend=-1,
            append=-1,
        )
    )
    start_indices = bounds[:-1]
    scan_result = find_alert_candidates(prices, bounds, threshold)

    def group_by_symbol(values: pa.Array | np.ndarray, indices: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(indices, bounds), pa.int32()), values
        )

    candidates = (
        ticks.select(["log_offset", "ingest_ts", "price"])
        .take(scan_result.candidates)
        .to_struct_array()
    )
    return pa.table(
        {
            **{name: ticks[name].take(start_indices) for name in _ANCHOR_KEY},
            "first_offset": ticks["log_offset"].take(start_indices),
            "last_offset": ticks["log_offset"].take(bounds[1:] - 1),
            "first_price": prices[start_indices],
            "low": np.minimum.reduceat(prices, start_indices),
            "high": np.maximum.reduceat(prices, start_indices),
            "openers": group_by_symbol(
                prices[scan_result.openers], scan_result.openers
            ),
            "end_anchors": group_by_symbol(
                scan_result.end_anchors, scan_result.openers
            ),
            "candidates": group_by_symbol(candidates, scan_result.candidates),
        }
    )


def _hand_on(
    batches: Iterator[pa.RecordBatch], threshold: float, batch_id: int
) -> Iterator[pa.RecordBatch]:
    """Propagate anchors across blocks. Expects rows sorted by key: the anchor row, if any, then its blocks."""

    def iter_rows() -> Iterator[dict]:
        for batch in batches:
            scalar_rows = batch.drop_columns(["openers", "end_anchors"]).to_pylist()
            for row, openers, end_anchors in zip(
                scalar_rows, batch["openers"], batch["end_anchors"]
            ):
                yield row | {
                    "openers": openers.values,
                    "end_anchors": end_anchors.values,
                }

    rows_by_key = groupby(iter_rows(), itemgetter(*_ANCHOR_KEY))
    updates = (
        update
        for _, group in rows_by_key
        for update in _compute_anchor_updates(group, threshold, batch_id)
    )
    while chunk := list(islice(updates, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _ANCHOR_UPDATE_SCHEMA)


def _compute_anchor_updates(
    rows: Iterator[dict], threshold: float, batch_id: int
) -> Iterator[dict]:
    anchor = committed_offset = committed_batch_id = None
    for row in rows:
        if row["first_offset"] is None:
            anchor = row["anchor"]
            committed_offset = row["last_offset"]
            committed_batch_id = row["batch_id"]
            continue
        if committed_batch_id == batch_id and row["last_offset"] <= committed_offset:
            continue
        if committed_offset is not None and row["first_offset"] <= committed_offset:
            raise ValueError(
                f"partition {row['log_partition']} stepped back from {committed_offset} to {row['first_offset']}"
            )
        anchor = row["first_price"] if anchor is None else anchor
        update = {name: row[name] for name in (*_ANCHOR_KEY, "last_offset")} | {
            "waits": False
        }
        if has_jumped(row["low"], anchor, threshold) or has_jumped(
            row["high"], anchor, threshold
        ):
            if row["openers"] is None:
                yield update | {"anchor": anchor, "waits": True}
                return
            first_alert_index = has_jumped(
                row["openers"].to_numpy(), anchor, threshold
            ).argmax()
            update["broken_anchor"], anchor = (
                anchor,
                row["end_anchors"][first_alert_index].as_py(),
            )
        yield update | {"anchor": anchor}


def _detect_alerts(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, (anchor, candidates) in enumerate(
            zip(batch["broken_anchor"].to_pylist(), batch["candidates"])
        ):
            ticks = pa.RecordBatch.from_struct_array(candidates.values)
            ticks = ticks.take(
                find_alert_indices(anchor, ticks["price"].to_numpy(), threshold)
            )
            key_columns = {
                name: pa.repeat(batch[name][row_index], len(ticks))
                for name in _ANCHOR_KEY
            }
            anchor_column = {
                "anchor_price": np.append(anchor, ticks["price"].to_numpy()[:-1])
            }
            yield pa.record_batch(
                key_columns
                | dict(zip(ticks.column_names, ticks.columns))
                | anchor_column
            )
