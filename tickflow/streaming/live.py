"""Small summary tables updated incrementally with each micro-batch: latest prices and running candles."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.functions.prices import is_valid_price
from tickflow.functions.times import MINUTE, interval_start
from tickflow.operators.bars import BAR_KEY
from tickflow.operators.messages import clean_ticks
from tickflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP
from tickflow.sources.tables import TableLayout, ParquetTable
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming.runner import start
from tickflow.streaming.sinks import IdempotentMergeSink

# Sort key for ticks within a symbol. It is stored so that late ticks can be ordered correctly.
_TICK_ORDER_SCHEMA = schemas.columns(
    schemas.columns(event_time=TIMESTAMP), schemas.LOG_POSITION
)


@dataclass(frozen=True)
class LiveSummary:
    """A table with one row per key, into which every batch is merged.

    ``of_single_ticks`` maps each tick to the table's schema, and ``merge`` aggregates rows by key.
    """

    name: str
    layout: TableLayout
    of_single_ticks: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int

    def table(self, warehouse: Warehouse) -> ParquetTable:
        return warehouse.table(self.name, self.layout)

    def start(
        self, messages: DataFrame, warehouse: Warehouse, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query that updates the table in ``warehouse``."""
        sink = IdempotentMergeSink(
            self.table(warehouse), self.merge, self.compact_after
        )
        rows = self.of_single_ticks(clean_ticks(messages))
        return start(rows, sink, warehouse.checkpoint(self.name), every)


def _to_latest_price_rows(ticks: DataFrame) -> DataFrame:
    return ticks.selectExpr(
        "symbol", *_TICK_ORDER_SCHEMA.names, "price", "source", "1L AS n_ticks"
    )


def _merge_latest_prices(rows: DataFrame) -> DataFrame:
    latest = F.max(struct(*_TICK_ORDER_SCHEMA.names, "price", "source")).alias("latest")
    aggregated = rows.groupBy("symbol").agg(latest, F.sum("n_ticks").alias("n_ticks"))
    return aggregated.select("symbol", "latest.*", "n_ticks")


def _to_candle_rows(ticks: DataFrame) -> DataFrame:
    return ticks.where(is_valid_price("price")).select(
        "symbol",
        interval_start("event_time", MINUTE).alias("window_start"),
        *[
            col("price").alias(f"{prefix}_price")
            for prefix in ("open", "high", "low", "close")
        ],
        lit(1).alias("n_ticks"),
        struct(*_TICK_ORDER_SCHEMA.names).alias("opened"),
        struct(*_TICK_ORDER_SCHEMA.names).alias("closed"),
    )


def _merge_candles(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BAR_KEY).agg(
        min_by("open_price", "opened").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "closed").alias("close_price"),
        F.sum("n_ticks").alias("n_ticks"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


_LATEST_PRICE_SCHEMA = schemas.columns(
    _TICK_ORDER_SCHEMA,
    symbol=STRING,
    price=DOUBLE,
    source=STRING,
    n_ticks=LONG,
    batch_id=LONG,
)
_CANDLE_SCHEMA = schemas.columns(
    symbol=STRING,
    window_start=TIMESTAMP,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    n_ticks=LONG,
    opened=_TICK_ORDER_SCHEMA,
    closed=_TICK_ORDER_SCHEMA,
    batch_id=LONG,
)

LATEST_PRICES = LiveSummary(
    name="latest_prices",
    layout=TableLayout(_LATEST_PRICE_SCHEMA, key=("symbol",)),
    of_single_ticks=_to_latest_price_rows,
    merge=_merge_latest_prices,
    compact_after=20,
)
LIVE_CANDLES = LiveSummary(
    name="live_candles",
    layout=TableLayout(_CANDLE_SCHEMA, key=tuple(BAR_KEY), time="window_start"),
    of_single_ticks=_to_candle_rows,
    merge=_merge_candles,
    compact_after=360,
)
