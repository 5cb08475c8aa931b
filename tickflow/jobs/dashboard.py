"""Precompute all dashboard panels so that the web front end only has to read files."""

import logging
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, unix_seconds, zeroifnull

from tickflow.functions.times import HOUR
from tickflow.operators import dashboard
from tickflow.operators.bars import BAR_KEY
from tickflow.sources.folders import Folder, Generations, OwnedFolder
from tickflow.sources.scratch import cached
from tickflow.sources.warehouse import (
    Warehouse,
    read_after,
    read_table,
    read_ticks_after,
)
from tickflow.streaming.live import LATEST_PRICES

logger = logging.getLogger(__name__)

PANELS = ("tiles", "history", "trend", "candles", "report")

# How far before the previous refresh to re-read ticks and bars, to pick up late-arriving data.
ALLOWED_LATENESS = HOUR

# Number of refreshes to retain, since readers may still be using their panels.
MAX_RETAINED_REFRESHES = 12

# This sort order enables data skipping when reading a single symbol's history.
_POINT_SORT_COLUMNS = ("symbol", "event_time", "tick_id")
_POINT_COLUMNS = (*_POINT_SORT_COLUMNS, "price")


@dataclass(frozen=True)
class Feed:
    """Inputs to a refresh: the ticks in the ``lookback`` window, ``earlier`` ticks (at least the last per symbol),
    ``bars`` (at least the most recent ones per symbol), and the symbol ``labels``.
    """

    lookback: DataFrame
    earlier: DataFrame
    bars: DataFrame
    labels: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, lookback_start: datetime
    ) -> "Feed":
        """Read the feed from the full tables in ``data_dir``."""
        return cls(
            read_ticks_after(spark, data_dir, lookback_start),
            read_table(spark, data_dir, "price_ticks").where(
                col("event_time") <= lookback_start
            ),
            read_table(spark, data_dir, "minute_bars"),
            read_table(spark, data_dir, "symbol_labels"),
        )

    @classmethod
    def carried_over(
        cls, spark: SparkSession, data_dir: str, lookback_start: datetime, path: str
    ) -> "Feed":
        """Build the feed incrementally from the panels at ``path`` and newer data, avoiding a full history scan.

        Falls back to ``read`` if there are no previous panels. If a symbol's last tick was stored more than
        ``ALLOWED_LATENESS`` late, it is only included when ``latest_prices`` is being maintained. Later repairs
        to bars that old are not picked up.
        """
        if not Generations(Folder(spark, path)).current().is_complete():
            return cls.read(spark, data_dir, lookback_start)
        panels = read_panels(spark, path)
        if (
            previous_refresh := panels["tiles"].select(unix_seconds("as_of")).first()
        ) is None:
            return cls.read(spark, data_dir, lookback_start)
        cutoff = min(
            datetime.fromtimestamp(previous_refresh[0], UTC) - ALLOWED_LATENESS,
            lookback_start,
        )

        earlier_ticks = read_ticks_after(spark, data_dir, cutoff).select(
            *_POINT_COLUMNS
        )
        for last_prices in (
            panels["tiles"],
            LATEST_PRICES.table(Warehouse(spark, data_dir)).read(),
        ):
            earlier_ticks = earlier_ticks.union(
                last_prices.withColumn("tick_id", lit(-1)).select(*_POINT_COLUMNS)
            )
        previous_bars = panels["candles"].join(
            panels["report"].select("symbol", "window_start", "n_ticks"), BAR_KEY
        )
        previous_bars = previous_bars.where(col("window_start") <= cutoff).selectExpr(
            *BAR_KEY,
            "close_price AS avg_price",
            "low_price AS min_price",
            "high_price AS max_price",
            "n_ticks",
        )
        return cls(
            read_ticks_after(spark, data_dir, lookback_start),
            earlier_ticks.where(col("event_time") <= lookback_start),
            previous_bars.union(
                read_after(spark, data_dir, "minute_bars", cutoff).select(
                    previous_bars.columns
                )
            ),
            read_table(spark, data_dir, "symbol_labels"),
        )


class RefreshResult(NamedTuple):
    """The ``panels`` written by a refresh and their output ``folder``."""

    panels: dict[str, DataFrame]
    folder: OwnedFolder


def refresh(
    feed: Feed,
    path: str,
    as_of: datetime,
    lookback_minutes: int = dashboard.DEFAULT_LOOKBACK,
) -> RefreshResult:
    """Write all ``PANELS`` under ``path``, each with an ``as_of`` column.

    The new panels atomically replace the previous ones once all of them are written.
    """
    spark = feed.lookback.sparkSession
    history = feed.lookback.select(*_POINT_COLUMNS)
    ticks = history.union(feed.earlier.select(*_POINT_COLUMNS))
    bars = feed.bars
    if ticks.isEmpty():
        logger.warning("the tick table is empty, so all panels are; is ingest running?")
        bars = bars.limit(0)
    generation = Generations(Folder(spark, path)).upcoming()

    def write_panel(name: str, df: DataFrame) -> DataFrame:
        output_df = df.withColumn("as_of", lit(as_of))
        output_df.write.parquet((generation / name).path)
        return spark.read.schema(output_df.schema).parquet((generation / name).path)

    with cached(history), cached(
        dashboard.recent_bars(bars)
    ) as recent_bars, ThreadPoolExecutor() as pool:
        panels = {
            "tiles": dashboard.price_tiles(ticks, feed.labels, as_of, lookback_minutes),
            "history": history.sortWithinPartitions(*_POINT_SORT_COLUMNS),
            "trend": dashboard.trend_and_band(history, as_of, lookback_minutes),
            "candles": dashboard.recent_candles(recent_bars),
            "report": dashboard.recent_bar_report(recent_bars),
        }
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_panel), name, df)
            for name, df in panels.items()
        }
        written_panels = {name: future.result() for name, future in futures.items()}
    generation.mark_complete()
    return RefreshResult(written_panels, generation)


class DashboardRefresher:
    """Incrementally refreshes the panels at ``path`` from a data directory.

    Retains the output of its last ``kept`` refreshes and deletes older panels written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        path: str,
        lookback_minutes: int = dashboard.DEFAULT_LOOKBACK,
        kept: int = MAX_RETAINED_REFRESHES,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._path = path
        self._lookback_minutes = lookback_minutes
        self._kept = max(kept, 1)
        self._written: deque[OwnedFolder] = deque()

    def refresh(self, as_of: datetime, from_scratch: bool = False) -> None:
        start = dashboard.lookback_start(as_of, self._lookback_minutes)
        if from_scratch:
            feed = Feed.read(self._spark, self._data_dir, start)
        else:
            feed = Feed.carried_over(self._spark, self._data_dir, start, self._path)
        self._written.append(
            refresh(feed, self._path, as_of, self._lookback_minutes).folder
        )
        if len(self._written) > self._kept:
            self._written.popleft().remove()


def read_panels(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the panels from the latest completed refresh."""
    generation = Generations(Folder(spark, path)).current()
    return {name: spark.read.parquet((generation / name).path) for name in PANELS}


def summarize_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Return one summary row per symbol, including the latest event time across all symbols."""
    tiles = panels["tiles"]
    trend = panels["trend"].select("symbol", "n_ticks", "rising")
    candles = (
        panels["candles"]
        .groupBy("symbol")
        .agg(
            count("*").alias("n_candles"),
            max_by("close_price", "window_start").alias("last_close"),
        )
    )
    return (
        tiles.join(trend, "symbol", "left")
        .join(candles, "symbol", "left")
        .select(
            "symbol",
            "display_name",
            "price",
            "pct_change",
            zeroifnull("n_ticks").alias("n_points"),
            "rising",
            zeroifnull("n_candles").alias("n_candles"),
            "last_close",
            tiles.agg(F.max("event_time")).scalar().alias("last_update"),
        )
    )
