"""Deployment configuration that locates the message log, the tables and the lake for CLI commands."""

from dataclasses import KW_ONLY, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.cli.options import read_settings
from tickflow.sources.jdbc import JdbcTable
from tickflow.sources.lake import Lake, open_lake
from tickflow.sources.message_log import DEFAULT_BATCH_LIMIT, KafkaTopic
from tickflow.sources.tables import BARS_LAYOUT, TICKS_LAYOUT, TableLayout, Table
from tickflow.sources.warehouse import (
    Warehouse,
    read_table,
    read_ticks_after,
    standing_in,
    stream_table,
)


@dataclass(frozen=True)
class Deployment:
    """Storage settings. The log can be a Kafka topic, the tick and bar tables can be in a database, and
    the lake and checkpoints can be at any URI. Kafka connector options and JDBC connection properties
    are read from files of NAME=VALUE lines, to keep passwords off the command line.
    On an object store, create new lakes in streamed mode, which commits batches without renaming files.
    """

    spark: SparkSession
    data_dir: str
    _: KW_ONLY
    kafka_servers: str | None = None
    kafka_options_file: str | None = None
    topic: str = "price-ticks"
    batch_limit: int = DEFAULT_BATCH_LIMIT
    files_per_batch: int | None = None
    jdbc_url: str | None = None
    jdbc_properties_file: str | None = None
    lake_uri: str | None = None
    streamed_lake: bool = False
    checkpoint_root: str | None = None

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir, self.checkpoint_root)

    @property
    def broker(self) -> KafkaTopic | None:
        if not self.kafka_servers:
            return None
        return KafkaTopic(
            self.spark,
            self.kafka_servers,
            self.topic,
            read_settings(self.kafka_options_file),
        )

    @property
    def ticks(self) -> Table:
        return self._table("price_ticks", TICKS_LAYOUT)

    @property
    def bars(self) -> Table:
        return self._table("minute_bars", BARS_LAYOUT)

    @property
    def lake(self) -> Lake:
        return open_lake(
            self.spark,
            self.lake_uri or self.warehouse.path("lake_ticks"),
            self.streamed_lake,
        )

    def folder_tables(self) -> Warehouse:
        """Return the warehouse for jobs that rewrite tables and therefore do not support JDBC."""
        if self.jdbc_url:
            raise ValueError("this command works on folder tables only")
        return self.warehouse

    def stand_ins(self) -> dict[str, Table]:
        """Return the tables stored outside the data directory, keyed by name."""
        jdbc_tables = (
            {"price_ticks": self.ticks, "minute_bars": self.bars}
            if self.jdbc_url
            else {}
        )
        return jdbc_tables | ({"lake_ticks": self.lake} if self.lake_uri else {})

    def read(self, name: str) -> DataFrame:
        if name == "tick_messages" and self.broker:
            return self.broker.read()
        with standing_in(self.stand_ins()):
            return read_table(self.spark, self.data_dir, name)

    def read_foreign(self, source: str, layout: TableLayout) -> DataFrame:
        """Read ``source`` as a database table if JDBC is configured, otherwise as a Parquet path."""
        if self.jdbc_url:
            return self._table(source, layout).read()
        return self.spark.read.parquet(source).select(layout.schema.names)

    def ticks_after(self, cutoff: datetime) -> DataFrame:
        with standing_in(self.stand_ins()):
            return read_ticks_after(self.spark, self.data_dir, cutoff)

    def message_stream(self, starting_offsets: str = "earliest") -> DataFrame:
        if self.broker:
            return self.broker.stream(self.batch_limit, starting_offsets)
        return stream_table(
            self.spark, self.data_dir, "tick_messages", self.files_per_batch
        )

    def _table(self, name: str, layout: TableLayout) -> Table:
        if not self.jdbc_url:
            return self.warehouse.table(name, layout)
        return JdbcTable(
            self.spark,
            self.jdbc_url,
            name,
            layout,
            read_settings(self.jdbc_properties_file),
        )
