"""Access to data folders, which hold either a job-managed warehouse or a plain extract of its tables."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow import schemas
from tickflow.sources.folders import Folder, Generations
from tickflow.sources.lake import Lake, open_lake
from tickflow.sources.message_log import FolderLog, stream_parquet
from tickflow.sources.scratch import new_scratch_path
from tickflow.sources.tables import (
    BARS_LAYOUT,
    COMMITS_LAYOUT,
    TICKS_LAYOUT,
    TableLayout,
    ParquetTable,
    Table,
    create_empty_df,
)

# Tables that are read as empty when missing from a data folder.
_OPTIONAL_TABLES = {"symbol_labels"}

_TIME_COLUMNS = {"price_ticks": TICKS_LAYOUT.time, "minute_bars": BARS_LAYOUT.time}

_table_overrides: ContextVar[Mapping[str, Table]] = ContextVar("stand_ins")


@dataclass(frozen=True)
class Warehouse:
    """Standard locations of the message log, tables, lake and streaming checkpoints under one root."""

    spark: SparkSession
    root: str
    checkpoint_root: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the session's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, layout: TableLayout) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), layout)

    def checkpoint(self, job_name: str) -> str:
        return f"{self.checkpoint_root or self.path('checkpoints')}/{job_name}"

    def superseded_paths(self) -> list[str]:
        """Return the paths of old table and dashboard panel versions that new readers no longer open."""
        root = Folder(self.spark, self.root)
        return [
            folder.path
            for name in root.names()
            for folder in Generations(root / name).superseded()
        ]

    @property
    def log(self) -> FolderLog:
        return FolderLog(self.spark, self.path("tick_messages"))

    @property
    def ticks(self) -> ParquetTable:
        return self.table("price_ticks", TICKS_LAYOUT)

    @property
    def bars(self) -> ParquetTable:
        return self.table("minute_bars", BARS_LAYOUT)

    @property
    def commits(self) -> ParquetTable:
        return self.table("consumer_offsets", COMMITS_LAYOUT)

    @property
    def lake(self) -> Lake:
        return open_lake(self.spark, self.path("lake_ticks"))


@contextmanager
def standing_in(tables: Mapping[str, Table]) -> Iterator[None]:
    """Temporarily override the data folder's tables with ``tables``, such as database-backed ones."""
    token = _table_overrides.set(tables)
    try:
        yield
    finally:
        _table_overrides.reset(token)


def _resolve_table(spark: SparkSession, data_dir: str, name: str) -> Table | str:
    """Resolve ``name`` to a managed table or to the path of its plain Parquet files."""
    if name in _table_overrides.get({}):
        return _table_overrides.get()[name]
    warehouse = Warehouse(spark, data_dir)
    extract_path = warehouse.path(f"{name}.parquet")
    if Folder(spark, extract_path).exists():
        return extract_path
    if not Folder(spark, data_dir).exists():
        raise FileNotFoundError(f"no data folder at {data_dir}")
    managed_tables = {
        "price_ticks": warehouse.ticks,
        "minute_bars": warehouse.bars,
        "lake_ticks": warehouse.lake,
        "consumer_offsets": warehouse.commits,
    }
    return managed_tables.get(name, warehouse.path(name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data folder, falling back to the warehouse table ``name``."""
    schema = schemas.BY_TABLE[name]
    source = _resolve_table(spark, data_dir, name)
    if isinstance(source, Table):
        return source.read().select(schema.names)
    if name in _OPTIONAL_TABLES and not Folder(spark, source).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(source)


def read_after(
    spark: SparkSession, data_dir: str, name: str, cutoff: datetime
) -> DataFrame:
    """Read ticks or bars strictly after ``cutoff``, pruning earlier partitions of warehouse tables."""
    source = _resolve_table(spark, data_dir, name)
    if isinstance(source, Table):
        return source.read_after(cutoff).select(schemas.BY_TABLE[name].names)
    return read_table(spark, data_dir, name).where(col(_TIME_COLUMNS[name]) > cutoff)


def read_ticks_after(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    """Read ``price_ticks`` rows strictly after ``cutoff``."""
    return read_after(spark, data_dir, "price_ticks", cutoff)


def open_folder_log(spark: SparkSession, data_dir: str) -> FolderLog:
    """Open the message log of a data folder."""
    return FolderLog(spark, _resolve_table(spark, data_dir, "tick_messages"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the message log or the landed snapshots from a data folder."""
    source = _resolve_table(spark, data_dir, name)
    if isinstance(source, Table):
        raise ValueError(f"{name} is changed in place and cannot be read as a stream")
    return stream_parquet(spark, source, schemas.BY_TABLE[name], files_per_batch)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping | None = None,
    after: datetime | None = None,
) -> DataFrame:
    """Run SQL over the tables of a data folder, binding each ``:name`` from ``parameters``.

    If ``after`` is set, the tick and bar tables are filtered to later rows and earlier partitions are pruned.
    """
    available_tables = {
        name.removesuffix(".parquet") for name in Folder(spark, data_dir).names()
    } | set(_table_overrides.get({}))
    # Opening a table lists its files, so open only the tables that the statement references.
    sql_tokens = set(re.findall(r"\w+", statement.lower()))
    for name in available_tables & sql_tokens & schemas.BY_TABLE.keys():
        has_time_filter = after is not None and name in _TIME_COLUMNS
        df = (
            read_after(spark, data_dir, name, after)
            if has_time_filter
            else read_table(spark, data_dir, name)
        )
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
