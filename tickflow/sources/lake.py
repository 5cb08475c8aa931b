"""Long-term tick archive, stored as Parquet partitioned by ``dt=<day>/symbol=<symbol>``."""

import hashlib
import re
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    nullif,
    pmod,
    sha2,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tickflow import schemas
from tickflow.functions.times import utc_date
from tickflow.operators.hot_keys import find_hot_keys, with_salt_counts
from tickflow.session import temporary_settings
from tickflow.sources.folders import Folder, create_append_writer
from tickflow.sources.scratch import cached
from tickflow.sources.tables import (
    TableLayout,
    Table,
    parse_partition_dates,
    create_empty_df,
)

LAKE_LAYOUT = TableLayout(
    schemas.columns(schemas.LAKE_TICKS, schemas.LOG_POSITION),
    key=("log_partition", "log_offset"),
    required=("symbol", "price"),
    time="event_time",
)

_PARTITION_COLUMNS = ("dt", "symbol")
_COMMIT_LOG = "_spark_metadata"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = r"""["#%'*/:=?\\{\[\]^]"""

# Symbols that are safe directory names on any file system: short, printable ASCII, and not Spark's
# null marker. Any other symbol is partitioned under "~" plus its hash and preserved in exact_symbol.
_PORTABLE_SYMBOL_PATTERN = rf"(?!{_NULL_PARTITION})[ -}}]{{1,80}}"
_FILE_SCHEMA = schemas.columns(LAKE_LAYOUT.schema, exact_symbol=schemas.STRING)

# Caps the listing tasks. Spark otherwise runs one per directory, and a lake has many partitions.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def _partition_value_column(symbol: Column) -> Column:
    is_portable = symbol.rlike(rf"\A{_PORTABLE_SYMBOL_PATTERN}\z")
    return when(is_portable, symbol).otherwise(concat(lit("~"), sha2(symbol, 256)))


def _get_partition_value(symbol: str) -> str:
    """Return the partition value for one symbol. Python equivalent of ``_partition_value_column``."""
    return (
        symbol
        if re.fullmatch(_PORTABLE_SYMBOL_PATTERN, symbol)
        else "~" + hashlib.sha256(symbol.encode()).hexdigest()
    )


def _build_partition_glob(name: str) -> str:
    """Build a glob that matches only Spark's directory for the partition value ``name``."""
    escaped = re.sub(
        _ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", name
    )
    return re.sub("[,}]", r"\\\g<0>", escaped)


def _with_partition_columns(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project ``df`` to the lake's partition and data columns, plus ``extra_columns``."""
    if "dt" not in df.columns:
        df = df.withColumn("dt", utc_date("event_time"))
    partition_value = _partition_value_column(col("symbol"))
    symbol_columns = {
        "exact_symbol": nullif(col("symbol"), partition_value),
        "symbol": partition_value,
    }
    return df.select(*LAKE_LAYOUT.conform(df), *extra_columns).withColumns(
        symbol_columns
    )


class Lake(Table):
    """Table of archived ticks. Every symbol is read back exactly as it was written.

    ``path`` may be any Hadoop URI; object store access is configured on the Spark session.
    """

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int = 1_000_000):
        super().__init__(spark, path, LAKE_LAYOUT)
        self._root = Folder(spark, path)
        self._rows_per_file = rows_per_file

    def exists(self) -> bool:
        return self._root.matches("dt=*")

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        partitions = (
            self._root.names("dt=*") if days is None else [f"dt={day}" for day in days]
        )
        return self._scan(partitions).drop("file")

    def days(self) -> list[date]:
        return parse_partition_dates(self._root.names("dt=*"))

    def read_with_files(self) -> DataFrame:
        """Read all rows, with each row's source file path in the ``file`` column."""
        return self._scan(self._root.names("dt=*"))

    def read_symbols(self, symbols: Collection[str], after: datetime) -> DataFrame:
        """Read ticks for ``symbols`` strictly later than ``after``, listing only the matching partitions."""
        start_partition = f"dt={after.astimezone(UTC).date()}"
        date_partitions = [
            name for name in self._root.names("dt=[0-9]*") if name >= start_partition
        ]
        partition_values = [_get_partition_value(symbol) for symbol in symbols] + [
            _NULL_PARTITION
        ] * ("" in symbols)
        symbol_globs = ",".join(
            sorted(set(map(_build_partition_glob, partition_values)))
        )
        partition_filter = coalesce("symbol", lit(_NULL_PARTITION)).isin(
            partition_values
        )
        ticks = self._scan(
            [f"{day}/symbol={{{symbol_globs}}}" for day in date_partitions],
            partition_filter,
        ).drop("file")
        return ticks.where(
            col("symbol").isin(list(symbols)) & (col("event_time") > after)
        )

    def append(self, df: DataFrame) -> None:
        """Append one time-sorted file per partition, or as few as ``rows_per_file`` allows.

        Rows are partitioned by their ``dt`` column, or by the UTC date of ``event_time`` if it is absent.
        Oversized partitions are salted across tasks using a hash of all input columns, so include an ID
        column if the input has many exact duplicates.
        """
        prepared_df = _with_partition_columns(
            df, xxhash64(*df.columns).alias("row_hash")
        )
        salted_df = with_salt_counts(
            prepared_df,
            _PARTITION_COLUMNS,
            find_hot_keys(prepared_df, _PARTITION_COLUMNS, self._rows_per_file),
        )
        self._write(salted_df, pmod("row_hash", "_shares"))

    def append_and_count(self, df: DataFrame) -> int:
        """Append ``df`` and return its row count. The same aggregation checks whether salting is needed."""
        with cached(df):
            count, max_partition_rows = (
                _with_partition_columns(df)
                .groupBy(*_PARTITION_COLUMNS)
                .count()
                .agg(F.sum("count"), F.max("count"))
                .first()
            )
            if count and max_partition_rows > self._rows_per_file:
                self.append(df)
            elif count:
                self._write(_with_partition_columns(df))
        return count or 0

    def _write(self, df: DataFrame, *salt_columns: Column) -> None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sorted_df = (
            df.repartition(num_partitions, *_PARTITION_COLUMNS, *salt_columns)
            .select(_FILE_SCHEMA.names)
            .sortWithinPartitions(*_PARTITION_COLUMNS, "event_time")
        )
        writer = create_append_writer(sorted_df).option(
            "maxRecordsPerFile", self._rows_per_file
        )
        writer.partitionBy(*_PARTITION_COLUMNS).parquet(self._root.path)

    def _scan(
        self, patterns: list[str], partition_filter: Column | None = None
    ) -> DataFrame:
        patterns = [pattern for pattern in patterns if self._root.matches(pattern)]
        if not patterns:
            return create_empty_df(
                self.spark, schemas.columns(LAKE_LAYOUT.schema, file=schemas.STRING)
            )
        df = self._open(patterns)
        if partition_filter is not None:
            df = df.where(partition_filter)
        return df.select(
            # Other writers store the empty symbol in Spark's null partition.
            coalesce("exact_symbol", "symbol", lit("")).alias("symbol"),
            *[name for name in LAKE_LAYOUT.schema.names if name != "symbol"],
            col("_metadata.file_path").alias("file"),
        )

    def _open(self, patterns: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_FILE_SCHEMA).option(
            "basePath", self._root.path
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        with temporary_settings(
            self.spark, {_LISTING_PARALLELISM_SETTING: str(max(parallelism, 8))}
        ):
            return reader.parquet(
                *[(self._root / pattern).path for pattern in patterns]
            )


class StreamedLake(Lake):
    """A lake suited to object stores, written only by the ingest job through Spark's streaming file sink.

    The sink writes each file to its final path and commits a batch by recording its files in a log.
    Nothing is renamed or copied, and each batch becomes visible to readers atomically.
    """

    def writer(self, ticks: DataFrame) -> DataStreamWriter:
        """Create a stream writer for ``ticks``. Hot symbols are split across tasks by offset range."""
        if self.exists() and not (self._root / _COMMIT_LOG).exists():
            raise ValueError(
                f"{self.name} has files without commit records, which readers would no longer see"
            )
        offset_bucket = floor(col("log_offset") / self._rows_per_file)
        repartitioned_df = (
            _with_partition_columns(ticks)
            .repartition(*_PARTITION_COLUMNS, "log_partition", offset_bucket)
            .select(_FILE_SCHEMA.names)
        )
        return (
            repartitioned_df.writeStream.format("parquet")
            .partitionBy(*_PARTITION_COLUMNS)
            .option("path", self._root.path)
        )

    def _write(self, df: DataFrame, *salt_columns: Column) -> None:
        if not df.isEmpty():
            raise ValueError(
                f"only ingest can add to {self.name}; let it catch up first"
            )

    def uncommitted_files(self) -> DataFrame:
        """Return the ``file`` paths orphaned by interrupted batches. Call only while ingest is stopped."""
        if not self.exists():
            return create_empty_df(self.spark, schemas.columns(file=schemas.STRING))
        all_files, committed_files = (
            self.spark.read.format("binaryFile")
            .option("basePath", self._root.path)
            .load(folder.path)
            for folder in (self._root / "dt=*", self._root)
        )
        return all_files.selectExpr("path AS file").subtract(
            committed_files.select("path")
        )

    def _open(self, patterns: list[str]) -> DataFrame:
        days = parse_partition_dates(pattern.partition("/")[0] for pattern in patterns)
        return (
            self.spark.read.schema(_FILE_SCHEMA)
            .parquet(self._root.path)
            .where(col("dt").isin(days))
        )


def open_lake(spark: SparkSession, path: str, streamed: bool = False) -> Lake:
    """Open the lake at ``path``, as a ``StreamedLake`` if ``streamed`` is set or a commit log exists."""
    return (
        StreamedLake
        if streamed or (Folder(spark, path) / _COMMIT_LOG).exists()
        else Lake
    )(spark, path)
