"""Table abstraction with key and non-null columns, and its Parquet implementation."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Hashable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import DataType, StructType

from tickflow import schemas
from tickflow.functions.times import utc_date
from tickflow.sources.folders import Folder, Generations, create_append_writer
from tickflow.sources.scratch import cached

# Predicate that selects date partitions by folder name, such as "dt=2025-03-13".
DayFilter = Callable[[str], bool]

# Above this many days, read whole partitions instead of filtering each by time range.
_MAX_TIME_FILTERS = 32

# Corrupt timestamps can give every row a different date. Above this many days, filter with a join.
MAX_DAYS_LISTED = 1000


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table concurrently."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key columns, non-null columns and time column."""

    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    time: str | None = None

    def conform(self, df: DataFrame) -> list[Column]:
        """Return expressions that cast ``df`` to the schema. A null in a required column fails the write."""
        input_columns = set(df.columns)
        projection = []
        for field in self.schema:
            expr = f"`{field.name}`" if field.name in input_columns else "NULL"
            if field.name in self.required:
                expr = f"coalesce({expr}, raise_error('{field.name} must not be null'))"
            projection.append(
                F.expr(
                    f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
                )
            )
        return projection


TICKS_LAYOUT = TableLayout(
    schemas.columns(schemas.PRICE_TICKS, schemas.LOG_POSITION),
    key=("log_partition", "log_offset"),
    required=("symbol", "price", "event_time"),
    time="event_time",
)
BARS_LAYOUT = TableLayout(
    schemas.MINUTE_BARS,
    key=("symbol", "window_start"),
    required=("symbol", "window_start", "window_end"),
    time="window_start",
)
COMMITS_LAYOUT = TableLayout(
    schemas.CONSUMER_OFFSETS,
    key=("consumer_group", "log_partition", "committed_at"),
    required=tuple(schemas.CONSUMER_OFFSETS.names),
)


def make_day_filter(days: Collection[date]) -> DayFilter:
    """Build a partition filter that matches only ``days``."""
    return {f"dt={day}" for day in days}.__contains__


def parse_partition_dates(partition_names: Iterable[str]) -> list[date]:
    """The different days among folder names such as "dt=2025-03-13", in order."""
    return sorted(
        {
            date.fromisoformat(name[3:])
            for name in partition_names
            if re.fullmatch(r"dt=[\d-]{10}", name)
        }
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_columns).limit(0)


def join_on_key(
    left: DataFrame, right: DataFrame, join_keys: Collection[str], how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join on ``join_keys``."""
    right = right.select([col(name).alias(f"other_{name}") for name in join_keys])
    return left.join(
        right, [F.expr(f"`{name}` <=> `other_{name}`") for name in join_keys], how
    )


class Table(ABC):
    """Base class for tables that support reads and appends. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, name: str, layout: TableLayout):
        self.spark = spark
        self.name = name
        self.layout = layout

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has stored data to read."""

    @abstractmethod
    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only the given UTC days. A table that doesn't exist yet reads as empty."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it doesn't exist."""

    def append_and_count(self, df: DataFrame) -> int:
        """Append ``df`` and return its row count, computing it only once. Empty input writes nothing."""
        with cached(df):
            count = df.count()
            if count:
                self.append(df)
        return count

    def days(self) -> list[date]:
        """Return the sorted UTC dates that have rows."""
        return sorted(
            day
            for (day,) in self.read()
            .select(utc_date(self.layout.time))
            .distinct()
            .collect()
        )

    def read_after(self, cutoff: datetime) -> DataFrame:
        """Read rows with a timestamp strictly after ``cutoff``."""
        return self.read().where(col(self.layout.time) > cutoff)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in the time range that ``df`` covers on each day.

        Other date partitions are pruned, unless there are too many days to list.
        """
        if self.layout.time is None or not self.exists():
            return self.read()
        time_col = col(self.layout.time)
        epoch_micros = unix_micros(self.layout.time)
        timestamped_df = df.where(time_col.isNotNull())
        ranges_df = timestamped_df.groupBy(utc_date(time_col).alias("covered_day")).agg(
            F.min(epoch_micros), F.max(epoch_micros)
        )
        time_ranges = ranges_df.orderBy("covered_day").take(MAX_DAYS_LISTED + 1)
        if len(time_ranges) > MAX_DAYS_LISTED:
            # The broadcast size is bounded: ten thousand years have fewer than four million dates.
            days_df = broadcast(ranges_df.select("covered_day"))
            return self.read().join(
                days_df, utc_date(time_col) == col("covered_day"), "left_semi"
            )
        existing_df = self.read([day for day, _, _ in time_ranges])
        if len(time_ranges) > _MAX_TIME_FILTERS:
            return existing_df
        time_filters = [
            time_col.between(timestamp_micros(lit(start)), timestamp_micros(lit(end)))
            for _, start, end in time_ranges
        ]
        return existing_df.where(reduce(or_, time_filters, lit(False)))

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        if not self.exists():
            return df
        # Imported rows may have an all-null key. They match nothing and would skew the join onto one task.
        existing_df = self.read_around(df).dropna(how="all", subset=self.layout.key)
        return join_on_key(df, existing_df, self.layout.key, "left_anti")


class ParquetTable(Table):
    """A Parquet table partitioned by UTC date.

    Files are immutable, so an interrupted run loses no data. ``replace`` starts a new generation.
    ``upsert`` is merge-on-read: it writes change files that take precedence in ``read``, so its cost
    scales with the change rather than the table. ``fold_changes`` compacts the changed partitions.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        super().__init__(spark, path, layout)
        self._generations = Generations(Folder(spark, path))

    def exists(self) -> bool:
        generation = self._generations.current()
        return generation.matches("rows/{dt=*,part-*}") or bool(
            self._generations.inherited(generation)
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self._read(None if days is None else make_day_filter(days))

    def days(self) -> list[date]:
        generation = self._generations.current()
        base_partitions = [
            day.name for day in self._day_folders(generation, lambda _: True)
        ]
        return parse_partition_dates(
            base_partitions + (generation / "changes").names("revision=*/dt=*")
        )

    def read_after(self, cutoff: datetime) -> DataFrame:
        start_partition = f"dt={cutoff.astimezone(UTC).date()}"
        return self._read(lambda name: name >= start_partition).where(
            col(self.layout.time) > cutoff
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, self._generations.current() / "rows")

    def append_and_count(self, df: DataFrame) -> int:
        if self.layout.time is None:
            return super().append_and_count(df)
        # A partitioned write creates no files for empty input, so there is no need to count first.
        observation = Observation()
        self.append(df.observe(observation, F.count("*").alias("rows")))
        return observation.get["rows"]

    def version(self) -> Hashable:
        """Return a version token that changes whenever rows are written."""
        generation = self._generations.current()
        return generation.path, generation.size()

    def replace(self, df: DataFrame, based_on: Hashable | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        To avoid losing concurrent writes, raise ``ConcurrentWriteError`` if the table's version no
        longer matches ``based_on``, which defaults to the version at the start of the call.
        """
        self._supersede(df, [], based_on or self.version())

    def rewrite_days(
        self,
        day_filter: DayFilter,
        transform: Callable[[DataFrame], DataFrame],
        based_on: Hashable | None = None,
    ) -> None:
        """Like ``replace``, but apply ``transform`` to the matching partitions and reuse the others' files.

        Partitions with pending upserts are also rewritten, with the upserts merged in.
        """
        based_on = based_on or self.version()
        generation = self._generations.current()
        changed_days = set((generation / "changes").names("revision=*/dt=*"))
        compacted_df = self._read(
            lambda day: day in changed_days and not day_filter(day)
        ).orderBy(self.layout.time)
        rewritten_df = transform(self._read(day_filter)).unionByName(
            compacted_df, allowMissingColumns=True
        )
        unchanged_partitions = self._day_folders(
            generation, lambda day: day not in changed_days and not day_filter(day)
        )
        self._supersede(rewritten_df, unchanged_partitions, based_on)

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing existing rows with the same key. Keys in ``df`` must be unique."""
        if not self.exists():
            self.append(df)
            return
        changes_folder = self._generations.current() / "changes"
        self._write(df, changes_folder / f"revision={self.pending_revisions()}")

    def pending_revisions(self) -> int:
        """Return the number of upserts since the table was last replaced or compacted."""
        return len((self._generations.current() / "changes").names("revision=*"))

    def compact(self) -> None:
        """Rewrite the table into a small number of time-sorted files, merging all pending upserts."""
        version = self.version()
        self.replace(
            self.read().orderBy(self.layout.time or list(self.layout.key)),
            based_on=version,
        )

    def fold_changes(self) -> None:
        """Compact only the partitions that have pending upserts."""
        if self.layout.time is None:
            self.compact()
        else:
            self.rewrite_days(make_day_filter([]), lambda df: df)

    def _supersede(
        self, df: DataFrame, inherited_partitions: list[Folder], based_on: Hashable
    ) -> None:
        generation = self._generations.upcoming()
        self._write(df, generation / "rows")
        if self.version() != based_on:
            raise ConcurrentWriteError(
                f"{self.name} changed while it was rewritten; is ingest running?"
            )
        if inherited_partitions:
            self._generations.bequeath(inherited_partitions, generation)
        generation.mark_complete()

    def _day_folders(self, generation: Folder, day_filter: DayFilter) -> list[Folder]:
        partitions = [
            generation / f"rows/{day}" for day in (generation / "rows").names("dt=*")
        ]
        return [
            day
            for day in partitions + self._generations.inherited(generation)
            if day_filter(day.name)
        ]

    def _read(self, day_filter: DayFilter | None = None) -> DataFrame:
        generation = self._generations.current()
        columns = self.layout.schema.names
        key_columns = self.layout.key
        base_df = self._scan(generation / "rows", day_filter).select(columns)
        inherited_partitions = self._generations.inherited(generation)
        if paths := [
            day.path
            for day in inherited_partitions
            if day_filter is None or day_filter(day.name)
        ]:
            base_df = base_df.union(
                self.spark.read.schema(self.layout.schema).parquet(*paths)
            )
        if not (generation / "changes").exists():
            return base_df
        changes_df = self._scan(
            generation / "changes", day_filter, revision=schemas.INT
        )
        latest_df = changes_df.groupBy(*key_columns).agg(
            max_by(struct(*columns), "revision").alias("row")
        )
        return join_on_key(base_df, changes_df, key_columns, "left_anti").unionByName(
            latest_df.select("row.*")
        )

    def _scan(
        self,
        folder: Folder,
        day_filter: DayFilter | None,
        **parent_partitions: DataType,
    ) -> DataFrame:
        """Read the rows under ``folder``, pruning date partitions before their files are listed."""
        schema = schemas.columns(
            self.layout.schema, dt=schemas.DATE, **parent_partitions
        )
        if day_filter is None:
            paths = [folder.path] if folder.exists() else []
        else:
            parent_glob = "".join(f"{name}=*/" for name in parent_partitions)
            days = filter(day_filter, set(folder.names(f"{parent_glob}dt=*")))
            paths = [(folder / f"{parent_glob}{day}").path for day in sorted(days)]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", folder.path)
            .parquet(*paths)
        )

    def _write(self, df: DataFrame, folder: Folder) -> None:
        df = df.select(self.layout.conform(df))
        if self.layout.time is None:
            create_append_writer(df).parquet(folder.path)
        else:
            dated_df = df.withColumn("dt", utc_date(self.layout.time))
            create_append_writer(dated_df).partitionBy("dt").parquet(folder.path)
