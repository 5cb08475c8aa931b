"""Tick and bar tables in a relational database."""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, time
from functools import reduce
from itertools import pairwise
from operator import or_

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickflow.functions.times import DAY
from tickflow.sources.scratch import materialize
from tickflow.sources.tables import TableLayout, Table, create_empty_df

logger = logging.getLogger(__name__)

# Maps the Spark types used by the tables to PostgreSQL types.
POSTGRES_TYPES = {
    "string": "TEXT",
    "binary": "BYTEA",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


class JdbcTable(Table):
    """A JDBC table with primary key and NOT NULL constraints enforced by the database.

    ``properties`` are JDBC connection properties such as ``user``, ``password`` and ``driver``.
    ``sql_types`` overrides column types for other databases, by column name or by Spark type.
    ``connections`` is the maximum number of connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        layout: TableLayout,
        properties: Mapping[str, str] | None = None,
        sql_types: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark, name, layout)
        self._url = url
        self._properties = dict(properties or {})
        self._sql_types = {**POSTGRES_TYPES, **(sql_types or {})}
        self._connections = connections

    def create_statement(self) -> str:
        """Return the DDL that ``append`` runs when the table doesn't exist."""
        not_null_cols = {*self.layout.key, *self.layout.required}
        column_defs = [
            f'"{field.name}" '
            + self._sql_types.get(
                field.name, self._sql_types[field.dataType.simpleString()]
            )
            + (" NOT NULL" if field.name in not_null_cols else "")
            for field in self.layout.schema
        ]
        primary_key = ", ".join(f'"{name}"' for name in self.layout.key)
        return f"CREATE TABLE {self.name} ({', '.join(column_defs)}, PRIMARY KEY ({primary_key}))"

    def exists(self) -> bool:
        with self._statement() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
            except Py4JJavaError as error:
                # SQLSTATE class 42 covers missing tables; a connection failure must not be treated as one.
                if error.java_exception.getSQLState().startswith("42"):
                    return False
                raise
        return True

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        if days is None:
            return self._read()
        if not days:
            return create_empty_df(self.spark, self.layout.schema)
        time_col = col(self.layout.time)
        day_starts = [datetime.combine(day, time(), UTC) for day in days]
        day_filters = [
            (time_col >= start) & (time_col < lit(start) + DAY) for start in day_starts
        ]
        return self._read(
            min(day_starts), datetime.combine(max(days), time.max, UTC)
        ).where(reduce(or_, day_filters))

    def read_after(self, cutoff: datetime) -> DataFrame:
        return self._read(first=cutoff).where(col(self.layout.time) > cutoff)

    def append(self, df: DataFrame) -> None:
        if not self.exists():
            self._create()
        df = df.select(self.layout.conform(df))
        try:
            self._insert(df)
        except Py4JJavaError:
            # A task lost after committing is retried and hits primary key conflicts with its own rows.
            logger.warning(
                "insert into %s failed; retrying with the rows it lacks", self.name
            )
            self._insert(materialize(self.missing(df)))

    def _create(self) -> None:
        with self._statement() as statement:
            statement.execute(self.create_statement())
            index_ddl_prefix = f"CREATE INDEX {self.name.rpartition('.')[2]}"
            time_col = self.layout.time
            if time_col is not None:
                statement.execute(
                    f'{index_ddl_prefix}_by_time ON {self.name} ("{time_col}")'
                )
            if (
                time_col is not None
                and "symbol" in self.layout.required
                and "symbol" not in self.layout.key
            ):
                statement.execute(
                    f'{index_ddl_prefix}_by_symbol ON {self.name} ("symbol", "{time_col}" DESC)'
                )

    def _insert(self, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self._connections)
        writer.jdbc(self._url, self.name, mode="append", properties=self._properties)

    def _read(
        self, first: datetime | None = None, last: datetime | None = None
    ) -> DataFrame:
        """Read all rows, splitting those from ``first`` to ``last`` evenly across JDBC partitions."""
        if not self.exists():
            return create_empty_df(self.spark, self.layout.schema)
        time_col = f'"{self.layout.time}"'
        predicates = None
        if self.layout.time is not None and (
            bounds := self._even_cuts(time_col, first, last)
        ):
            inner_ranges = [
                f"{time_col} > {low} AND {time_col} <= {high}"
                for low, high in pairwise(bounds)
            ]
            predicates = [
                f"({time_col} <= {bounds[0]} OR {time_col} IS NULL)",
                *inner_ranges,
                f"{time_col} > {bounds[-1]}",
            ]
        df = self.spark.read.jdbc(
            self._url, self.name, predicates=predicates, properties=self._properties
        )
        return df.select(self.layout.schema.names)

    def _even_cuts(
        self, time_col: str, first: datetime | None, last: datetime | None
    ) -> list[str]:
        """Return partition bounds as SQL literals. Uses time quantiles from one index scan to avoid outlier skew."""

        def build_predicate(comparison: str, cutoff: datetime | None) -> str:
            if cutoff is None:
                return f"{time_col} IS NOT NULL"
            timestamp = self.spark._jvm.java.sql.Timestamp(
                int(cutoff.timestamp() * 1000)
            )
            return f"{time_col} {comparison} {_to_timestamp_literal(timestamp)}"

        bounds = []
        lower = build_predicate(">=", first)
        upper = build_predicate("<=", last)
        with self._statement() as statement:
            count_result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {self.name} WHERE {lower} AND {upper}"
            )
            count_result.next()
            rows_per_partition = count_result.getLong(1) // self._connections
            while rows_per_partition and len(bounds) < self._connections - 1:
                bound_result = statement.executeQuery(
                    f"SELECT {time_col} FROM {self.name} WHERE {lower} AND {upper} "
                    f"ORDER BY {time_col} OFFSET {rows_per_partition - 1} ROWS FETCH FIRST 1 ROWS ONLY"
                )
                if not bound_result.next():
                    break
                bounds.append(_to_timestamp_literal(bound_result.getTimestamp(1)))
                lower = f"{time_col} > {bounds[-1]}"
        return bounds

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a raw JDBC statement, for DDL that Spark's writer cannot express."""
        jvm = self.spark._jvm
        if "driver" in self._properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self._properties["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def _to_timestamp_literal(timestamp: JavaObject) -> str:
    """Format a ``java.sql.Timestamp`` in JDBC escape syntax, which every driver supports."""
    return f"{{ts '{timestamp.toString()}'}}"
