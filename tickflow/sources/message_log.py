"""Log of keyed tick messages, backed by a Parquet folder or a Kafka topic.

Both backends return ``schemas.TICK_MESSAGES`` rows, so every job can run on either.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.sources.folders import Folder, create_append_writer
from tickflow.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

DEFAULT_BATCH_LIMIT = 1000
ROWS_PER_FILE = 100_000


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    if Folder(spark, path).is_file():
        # The file source accepts a directory or a glob, but not a plain file path.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderLog:
    """A Parquet-backed message log in which each row stores its log partition and offset."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def created(self) -> "FolderLog":
        """Create the log's folder so it can be streamed before the first message, and return ``self``."""
        Folder(self.spark, self.path).create()
        return self

    def read(self, schema: StructType = schemas.TICK_MESSAGES) -> DataFrame:
        """Read all messages written so far. Pass a wider ``schema`` to include extra stored columns."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the log from the beginning, oldest file first."""
        return stream_parquet(
            self.spark, self.path, schemas.TICK_MESSAGES, files_per_batch
        )

    def ordered_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the log so that offsets never decrease from one batch to the next.

        Spark orders files by modification time, but the tasks of a write finish in any order. If that
        order differs from offset order, the limit is ignored and each batch reads all pending files.
        """
        if (
            files_per_batch is not None
            and self.exists()
            and not self._ages_follow_offsets()
        ):
            logger.warning(
                "the files of %s are not in offset order, so batches are not limited",
                self.path,
            )
            files_per_batch = None
        return self.stream(files_per_batch)

    def append(self, messages: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Append ``messages``, capping rows per file so that a file limit also bounds the batch size."""
        create_append_writer(messages).option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(self.path)

    def _ages_follow_offsets(self) -> bool:
        modified_at = col("_metadata.file_modification_time").alias("written")
        offset_ranges = (
            self.read()
            .groupBy("log_partition", "_metadata.file_path", modified_at)
            .agg(F.min("log_offset").alias("first"), F.max("log_offset").alias("last"))
        )
        previous_file = lag(struct("written", "last")).over(
            Window.partitionBy("log_partition").orderBy("first")
        )
        return (
            offset_ranges.withColumn("before", previous_file)
            .where("before.written >= written OR before.last > first")
            .isEmpty()
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed message log. Requires Spark's Kafka connector, to which ``options`` are passed."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, starting_offsets: str = "earliest") -> dict[str, str]:
        """Return connector options for reading from ``earliest``, ``latest`` or offsets given as JSON."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            # Allow a hot partition to be split across several tasks.
            "maxRecordsPerPartition": "200000",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return producer options: acks from all replicas, retries, and a short linger for batching."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.linger.ms": "50",
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(
        self, batch_limit: int = DEFAULT_BATCH_LIMIT, starting_offsets: str = "earliest"
    ) -> DataFrame:
        """Stream the topic in batches of at most ``batch_limit`` messages."""
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", batch_limit
        )
        return from_kafka(
            reader.options(**self.reader_options(starting_offsets)).load()
        )

    def append(self, messages: DataFrame) -> None:
        """Publish ``messages`` with at-least-once delivery. Kafka assigns partitions by key."""
        records = messages.selectExpr(
            "nullif(msg_key, X'') AS key", "msg_value AS value"
        )
        records.write.format("kafka").options(**self.writer_options()).save()


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message log schema."""
    return records.selectExpr(
        "CAST(partition AS bigint) AS log_partition",
        "offset AS log_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS appended_at",
    )
