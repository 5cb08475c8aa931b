"""Process a backlog in size-limited micro-batches and write a report for each batch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, isnull, lit

from tickflow import schemas
from tickflow.operators.joins import lookup_join
from tickflow.operators.messages import (
    as_table_rows,
    select_valid_ticks,
    with_reject_reason,
)
from tickflow.schemas import LONG, STRING, TIMESTAMP
from tickflow.sources.message_log import DEFAULT_BATCH_LIMIT, FolderLog
from tickflow.sources.scratch import cached, materialize
from tickflow.sources.tables import TableLayout, Table
from tickflow.streaming.runner import await_queries, start
from tickflow.streaming.sinks import IdempotentAppendSink

BATCH_REPORTS = TableLayout(
    schemas.columns(
        batch_id=LONG,
        log_partition=LONG,
        n_messages=LONG,
        n_ticks=LONG,
        last_offset=LONG,
        started_at=TIMESTAMP,
    ),
    key=("started_at", "batch_id", "log_partition"),
    time="started_at",
)

_SEGMENT_SCHEMA = schemas.columns(schemas.TICK_MESSAGES, file=STRING)

# Approximate target rows per segment. Larger batches are split into several segments for parallel reads.
_SEGMENT_ROWS = 20_000


def catch_up_folder(
    log: FolderLog,
    tick_table: Table,
    report_table: Table,
    checkpoint: str,
    batch_limit: int = DEFAULT_BATCH_LIMIT,
) -> None:
    """Run ``catch_up`` on a folder log, in batches of at most ``batch_limit`` messages.

    The file source can limit files per batch but not rows. Files within the limit, such as the publisher's,
    are streamed in place. Larger files are first split into segments under the checkpoint directory.
    """
    if batch_limit < 1:
        raise ValueError("the batch limit must be at least 1")
    if not log.exists():
        return
    file_stats = materialize(
        _with_file_path(log.read()).groupBy("file", "_metadata.file_size").count()
    )
    oversized_files = file_stats.where(col("count") > batch_limit)
    max_rows_within_limit, n_oversized = file_stats.selectExpr(
        f"max(count) FILTER (WHERE count <= {batch_limit:d})",
        f"count_if(count > {batch_limit:d})",
    ).first()
    if n_oversized:
        segments = _split_and_stream_segments(
            log,
            oversized_files,
            FolderLog(log.spark, f"{checkpoint}/segments"),
            batch_limit,
        )
        catch_up(segments, tick_table, report_table, f"{checkpoint}/split_files")
    if max_rows_within_limit:
        stream = _with_file_path(log.stream(batch_limit // max_rows_within_limit))
        within_limit = (
            stream.join(oversized_files, "file", "left_anti") if n_oversized else stream
        )
        catch_up(
            within_limit.drop("file"),
            tick_table,
            report_table,
            f"{checkpoint}/whole_files",
        )


def catch_up(
    messages: DataFrame, tick_table: Table, report_table: Table, checkpoint: str
) -> None:
    """Load all available ticks from a stream, writing per-partition metrics for each non-empty batch."""
    write_ticks = IdempotentAppendSink(tick_table)
    write_report = IdempotentAppendSink(report_table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_ticks(as_table_rows(select_valid_ticks(batch)), batch_id)
            report = batch.groupBy("started_at", "log_partition").agg(
                count("*").alias("n_messages"),
                count_if(isnull("reason")).alias("n_ticks"),
                F.max("log_offset").alias("last_offset"),
            )
            write_report(report.withColumn("batch_id", lit(batch_id)), batch_id)

    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    timestamped = with_reject_reason(messages).withColumn(
        "started_at", current_timestamp()
    )
    await_queries(
        [start(timestamped.drop("msg_key", "msg_value"), write_batch, checkpoint)]
    )


def _with_file_path(messages: DataFrame) -> DataFrame:
    return messages.withColumn("file", col("_metadata.file_path"))


def _split_and_stream_segments(
    log: FolderLog, oversized_files: DataFrame, segment_log: FolderLog, batch_limit: int
) -> DataFrame:
    """Split any ``oversized_files`` not yet in ``segment_log``, and return a stream of the segments."""
    files_per_batch = min(
        math.ceil(batch_limit / _SEGMENT_ROWS),
        4 * log.spark.sparkContext.defaultParallelism,
    )
    pending_files = oversized_files.join(
        segment_log.read(_SEGMENT_SCHEMA).select("file").distinct(), "file", "left_anti"
    )
    if min_file_size := pending_files.agg(F.min("file_size")).first()[0]:
        # The size filter prunes whole files, so the scan opens few besides those that need splitting.
        candidates = _with_file_path(
            log.read().where(col("_metadata.file_size") >= min_file_size)
        )
        messages = lookup_join(
            candidates,
            pending_files.select("file"),
            ["file"],
            "log_offset",
            "left_semi",
        )
        segment_log.append(
            messages.select(_SEGMENT_SCHEMA.names),
            rows_per_file=batch_limit // files_per_batch,
        )
    return segment_log.stream(files_per_batch)
