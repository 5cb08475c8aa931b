"""Queries that inspect the message log and consume it in batch."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.quarantine import REJECTED_MESSAGES, quarantine_messages
from tickflow.jobs.ticks import load_unread
from tickflow.operators import consumers, lateness, log_audit, messages, sketches
from tickflow.sources.warehouse import Warehouse, read_table

logger = logging.getLogger(__name__)


def inspect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its log position, key and fields, including malformed messages.

    Useful for debugging a producer. No rows are filtered out, and a missing or mistyped field becomes
    null without affecting the others. Logs the message count.
    """
    log = read_table(spark, data_dir, "tick_messages")
    logger.info("read %d messages", log.count())
    return messages.inspect(log)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are not valid ticks, each with a rejection reason.

    Every message is either a tick or rejected. The reason is the first of 'no_symbol', 'no_price' and
    'no_time' that applies. The quarantine table also stores the raw bytes.
    """
    quarantine = Warehouse.scratch(spark).table("rejected_messages", REJECTED_MESSAGES)
    quarantine_messages(read_table(spark, data_dir, "tick_messages"), quarantine)
    return quarantine.read().selectExpr(
        "log_partition",
        "log_offset",
        "reason",
        "length(msg_value) AS value_bytes",
        "appended_at",
    )


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, volume and offset range per partition and key.

    Shows each partition's key distribution. Keys are compared as bytes, and null keys form one group.
    """
    return log_audit.summarize_topic(read_table(spark, data_dir, "tick_messages"))


def read_from_committed_offsets(
    spark: SparkSession, data_dir: str, *, group: str = "tick_loader"
) -> DataFrame:
    """Load the log from a consumer group's committed offsets, then commit the new offsets.

    Intended for scheduled batch loads instead of streaming. One row per partition, with the load's start
    and end offsets. A partition with no committed offset is read from the beginning.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.commits.append(read_table(spark, data_dir, "consumer_offsets"))
    log = read_table(spark, data_dir, "tick_messages")
    return load_unread(log, group, warehouse.commits, warehouse.ticks)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag per consumer group and partition.

    Offsets are not contiguous, so ``n_unread`` counts the actual unread messages. If a group has no
    commit for a partition, the whole partition counts as unread.
    """
    commits = read_table(spark, data_dir, "consumer_offsets")
    return consumers.compute_consumer_lag(
        read_table(spark, data_dir, "tick_messages"), commits
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and how far consumers rewound their offsets, which explains duplicates in their output.

    One row per commit whose offset is lower than the group's previous one in that partition.
    """
    return consumers.find_consumer_rewinds(
        read_table(spark, data_dir, "consumer_offsets")
    )


def log_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets, shared or incorrect keys and out-of-order ticks per partition.

    Consumers rely on each symbol staying in one partition and in order. One row per partition; in a
    healthy log every count except ``n_messages`` is 0.
    """
    return log_audit.audit_integrity(read_table(spark, data_dir, "tick_messages"))


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the log to detect schema drift.

    The fixed schema silently parses a renamed or retyped field as null. One row per top-level field and
    type, with when it was first and last seen and whether ingest expects it.
    """
    return log_audit.profile_json_fields(read_table(spark, data_dir, "tick_messages"))


def clock_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose timestamp string does not match the epoch timestamp used by ingest.

    Producers derive both from the same clock, so a mismatch indicates a producer bug. ``problem`` is
    'missing', 'unreadable' or 'skewed'.
    """
    return log_audit.clock_mismatches(read_table(spark, data_dir, "tick_messages"))


def late_tick_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late ticks that would be dropped from the bars under different watermark delays.

    Useful for tuning the ingest job's watermark: a longer delay drops fewer ticks but publishes every
    bar later. One row per delay, from 0 to 15 minutes.
    """
    return lateness.compute_late_tick_loss(read_table(spark, data_dir, "tick_messages"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot keys in each hour of the log.

    Each key maps to one partition, so a hot key causes partition skew. Returns the keys estimated at
    1.5% or more of the hour's messages.
    """
    return sketches.estimate_hot_keys(read_table(spark, data_dir, "tick_messages"))
