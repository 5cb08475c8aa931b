"""Consumer group metrics for the message log: committed offsets, lag and rewinds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, pmod, struct

from tickflow.functions.times import HOUR, interval_index
from tickflow.operators.joins import lookup_join
from tickflow.operators.series import (
    RunningAggregate,
    serial_slice,
    with_running_aggregates,
)
from tickflow.sources.scratch import materialize


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it is a rewind."""
    return (
        commits.groupBy("consumer_group", "log_partition")
        .agg(F.max(struct("committed_at", "next_offset")).alias("latest"))
        .select("consumer_group", "log_partition", "latest.*")
    )


def find_consumer_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound a group's offset in a partition. ``n_offsets`` is the number of offsets replayed."""
    offsets = commits.groupBy("consumer_group", "log_partition", "committed_at").agg(
        F.max("next_offset").alias("next_offset")
    )
    with_prev_commit = with_running_aggregates(
        offsets,
        keys=["consumer_group", "log_partition"],
        order=["committed_at"],
        slice_by=interval_index("committed_at", HOUR),
        previous=RunningAggregate(
            F.max, struct("committed_at", "next_offset"), exclusive=True
        ),
    )
    return with_prev_commit.where("next_offset < previous.next_offset").selectExpr(
        *offsets.columns,
        "previous.next_offset AS previous_offset",
        "previous.next_offset - next_offset AS n_offsets",
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread message count and oldest unread timestamp per consumer group and partition.

    Messages are pre-aggregated into blocks of offsets. Only the block containing a group's committed
    offset is joined at message level, which avoids replicating the whole log for every group.
    """
    consumer_key = ["consumer_group", "log_partition"]
    message_offsets = messages.select(
        "log_partition",
        "log_offset",
        "appended_at",
        serial_slice("log_offset").alias("block"),
    )
    block_stats = message_offsets.groupBy("log_partition", "block").agg(
        count("*").alias("n"), F.min("appended_at").alias("appended_at")
    )
    committed_offsets = get_committed_offsets(commits).drop("committed_at")
    consumers = materialize(
        _build_group_partition_grid(messages, commits).join(
            committed_offsets, consumer_key, "left"
        )
    )

    current_block = serial_slice("next_offset")
    unread_blocks = lookup_join(
        block_stats, consumers, ["log_partition"], "block"
    ).where(isnull("next_offset") | (col("block") > current_block))
    unread_in_current_block = lookup_join(
        message_offsets,
        consumers.withColumn("block", current_block),
        ["log_partition", "block"],
        "log_offset",
    ).where("log_offset >= next_offset")
    return (
        consumers.selectExpr("*", "0L AS n")
        .unionByName(unread_blocks, allowMissingColumns=True)
        .unionByName(
            unread_in_current_block.selectExpr("*", "1L AS n"), allowMissingColumns=True
        )
        .groupBy(*consumer_key, "next_offset")
        .agg(
            F.sum("n").alias("n_unread"), F.min("appended_at").alias("oldest_unread_at")
        )
    )


def _build_group_partition_grid(
    messages: DataFrame, commits: DataFrame, n_buckets: int = 16
) -> DataFrame:
    """Build every (consumer group, partition) pair for the lag report, including pairs with no commits.

    Partitions are hashed into buckets and the groups are replicated to each bucket, so the cross join
    doesn't run in a single task.
    """
    bucket = pmod(F.hash("log_partition"), lit(n_buckets)).alias("lane")
    partitions = messages.select("log_partition", bucket).distinct()
    groups = commits.select("consumer_group").distinct()
    replicated_groups = groups.selectExpr(
        "consumer_group", f"explode(sequence(0, {n_buckets - 1})) AS lane"
    )
    return partitions.join(replicated_groups, "lane").drop("lane")
