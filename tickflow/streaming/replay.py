"""Replay a stored log in its original arrival batches to reproduce a streaming job's behavior."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickflow.sources.message_log import FolderLog


def assign_batch_number(boundaries: Sequence[datetime]) -> Column:
    """Return a message's 1-based batch number, where a new batch starts at each of ``boundaries``."""
    return sum(
        ((col("appended_at") >= boundary).cast("int") for boundary in boundaries),
        lit(1),
    )


def replay_batches(
    messages: DataFrame, boundaries: Sequence[datetime], log: FolderLog
) -> Iterator[int]:
    """Append each batch to ``log`` in order, yielding its number once it is fully written."""
    for batch_number in range(1, len(boundaries) + 2):
        batch = messages
        if batch_number > 1:
            batch = batch.where(col("appended_at") >= boundaries[batch_number - 2])
        if batch_number <= len(boundaries):
            batch = batch.where(col("appended_at") < boundaries[batch_number - 1])
        log.append(batch)
        yield batch_number
