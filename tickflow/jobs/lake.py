"""Data lake maintenance: archiving old ticks and compacting small files."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tickflow.functions.times import MICROSECOND
from tickflow.operators.copies import subtract_stored_ticks
from tickflow.sources.lake import Lake
from tickflow.sources.tables import ParquetTable


def archive(ticks: ParquetTable, lake: Lake, before: datetime) -> DataFrame:
    """Move ticks older than ``before`` from the table to the lake and return the appended rows.

    Only rows missing from the lake are appended, and the table is rewritten last. An interrupted run
    can therefore leave ticks in both places but never loses them, and a retry adds no duplicates.
    Later date partitions are not rewritten.
    """
    version = ticks.version()
    stored_ticks = ticks.read()
    is_old = col("event_time") < before
    ticks_to_archive = stored_ticks.where(is_old)
    if ticks_to_archive.isEmpty():
        return ticks_to_archive
    missing_ticks = subtract_stored_ticks(
        ticks_to_archive, lake.read_around(ticks_to_archive), ["tick_id"]
    )
    lake.append(missing_ticks)
    last_partition = f"dt={(before - MICROSECOND).astimezone(UTC).date()}"
    ticks.rewrite_days(
        lambda partition: partition <= last_partition,
        lambda df: df.where(~is_old),
        based_on=version,
    )
    return missing_ticks


def compact(
    stored_ticks: DataFrame, target: Lake, days: Collection[date] | None = None
) -> None:
    """Compact ticks read directly from files into a new lake with fewer, time-sorted files.

    Use ``days`` to compact a large lake in batches. The source is not modified; switch readers to
    ``target`` once it is complete.
    """
    if not target.read(days).isEmpty():
        raise ValueError(f"{target.name} already holds ticks of these days")
    if days is not None:
        stored_ticks = stored_ticks.where(col("dt").isin(list(days)))
    # Lake rows have no ID. Their scan position distinguishes duplicates and is stable across retries.
    target.append(stored_ticks.withColumn("place", monotonically_increasing_id()))
