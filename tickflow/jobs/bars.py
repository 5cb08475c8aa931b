"""Jobs that maintain the bar table from stored ticks."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull

from tickflow import schemas
from tickflow.functions.times import MINUTE, interval_start, utc_date
from tickflow.operators.bars import find_corrections, build_time_bars
from tickflow.operators.copies import DEDUP_KEY
from tickflow.sources.scratch import materialize
from tickflow.sources.tables import BARS_LAYOUT, ParquetTable, Table, make_day_filter
from tickflow.streaming.windows import WATERMARK_DELAY

# Bar table layout with an extra column recording whether these jobs 'inserted' or 'updated' each bar.
BARS_WITH_OUTCOME = replace(
    BARS_LAYOUT, schema=schemas.columns(BARS_LAYOUT.schema, outcome=schemas.STRING)
)


def rebuild(ticks: DataFrame, bar_table: ParquetTable) -> None:
    """Overwrite the entire bar table with bars computed from ``ticks``, including late ticks."""
    bar_table.replace(build_time_bars(ticks))


def rebuild_days(ticks: DataFrame, bar_table: ParquetTable) -> None:
    """Rebuild bars for the days present in ``ticks``. Other days, such as archived ones, are left unchanged."""
    computed_bars = materialize(build_time_bars(ticks))
    days = [
        day
        for (day,) in computed_bars.select(utc_date("window_start"))
        .distinct()
        .collect()
    ]
    bar_table.rewrite_days(make_day_filter(days), lambda _: computed_bars)


def read_closed_minute_ticks(
    tick_table: Table, lake: Table, watermark_delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Read all ticks in closed minutes, including archived ticks, for the days present in the tick table."""
    return union_with_archived(tick_table.read(), lake.read(tick_table.days())).where(
        is_in_closed_minute(tick_table, lake, watermark_delay)
    )


def union_with_archived(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Union the ``stored`` ticks with the ``archived`` ticks that exist only in the lake."""
    return stored.select(DEDUP_KEY).union(
        archived.select(DEDUP_KEY).exceptAll(stored.select(DEDUP_KEY))
    )


def is_in_closed_minute(
    tick_table: Table, lake: Table, watermark_delay: timedelta = WATERMARK_DELAY
) -> Column:
    """Return whether a tick's minute ended at least ``watermark_delay`` before the latest event time.

    This mirrors the streaming watermark. A bar stored for an open minute would prevent the stream from
    writing the final one.
    """
    return col("event_time") < interval_start(
        get_latest_event_time(tick_table, lake) - watermark_delay, MINUTE
    )


def get_latest_event_time(tick_table: Table, lake: Table) -> Column:
    """Return the latest stored or archived event time as a literal, or the epoch if there are no ticks.

    Only the last day of each table is read.
    """
    stored, archived = (
        table.read(table.days()[-1:]).select("event_time")
        for table in (tick_table, lake)
    )
    (micros,) = (
        stored.union(archived).agg(zeroifnull(unix_micros(F.max("event_time")))).first()
    )
    return timestamp_micros(lit(micros))


def append_closed_bars(
    ticks: DataFrame,
    bar_table: Table,
    as_of: datetime,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Append and return the missing bars that ended at least ``watermark_delay`` before ``as_of``."""
    closed_bars = materialize(
        build_time_bars(ticks).where(col("window_end") <= as_of - watermark_delay)
    )
    new_bars = materialize(bar_table.missing(closed_bars))
    bar_table.append(new_bars.withColumn("outcome", lit("inserted")))
    return new_bars


def repair(ticks: DataFrame, bar_table: ParquetTable) -> DataFrame:
    """Upsert the bars that are missing or were built from too few ticks; return them with their ``outcome``."""
    computed_bars = materialize(build_time_bars(ticks))
    corrections = materialize(
        find_corrections(bar_table.read_around(computed_bars), computed_bars)
    )
    # New bars replace no existing rows, so append them to avoid key matching on every later read.
    bar_table.append(corrections.where("outcome = 'inserted'"))
    updated_bars = corrections.where("outcome = 'updated'")
    if not updated_bars.isEmpty():
        bar_table.upsert(updated_bars)
    return corrections
