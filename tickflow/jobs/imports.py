"""Import tick and bar tables from an external system. Reruns append only new rows."""

from pyspark.sql import DataFrame

from tickflow import schemas
from tickflow.sources.tables import ParquetTable


def import_ticks(source_df: DataFrame, tick_table: ParquetTable) -> int:
    """Append the rows whose ``tick_id`` isn't already stored, and return the number appended.

    Imported ticks have no log offset, so ingest cannot deduplicate against them. Start ingest on a log that
    contains only later messages, or fill the gap with ``merge_log``, which compares by content.
    """
    source_ticks = source_df.select(schemas.PRICE_TICKS.names)
    return tick_table.append_and_count(
        source_ticks.join(tick_table.read_around(source_ticks), "tick_id", "left_anti")
    )


def import_bars(source_df: DataFrame, bar_table: ParquetTable) -> int:
    """Append the bars whose (symbol, minute) key isn't already stored, and return the number appended."""
    return bar_table.append_and_count(
        bar_table.missing(source_df.select(schemas.MINUTE_BARS.names))
    )
