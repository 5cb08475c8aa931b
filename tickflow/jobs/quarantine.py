"""Quarantine invalid records with their rejection reason and raw content for manual review."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tickflow import schemas
from tickflow.operators.bars import find_invalid_bars, filter_valid_bars
from tickflow.operators.messages import find_rejected_messages
from tickflow.operators.quotes import find_rejected_quotes
from tickflow.schemas import INT, LONG, STRING, TIMESTAMP
from tickflow.sources.tables import BARS_LAYOUT, TableLayout, ParquetTable, Table

REJECTED_MESSAGES = TableLayout(
    schemas.columns(schemas.TICK_MESSAGES, reason=STRING),
    key=("log_partition", "log_offset"),
    time="appended_at",
)
REJECTED_QUOTES = TableLayout(
    schemas.columns(
        snapshot_id=LONG,
        quote_pos=INT,
        producer_id=LONG,
        symbol=STRING,
        reason=STRING,
        fetched_at=TIMESTAMP,
        raw_text=STRING,
    ),
    key=("snapshot_id", "quote_pos"),
    time="fetched_at",
)
INVALID_BARS = replace(
    BARS_LAYOUT,
    schema=schemas.columns(BARS_LAYOUT.schema, violations=ArrayType(STRING)),
)


def quarantine_messages(messages: DataFrame, quarantine: Table) -> None:
    """Append messages that are not valid ticks to a ``REJECTED_MESSAGES`` table."""
    quarantine.append(quarantine.missing(find_rejected_messages(messages)))


def quarantine_quotes(
    snapshots: DataFrame, producers: DataFrame, quarantine: Table
) -> None:
    """Append snapshots and quotes that cannot be published to a ``REJECTED_QUOTES`` table."""
    quarantine.append(quarantine.missing(find_rejected_quotes(snapshots, producers)))


def split_bars_by_validity(
    bars: DataFrame, valid_table: ParquetTable, invalid_table: ParquetTable
) -> None:
    """Overwrite ``invalid_table`` with the bars that fail validation and ``valid_table`` with the rest."""
    invalid_table.replace(find_invalid_bars(bars))
    valid_table.replace(filter_valid_bars(bars))
