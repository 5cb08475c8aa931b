"""Maintenance between ingestion runs: repair closed bars, then archive old ticks."""

from datetime import datetime, timedelta

from tickflow.jobs.bars import repair, read_closed_minute_ticks
from tickflow.jobs.lake import archive
from tickflow.sources.lake import Lake
from tickflow.sources.tables import ParquetTable
from tickflow.streaming.windows import WATERMARK_DELAY


def run_maintenance(
    ticks: ParquetTable,
    bars: ParquetTable,
    lake: Lake,
    archive_before: datetime,
    wait: timedelta = WATERMARK_DELAY,
) -> None:
    """Repair the bars for all days with stored ticks, then archive ticks older than ``archive_before``.

    Repairing first ensures that late ticks are included in their bars before archival. The job is idempotent.
    """
    repair(read_closed_minute_ticks(ticks, lake, wait), bars)
    archive(ticks, lake, archive_before)
