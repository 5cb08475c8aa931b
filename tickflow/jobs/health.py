"""Feed health check, run by a scheduler every few minutes."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickflow.operators.freshness import MAX_AGE, compute_freshness

logger = logging.getLogger(__name__)


class StaleFeedError(RuntimeError):
    """Raised when there are no recent ticks for any symbol."""


def check_freshness(
    ticks: DataFrame, as_of: datetime | None = None, max_age: timedelta = MAX_AGE
) -> int:
    """Log and return the number of recent ticks; raise ``StaleFeedError`` if there are none."""
    as_of = as_of or datetime.now(UTC)
    recent_ticks = ticks.where(col("event_time") > as_of - max_age)
    freshness = (
        compute_freshness(recent_ticks, as_of, max_age)
        .select("n_recent", "is_fresh")
        .first()
    )
    logger.info("%d ticks since %s", freshness.n_recent, as_of - max_age)
    if not freshness.is_fresh:
        raise StaleFeedError(
            f"ALERT: the price feed has stopped, no tick since {as_of - max_age}"
        )
    return freshness.n_recent
