"""Single entry point for the feed pipeline: publish quotes, ingest them, refresh the dashboard, check health."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import chain

from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import SECOND
from tickflow.jobs.dashboard import DashboardRefresher
from tickflow.jobs.health import StaleFeedError, check_freshness
from tickflow.operators.freshness import MAX_AGE
from tickflow.streaming.ingest import Ingest
from tickflow.streaming.runner import PeriodicTask, await_queries

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LiveFeed:
    """Orchestrates the four feed jobs. ``start_publishing`` takes a trigger interval, or None to drain."""

    start_publishing: Callable[[timedelta | None], StreamingQuery]
    ingest: Ingest
    refresher: DashboardRefresher
    publish_interval: timedelta = 2 * SECOND
    refresh_interval: timedelta = 5 * SECOND
    check_interval: timedelta = MAX_AGE

    def run(self) -> None:
        """Run all jobs until a streaming query fails. A stale feed logs an alert but does not stop the jobs."""
        periodic_tasks = [
            PeriodicTask(
                self.refresh_interval, lambda: self.refresher.refresh(datetime.now(UTC))
            ),
            PeriodicTask(self.check_interval, lambda: self._check(datetime.now(UTC))),
        ]
        await_queries(
            chain([self.start_publishing(self.publish_interval)], self.ingest.start()),
            periodic_tasks,
        )

    def drain(self, as_of: datetime) -> int:
        """Run each job in sequence on the available data, and return the number of recent ticks."""
        await_queries([self.start_publishing(None)])
        self.ingest.run(drain=True)
        self.refresher.refresh(as_of)
        return self._check(as_of)

    def _check(self, as_of: datetime) -> int:
        try:
            return check_freshness(self.ingest.ticks.read_after(as_of - MAX_AGE), as_of)
        except StaleFeedError as error:
            logger.error("%s", error)
            return 0
