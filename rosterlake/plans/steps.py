"""Job step execution: concurrency, retries and failure notifications."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import count
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from rosterlake.layers import CONTROL
from rosterlake.schemas import TIME, build_schema
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class FailureNotice(NamedTuple):
    """The name, run timestamp and error message of a failed step."""

    step: str
    run_clock: datetime
    error: str


FAILURE_NOTICES = TableSpec(
    CONTROL, "failure_notices", build_schema(FailureNotice._fields, run_clock=TIME)
)


@dataclass(frozen=True)
class FailurePolicy:
    """The retry count and delay for a failed step, and an optional callback for when retries are exhausted."""

    retries: int = 2
    delay: timedelta = timedelta(seconds=10)
    notify: Callable[[FailureNotice], None] | None = None


@dataclass(frozen=True)
class Run:
    """A single run of a job against a warehouse. All steps share the same run timestamp."""

    warehouse: Warehouse
    clock: datetime
    policy: FailurePolicy = FailurePolicy()

    def step[Result](self, name: str, action: Callable[[], Result]) -> Result:
        """Run an idempotent action with retries. If they are exhausted, report the failure once and re-raise."""
        for attempt in count(1):
            log.info("run at %s: %s, attempt %d", self.clock, name, attempt)
            try:
                return action()
            except Exception as error:
                if attempt > self.policy.retries:
                    self.report_failure(name, f"{type(error).__name__}: {error}")
                    raise
                log.warning("%s failed and will be tried again: %s", name, error)
            time.sleep(self.policy.delay.total_seconds())

    def report_failure(self, step: str, error: str) -> None:
        """Send a notice to the policy's callback, if any, and append it to the failure notices table."""
        notice = FailureNotice(step, self.clock, error)
        log.error("step %s of the run at %s failed: %s", *notice)
        try:
            if self.policy.notify:
                self.policy.notify(notice)
        finally:
            self.warehouse.table(FAILURE_NOTICES).append_records([notice])


def submit[Result](
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Result]
) -> Future[Result]:
    """Submit an action to a thread that inherits the caller's job group and tags, so it can be cancelled with them."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
