"""Helpers for running jobs concurrently in isolated sessions and collecting task metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gymfold.session import GROUP_LIMIT

# Lower the per-task group size limit so that small datasets exercise the large-group code paths.
SMALL_GROUP_CONF = {GROUP_LIMIT: 12}


def create_session(spark: SparkSession, settings: dict | None = None) -> SparkSession:
    """Create an isolated session with its own configuration and temporary views."""
    session = spark.newSession()
    for key, value in (settings or {}).items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def started(
    spark: SparkSession, jobs: dict[str, Callable], settings: dict | None = None
) -> Iterator[dict[str, Future]]:
    """Run jobs concurrently in separate sessions. Small jobs mostly wait, so this saves minutes."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(job, create_session(spark, settings))
            for name, job in jobs.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


@dataclass(frozen=True)
class JobGroupTracker:
    """Collect job IDs and task metrics for a Spark job group."""

    context: SparkContext
    group: str

    def jobs(self) -> list[int]:
        self.context._jsc.sc().listenerBus().waitUntilEmpty()
        return self.context.statusTracker().getJobIdsForGroup(self.group)

    def rows_read(self) -> int:
        return sum(
            task.inputMetrics().recordsRead()
            for tasks in self._stages()
            for task in tasks
        )

    def shuffled_bytes(self) -> int:
        return sum(
            t.shuffleWriteMetrics().bytesWritten()
            for tasks in self._stages()
            for t in tasks
        )

    def shuffled_rows_per_task(self) -> list[list[int]]:
        return [
            [t.shuffleReadMetrics().recordsRead() for t in tasks]
            for tasks in self._stages()
        ]

    def _stages(self) -> Iterator[list]:
        tracker = self.context.statusTracker()
        store = self.context._jsc.sc().statusStore()
        for stage_id in {
            sid for job_id in self.jobs() for sid in tracker.getJobInfo(job_id).stageIds
        }:
            tasks = store.taskList(stage_id, 0, 1000)
            task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
            yield [metrics.get() for metrics in task_metrics if metrics.isDefined()]


@contextmanager
def watched(spark: SparkSession) -> Iterator[JobGroupTracker]:
    tracker = JobGroupTracker(spark.sparkContext, uuid4().hex)
    tracker.context.setJobGroup(tracker.group, "")
    try:
        yield tracker
    finally:
        tracker.context.setJobGroup("", "")
