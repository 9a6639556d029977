"""Collect metrics from Spark's status store for the jobs run by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class JobMetrics:
    """Job count, plus I/O and shuffle metrics summed over all stages."""

    jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    bytes_written: int = 0
    bytes_shuffled: int = 0


@contextmanager
def measured(spark) -> Iterator[JobMetrics]:
    """Yield a :class:`JobMetrics` that is populated when the ``with`` block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    metrics.jobs = len(job_ids)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_written += stage.outputRecords()
            metrics.bytes_written += stage.outputBytes()
            metrics.bytes_shuffled += stage.shuffleWriteBytes()
