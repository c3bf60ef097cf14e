"""Capture scanned and shuffled row counts from Spark stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def capture_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture rows shuffled per stage run by this thread. The list is populated on exit."""
    return _capture_stage_metric(spark, "shuffleWriteRecords")


def capture_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture rows read from files per stage run by this thread. The list is populated on exit."""
    return _capture_stage_metric(spark, "inputRecords")


@contextmanager
def _capture_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    counts += [
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    ]
