"""Input and shuffle metrics, collected from Spark's in-memory status store."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class JobMetrics:
    rows_read: int
    rows_shuffled: int


def collect_job_metrics(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    """Run `job` and sum the metrics of all stages it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    # Skipped stages may already have been evicted from the status store.
    stage_ids = {
        sid for info in jobs for sid in info.stageIds if tracker.getStageInfo(sid)
    }
    stages = [store.lastStageAttempt(sid) for sid in stage_ids]
    return JobMetrics(
        rows_read=sum(stage.inputRecords() for stage in stages),
        rows_shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
    )
