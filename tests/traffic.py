"""Test helper for measuring shuffle write volume."""

import uuid
from collections.abc import Callable


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written by its Spark jobs."""
    spark_context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    spark_context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    status_store = spark_context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session the status store evicts skipped stages first, even recent ones. They wrote no shuffle data.
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
