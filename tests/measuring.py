"""Helpers that measure Spark stage and task counts for scalability tests."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_tasks_by_stage(
    spark: SparkSession, action: Callable[[], object], conf: dict[str, object]
) -> list[int]:
    """Run `action` with the given session config overrides and return the task count of each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        for key, value in conf.items():
            spark.conf.set(key, str(value))
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    return [
        info.numTasks
        for info in stage_infos
        if info.numCompletedTasks or info.numActiveTasks
    ]
