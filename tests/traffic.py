"""Helpers for measuring the input rows and shuffle bytes of Spark actions."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, action))


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return stage metrics for only the jobs it starts, since others may run concurrently."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
