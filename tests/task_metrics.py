"""Test helpers to measure shuffle volume using Spark task metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyline.operators.groups import MAX_BROADCAST_ROWS_SETTING
from tallyline.storage import materialize
from tests.builders import make_tracker

NOISE_BYTES = 2_048


class ShuffleMetrics(NamedTuple):
    result: object
    rows: int
    size: int


def make_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session that never broadcasts lookup tables, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    return session


def make_incompressible_tracker(spark: SparkSession, num_rows: int):
    """Build single-line requests whose `customer_name` is `NOISE_BYTES` of hash output.

    The hashes prevent shuffle compression from shrinking the payload.
    """
    noise_expr = " || ".join(
        f"sha2(id || '-{chunk}', 512)" for chunk in range(NOISE_BYTES // 128)
    )
    overrides_df = spark.range(1, num_rows + 1, numPartitions=2).selectExpr(
        "id AS row_seq", "'R' || id AS request_id", f"{noise_expr} AS customer_name"
    )
    defaults_df = make_tracker(spark, {})
    tracker_df = overrides_df.crossJoin(
        defaults_df.drop(*overrides_df.columns).hint("broadcast")
    )
    return materialize(tracker_df.select(defaults_df.columns))


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run `action` and return its result with the total shuffle records and bytes written."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    result = action()
    jvm_sc = sc._jsc.sc()
    status_tracker = sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if status_tracker.getStageInfo(stage_id)
    }
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    records_written = sum(stage.shuffleWriteRecords() for stage in stages)
    return ShuffleMetrics(
        result, records_written, sum(stage.shuffleWriteBytes() for stage in stages)
    )
