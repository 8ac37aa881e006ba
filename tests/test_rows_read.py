"""Tests for the number of rows that jobs read, as reported by Spark task metrics."""

import uuid
from collections.abc import Callable

import pytest
from tallyline.plans import inputs
from tallyline.stores.dispatches import DispatchTracker
from tests.builders import RUN_AT, update, updates


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Load the largest sample tracker and its rules in a session where its top zone is a hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return inputs.load_tracker_and_rules(session, str(data_root / "sf0.1"))


def count_input_rows(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    jvm_sc = sc._jsc.sc()
    status_tracker = sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group))
    stages = {
        stage
        for job in jobs
        for stage in job.stageIds
        if status_tracker.getStageInfo(stage)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_single_update_avoids_full_scan_of_dispatch_events(spark, output):
    tracker = DispatchTracker(spark, output)
    tracker.apply(updates(spark, *(update(i, 1, i) for i in range(30_000))))
    update_df = updates(
        spark, update(30_000, 2, 7, request_status="Dispatched & In Transit")
    )
    assert 0 < count_input_rows(spark, lambda: tracker.apply(update_df)) < 10_000
