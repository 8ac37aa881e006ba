"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from tallyline.llm.memory import PLAN_LENGTH_SETTING
from tallyline.operators.groups import MAX_BROADCAST_ROWS_SETTING, MIN_HOT_ROWS_SETTING


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """Return a session that forces large-table plans: shuffle joins and hot-key splitting."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "1")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def any_spark(request) -> SparkSession:
    """Run the test with both session configurations, which must produce the same results."""
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def whole_plan_descriptions(spark):
    """Reset the plan string limit set by encoding, since later tests need untruncated plans."""
    yield
    spark.conf.unset(PLAN_LENGTH_SETTING)
