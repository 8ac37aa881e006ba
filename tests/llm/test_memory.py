"""Tests for plan string length limits and shuffle file cleanup."""

from tallyline.llm.memory import (
    PLAN_LENGTH_SETTING,
    limit_plan_string_length,
    shuffles_freed,
)
from tallyline.storage import materialize
from tests.builders import values


def test_plan_string_limit_is_applied_only_when_unset(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(PLAN_LENGTH_SETTING, "5000000")

    limit_plan_string_length(default_session)
    limit_plan_string_length(configured_session)

    assert default_session.conf.get(PLAN_LENGTH_SETTING) == "100000"
    assert configured_session.conf.get(PLAN_LENGTH_SETTING) == "5000000"


def test_shuffle_cleanup_preserves_materialized_results_and_restores_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session.conf.set(conf_key, "false")

    with shuffles_freed(session):
        assert session.conf.get(conf_key) == "true"
        materialized_df = materialize(
            session.range(100).selectExpr("id % 3 AS rest").distinct()
        )

    assert (
        values(materialized_df, "rest") == [0, 1, 2]
        and session.conf.get(conf_key) == "false"
    )
