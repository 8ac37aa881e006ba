"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from tallyline.plans import inputs
from tallyline.plans.catalog import all_plans

LAZY_PLANS = """
    area_funnel area_return_reasons hierarchy_rollup request_final_status request_facts
    rule_change_impact status_disagreements zone_directory area_directory owner_overview
    top_reasons_per_owner hierarchy_conflicts duplicate_lines extract_isolation_audit
    report_header_map report_html skipped_owners mail_log_audit request_status_changes
    transporter_scorecard item_shortage_ranking lead_times trial_preview
""".split()


@pytest.fixture
def explain(spark, data_root, capsys):
    """Return a function that captures a query's explain output with auto-broadcast and AQE off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def explain_plan(plan, mode: str = "formatted") -> str:
        plan = all_plans().get(plan, plan)
        plan(session, str(data_root / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain_plan


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", LAZY_PLANS)
def test_plan_has_no_cross_joins_or_python_operators(explain, name):
    operator_names = " ".join(operators(explain(name)))
    assert "Scan" in operator_names
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", operator_names)


def test_funnel_prunes_columns_and_broadcasts_only_rules(explain):
    plan = explain("area_funnel")
    scanned_columns = set(
        re.findall(r"(\w+):\w+", " ".join(re.findall("ReadSchema: struct<(.*)>", plan)))
    )
    assert {
        name
        for name in scanned_columns
        if not name.startswith(("status_", "rule_", "final_"))
    } == {
        *("row_seq", "request_id", "request_status", "zone_code", "area_code"),
        *("area_manager", "rep_email", "customer_code"),
    }
    assert "IsNotNull(request_id)" in plan
    assert operators(plan).count("BroadcastExchange") == 1


def count_wide_row_shuffles(plan: str) -> int:
    return len(
        re.findall(r"^\(\d+\) Exchange\nInput .*customer_name", plan, re.MULTILINE)
    )


@pytest.mark.parametrize("plan", ["request_timeline"])
def test_codegen_methods_stay_below_jit_size_limit(explain, plan):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(plan, "codegen"))
    assert max(map(int, method_sizes)) < 8000
