"""Funnels and summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.funnel import ReasonPolicy
from tallyline.jobs.summaries import run_division_summary, run_zone_summary
from tallyline.operators import rollup, summaries
from tallyline.operators.facts import resolve_request_facts
from tallyline.plans import inputs
from tallyline.plans.inputs import RUN_AT
from tallyline.schema import DIVISION, ZONE, Axis
from tallyline.session import run_concurrently
from tallyline.sinks.owner_files import FileFormat
from tallyline.sinks.sheets import get_summary_layout
from tallyline.storage import materialize


def area_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reps, customers and requests per area, with requests broken down by funnel stage."""
    facts = resolve_request_facts(
        *inputs.load_tracker_and_rules(spark, data_dir), summaries.FUNNEL_VALUES
    )
    return summaries.area_funnel(facts)


def area_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns by area and reason under each of the three counting policies."""
    facts = summaries.summary_facts(*inputs.load_tracker_and_rules(spark, data_dir))
    return summaries.area_return_reasons(facts)


def area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled area rows of all zone summaries without publishing them."""
    facts = summaries.summary_facts(*inputs.load_tracker_and_rules(spark, data_dir))
    return summaries.area_summary(materialize(facts))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funnel counts at the rep, area, zone and company levels."""
    return rollup.hierarchy_rollup(*inputs.load_tracker_and_rules(spark, data_dir))


def zone_summary_job(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    policy: ReasonPolicy = ReasonPolicy.GATED,
    by_creator: bool = False,
) -> DataFrame:
    """Write one summary per zone, with a row per area and a total, and return the rows."""
    lines, rules = inputs.load_tracker_and_rules(spark, data_dir)
    return run_zone_summary(
        lines, rules, inputs.create_delivery(spark, run_at), policy, by_creator
    ).rows


def zone_summary_any_status_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write zone summaries that count return reasons regardless of request status."""
    return zone_summary_job(spark, data_dir, run_at, ReasonPolicy.INDEPENDENT)


def zone_summary_creator_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write zone summaries that count reasons regardless of status and reps by request creator."""
    return zone_summary_job(
        spark, data_dir, run_at, ReasonPolicy.INDEPENDENT, by_creator=True
    )


def zone_summary_hold_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Like `zone_summary_creator_job`, with held deliveries as a fourth reason."""
    return zone_summary_job(
        spark, data_dir, run_at, ReasonPolicy.WITH_HOLD, by_creator=True
    )


def division_summary_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write one summary per division and return the rows."""
    lines, rules = inputs.load_tracker_and_rules(spark, data_dir)
    return run_division_summary(
        lines, rules, inputs.create_delivery(spark, run_at)
    ).rows


def summary_workbooks(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write all zone and division summaries as xlsx reports and return a file manifest."""

    def build_manifest(axis: Axis, files: DataFrame, totals: DataFrame) -> DataFrame:
        layout = get_summary_layout(axis)
        request_counts = totals.selectExpr(
            f"{axis.code_column} AS owner_code", "requests_raised"
        )
        written_files = files.filter("error IS NULL").join(request_counts, "owner_code")
        return written_files.selectExpr(
            f"'{axis.name}' AS axis",
            "owner_code",
            "file_name",
            f"{layout.header_row}L AS header_row",
            f"{len(layout.headers)} AS column_count",
            "data_rows",
            "requests_raised",
            "size_bytes",
        )

    lines, rules = inputs.load_tracker_and_rules(spark, data_dir)
    delivery = inputs.create_delivery(spark, run_at, FileFormat.XLSX)
    zone_result, division_result = run_concurrently(
        spark,
        lambda: run_zone_summary(lines, rules, delivery),
        lambda: run_division_summary(lines, rules, delivery),
    )
    return build_manifest(
        ZONE, zone_result.tables["files"], zone_result.rows.filter("is_total")
    ).unionByName(
        build_manifest(DIVISION, division_result.tables["files"], division_result.rows)
    )
