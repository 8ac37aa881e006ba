"""Plans for report reconciliation and tracker data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.funnel import ReasonPolicy
from tallyline.jobs.attachments import run_attachment_audit
from tallyline.jobs.daily import run_release_check
from tallyline.operators import conflicts, reconciliation
from tallyline.operators.facts import request_facts, resolve_request_facts
from tallyline.operators.summaries import area_return_reasons, summary_facts
from tallyline.plans import inputs
from tallyline.plans.summaries import area_funnel
from tallyline.sources.tables import read_table


def unmapped_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the final statuses in each area that do not map to a funnel stage."""
    facts = resolve_request_facts(
        *inputs.load_tracker_and_rules(spark, data_dir), ["area_manager"]
    )
    return reconciliation.unmapped_statuses(facts)


def tally_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas whose funnel stage counts do not sum to their request count."""
    return reconciliation.tally_mismatches(area_funnel(spark, data_dir))


def reason_mismatches(
    spark: SparkSession, data_dir: str, policy: ReasonPolicy = ReasonPolicy.WITH_HOLD
) -> DataFrame:
    """Find areas whose return reason counts do not sum to their return count under `policy`."""
    facts = summary_facts(*inputs.load_tracker_and_rules(spark, data_dir))
    reason_counts = area_return_reasons(facts).filter(f"policy = '{policy}'")
    return reconciliation.reason_mismatches(reason_counts)


def zone_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones whose summary total differs from their distinct request count, with the causes."""
    facts = request_facts(inputs.load_tracker(spark, data_dir), ["area_manager"])
    return reconciliation.zone_total_mismatches(facts)


def detail_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile extracts against summaries with a 5% tolerance and return each zone's drift."""
    return run_release_check(
        inputs.load_tracker(spark, data_dir), inputs.output(spark)
    ).rows


def zone_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones with more than one manager name."""
    return conflicts.zone_name_conflicts(inputs.load_tracker(spark, data_dir))


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas assigned to multiple zones and reps assigned to multiple areas."""
    return conflicts.hierarchy_conflicts(inputs.load_tracker(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that appear more than once in a request."""
    return conflicts.duplicate_lines(inputs.load_tracker(spark, data_dir))


def extract_isolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered zone attachment rows that are from another zone, modified or duplicated."""
    filed_lines = read_table(spark, data_dir, "filed_lines")
    return conflicts.extract_isolation_audit(
        filed_lines, inputs.load_tracker(spark, data_dir)
    )


def attachment_readback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each owner's latest attachment and check that it is intact and has only their rows."""
    lines = inputs.load_tracker(spark, data_dir)
    archive = inputs.load_archive(spark, data_dir)
    contents = read_table(spark, data_dir, "report_contents")
    return run_attachment_audit(lines, archive, inputs.output(spark), contents).rows
