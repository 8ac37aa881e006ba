"""Plans for email recipients, messages, mail logs and the daily reporting pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.sql import exprs
from tallyline.jobs import daily, gate, mail
from tallyline.jobs.seals import run_seal_check
from tallyline.operators import addresses, archive, grids, mail_log, messages
from tallyline.plans import inputs
from tallyline.plans.inputs import RUN_AT
from tallyline.schema import DIVISION, ZONE
from tallyline.sinks.owner_files import FileFormat
from tallyline.sources.tables import read_table, read_tables

_EMAIL_COLUMNS = ("sender", "subject", "summary_path", "attachment_path", "html_body")


def _read_recipient_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "tracker_lines", "division_recipients", "copy_routes"
    )


def _read_mail_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_log")


def zone_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each zone's candidate contact names and email addresses, flagging the one in use."""
    return addresses.zone_contacts(inputs.load_tracker(spark, data_dir))


def zone_cc_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each zone's CC list from its area managers' email addresses."""
    return addresses.zone_cc_lists(inputs.load_tracker(spark, data_dir))


def division_address_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the To, CC and BCC lists for each division."""
    return addresses.division_addresses(*_read_recipient_tables(spark, data_dir)).drop(
        "is_mapped"
    )


def skipped_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones and divisions that are not emailed, with the first skip reason for each."""
    lines, recipients, routes = _read_recipient_tables(spark, data_dir)
    files, cells = read_tables(spark, data_dir, "report_files", "report_cells")
    latest_files = archive.get_latest_report_files(archive.build_report_manifest(files))
    anchors = grids.find_header_anchors(cells).filter("header_row IS NOT NULL")
    skipped_zones, skipped_divisions = (
        messages.skipped_owners(
            messages.check_owner_eligibility(owners, axis, latest_files, anchors), axis
        )
        for owners, axis in [
            (addresses.zone_addresses(lines), ZONE),
            (addresses.division_addresses(lines, recipients, routes), DIVISION),
        ]
    )
    return skipped_zones.unionByName(skipped_divisions)


def zone_mail_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Draft and return one email per zone from the latest archived reports."""
    sources = (
        inputs.load_tracker(spark, data_dir),
        inputs.load_archive(spark, data_dir),
    )
    drafts = mail.run_zone_mail(*sources, inputs.output(spark), run_at).rows
    return drafts.selectExpr(
        "zone_code", "zone_name", "to_list", "cc_list", *_EMAIL_COLUMNS
    )


def division_mail_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Draft and return one email per division from the latest archived reports."""
    sources = (
        *_read_recipient_tables(spark, data_dir),
        inputs.load_archive(spark, data_dir),
    )
    drafts = mail.run_division_mail(*sources, inputs.output(spark), run_at).rows
    recipient_columns = ("to_list", "to_count", "cc_list", "bcc_list")
    return drafts.selectExpr(
        "division_code",
        "affiliate",
        "division_name",
        *recipient_columns,
        *_EMAIL_COLUMNS
    )


def mail_resume(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Resume the day's interrupted mail run and return the emails that were still pending."""
    sources = (
        *_read_recipient_tables(spark, data_dir),
        inputs.load_archive(spark, data_dir),
    )
    log = _read_mail_log(spark, data_dir)
    pending = mail.run_mail_resume(*sources, log, inputs.output(spark), run_at).rows
    recipient_columns = ("to_list", "cc_list", "bcc_list")
    return pending.selectExpr(
        "axis", "owner_code", *recipient_columns, "subject", "attachment_path"
    )


def mail_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw mail logs and return one row per logged email."""
    return mail.run_log_import(
        _read_mail_log(spark, data_dir), inputs.output(spark)
    ).rows


def mail_log_strays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty log lines that are not part of any parsed entry."""
    return mail_log.find_unparsed_lines(_read_mail_log(spark, data_dir))


def mail_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners emailed more than once in a day and zones emailed at the wrong address."""
    entries = mail_log.parse_log_entries(_read_mail_log(spark, data_dir))
    return mail_log.audit_log_entries(entries, inputs.load_tracker(spark, data_dir))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files written, emails logged and recipients by day and axis."""
    manifest = archive.build_report_manifest(
        read_table(spark, data_dir, "report_files")
    )
    return archive.run_totals(
        manifest, mail_log.parse_log_entries(_read_mail_log(spark, data_dir))
    )


def zone_report_bundle(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write every zone's summary and extract, and return the list of reports."""
    lines, rules = inputs.load_tracker_and_rules(spark, data_dir)
    bundle = daily.run_zone_bundle(lines, rules, inputs.create_delivery(spark, run_at))
    return bundle.rows.drop("file_paths")


def daily_zone_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the daily zone pipeline end to end and return each zone's outcome."""
    lines, rules = inputs.load_tracker_and_rules(spark, data_dir)
    outcomes = daily.run_daily(
        lines, rules, inputs.create_delivery(spark, run_at, FileFormat.XLSX)
    ).rows
    report_columns = (
        "summary_file",
        "detail_file",
        "requests_raised",
        "detail_requests",
    )
    return outcomes.selectExpr("zone_code", "outcome", "to_list", *report_columns)


def report_seal_check(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the daily pipeline, verify file integrity, and count files by zone, run and state."""
    delivery = inputs.create_delivery(spark, run_at, FileFormat.XLSX)
    daily.run_daily(*inputs.load_tracker_and_rules(spark, data_dir), delivery)
    file_states = run_seal_check(spark, delivery.output, run_at).rows
    run_folder_expr = "substring_index(report, '/', 1) AS run_folder"
    grouped = file_states.groupBy(
        *exprs("owner_code AS zone_code", run_folder_expr, "state")
    )
    return grouped.agg(*exprs("count(*) AS files"))


def zone_release_gate(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Validate the latest archived zone reports and return whether each blocks the release."""
    sources = (
        inputs.load_tracker(spark, data_dir),
        inputs.load_archive(spark, data_dir),
    )
    readback_tables = read_tables(spark, data_dir, "header_tests", "filed_lines")
    return gate.run_release_gate(
        *sources, *readback_tables, inputs.output(spark), run_at
    ).rows


def message_drafts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Export each email as an .eml draft with its full extract attached and return its metadata."""
    sources = (
        *_read_recipient_tables(spark, data_dir),
        inputs.load_archive(spark, data_dir),
    )
    contents = read_table(spark, data_dir, "report_contents")
    drafts = mail.run_message_drafts(
        *sources, inputs.output(spark), run_at, contents
    ).rows
    export_columns = (
        "draft_file",
        "attachments",
        "attachment_bytes",
        "attachment_digests",
    )
    return drafts.select(
        "axis", "owner_code", "to_list", "subject", "outcome", *export_columns
    )
