"""Jobs that draft one message per owner from the latest archived reports. No mail is sent."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.errors import JobError, MissingInputError
from tallyline.functions.naming import REPORT_KINDS, SUMMARY
from tallyline.functions.sql import case_when, literal, named_exprs
from tallyline.jobs.publishing import count_files
from tallyline.jobs.result import JobResult, collect_metrics
from tallyline.operators.addresses import (
    division_addresses,
    zone_addresses,
    zone_cc_lists,
)
from tallyline.operators.archive import (
    get_latest_report_files,
    get_latest_runs,
    build_report_manifest,
)
from tallyline.operators.attachments import (
    MESSAGE_KEY,
    attachment_stats,
    with_attachment_paths,
)
from tallyline.operators.cleaning import conform_tracker
from tallyline.operators.html import render_sheet_tables
from tallyline.operators.mail_log import parse_log_entries, find_unparsed_lines
from tallyline.operators.messages import (
    DIVISION_TEMPLATE,
    MESSAGE_COLUMNS,
    ZONE_TEMPLATE,
    MessageTemplate,
    compose_messages,
    check_owner_eligibility,
    skipped_owners,
)
from tallyline.schema import AXES, DIVISION, ZONE, Axis
from tallyline.session import run_concurrently
from tallyline.settings import DEFAULT_SETTINGS, Settings
from tallyline.sinks.owner_files import (
    DRAFT_NAME_EXPR,
    write_draft_files,
    start_run_folder,
)
from tallyline.sources.archive import Archive
from tallyline.sources.seals import read_checksums, find_folders_with_manifest
from tallyline.storage import materialize, write_table
from tallyline.stores.outbox import Outbox

logger = logging.getLogger(__name__)

RECIPIENT_COLUMNS = ("affiliate", "division_code", "division_name", "email")


def run_zone_mail(
    lines: DataFrame,
    archive: Archive,
    output: str,
    run_at: datetime,
    copy_areas: bool = False,
    template: MessageTemplate = ZONE_TEMPLATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> JobResult:
    """Draft and log a message per zone, with its summary in the body and its extract attached.

    Set `copy_areas` to CC the zone's area managers. The result's `skipped` table lists each
    skipped zone and the reason.
    """
    eligibility = check_owner_eligibility(
        _get_zone_recipients(lines, copy_areas, settings),
        ZONE,
        *_load_latest_reports(archive, [ZONE]),
    )
    return _save_verdicts_and_draft(
        with_attachment_paths(eligibility, archive.parts),
        ZONE,
        template,
        output,
        run_at,
    )


def run_division_mail(
    lines: DataFrame,
    recipients: DataFrame,
    routes: DataFrame,
    archive: Archive,
    output: str,
    run_at: datetime,
    template: MessageTemplate = DIVISION_TEMPLATE,
) -> JobResult:
    """Draft and log a message per division, addressed to all its recipients with CCs by affiliate.

    The result's `skipped` table lists each skipped division and the reason.
    """
    divisions = _get_division_recipients(lines, recipients, routes)
    eligibility = check_owner_eligibility(
        divisions, DIVISION, *_load_latest_reports(archive, [DIVISION])
    )
    return _save_verdicts_and_draft(
        with_attachment_paths(eligibility, archive.parts),
        DIVISION,
        template,
        output,
        run_at,
    )


def run_mail_resume(
    lines: DataFrame,
    recipients: DataFrame,
    routes: DataFrame,
    archive: Archive,
    text_log: DataFrame,
    output: str,
    run_at: datetime,
    templates: tuple[MessageTemplate, MessageTemplate] = (
        ZONE_TEMPLATE,
        DIVISION_TEMPLATE,
    ),
    settings: Settings = DEFAULT_SETTINGS,
) -> JobResult:
    """Resume an interrupted mail run, drafting only for owners not yet logged that day.

    Entries from `text_log` are merged into the stored log first, so repeated restarts
    are idempotent.
    """
    spark = lines.sparkSession
    run_date = run_at.date()
    recipients_per_axis = (
        _get_zone_recipients(lines, False, settings),
        _get_division_recipients(lines, recipients, routes),
    )
    latest_files, summary_html = _load_latest_reports(archive, AXES)
    outbox = Outbox(spark, output)
    html_tables, _ = run_concurrently(
        spark,
        lambda: materialize(summary_html),
        lambda: outbox.take_over(parse_log_entries(text_log)),
    )

    def draft_messages(
        owners: DataFrame, axis: Axis, template: MessageTemplate
    ) -> DataFrame:
        eligible = check_owner_eligibility(
            owners, axis, latest_files, html_tables
        ).filter("reason IS NULL")
        messages = compose_messages(
            with_attachment_paths(eligible, archive.parts), axis, template, run_date
        )
        return messages.selectExpr(*MESSAGE_COLUMNS)

    zone_drafts, division_drafts = map(
        draft_messages, recipients_per_axis, AXES, templates
    )
    new_drafts = materialize(
        outbox.not_logged(zone_drafts.unionByName(division_drafts), run_date)
    )
    outbox.add(new_drafts, run_at)
    return JobResult(
        new_drafts,
        collect_metrics(new_drafts, messages="count(*)"),
        {"log": outbox.log()},
    )


def run_draft_export(
    spark: SparkSession,
    output: str,
    run_at: datetime,
    trial: int | None = None,
    contents: DataFrame | None = None,
) -> JobResult:
    """Export the day's outbox as .eml files for manual sending, with full extracts attached.

    `trial` limits the export to the first N owners by code. If report bytes are supplied in
    `contents`, messages with an extract part missing from that table are skipped. The result has
    each message's `outcome` and `draft_file`. A message is marked 'failed' if an attachment's
    checksum no longer matches its run's manifest. Raises `JobError` if the outbox is on hold;
    if a hold is placed during the export, the exported drafts are deleted first.
    """
    outbox = Outbox(spark, output)
    run_date = run_at.date()
    initial_hold_records = outbox.holds.records(run_date)
    if pending := outbox.holds.pending(run_date):
        raise JobError(
            f"the outbox of {run_date} is on hold; it waits for {', '.join(pending)}"
        )
    drafts = exportable = outbox.messages(run_date)
    if trial:
        drafts = exportable = drafts.orderBy("owner_code", "axis").limit(trial)
    if contents is not None:
        drafts = materialize(
            drafts.join(attachment_stats(drafts, contents), MESSAGE_KEY, "left")
        )
        exportable = drafts.filter("attachments IS NOT NULL")

    run_folder = f"Drafts_{run_at:%Y%m%d}"
    # Paths in `contents` are only identifiers and may not resolve on any file system.
    checksums = read_checksums(
        spark, find_folders_with_manifest(exportable) if contents is None else ()
    )
    manifest = write_draft_files(
        exportable, start_run_folder(spark, output, run_folder), checksums, contents
    )
    files = write_table(manifest, f"{output}/_tables/{run_folder}", "files")
    if outbox.holds.records(run_date) != initial_hold_records:
        start_run_folder(spark, output, run_folder)
        raise JobError(f"the outbox of {run_date} was put on hold during the export")
    write_results = files.selectExpr("file_name", "file_path AS draft_file", "error")
    outcome_conditions = {
        "drafted": "draft_file IS NOT NULL",
        "failed": "error IS NOT NULL",
    }
    outcomes = (
        drafts.selectExpr("* EXCEPT (html_body)", f"{DRAFT_NAME_EXPR} AS file_name")
        .join(write_results, "file_name", "left")
        .withColumns(
            named_exprs(outcome=case_when(outcome_conditions, "missing_attachment"))
        )
    )
    saved_outcomes = write_table(outcomes, f"{output}/_tables/{run_folder}", "messages")
    if incomplete_count := saved_outcomes.filter(
        "outcome = 'missing_attachment'"
    ).count():
        logger.warning(
            "%d messages lack a part of their extract and were not exported",
            incomplete_count,
        )
    return JobResult(saved_outcomes, count_files(files, run_folder), {"files": files})


def run_message_drafts(
    lines: DataFrame,
    recipients: DataFrame,
    routes: DataFrame,
    archive: Archive,
    output: str,
    run_at: datetime,
    contents: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> JobResult:
    """Draft and export messages for all zones and divisions from an archive."""
    run_zone_mail(lines, archive, output, run_at, settings=settings)
    run_division_mail(lines, recipients, routes, archive, output, run_at)
    return run_draft_export(lines.sparkSession, output, run_at, contents=contents)


def run_log_import(text_log: DataFrame, output: str) -> JobResult:
    """Parse text logs into entries and write unparsed lines to a separate table."""
    entries, unparsed_lines = run_concurrently(
        text_log.sparkSession,
        lambda: write_table(parse_log_entries(text_log), output, "log_entries"),
        lambda: write_table(find_unparsed_lines(text_log), output, "stray_log_lines"),
    )
    return JobResult(entries, tables={"strays": unparsed_lines})


def _load_latest_reports(
    archive: Archive, axes: Sequence[Axis]
) -> tuple[DataFrame, DataFrame]:
    """Return each owner's latest report paths and the latest summaries as HTML tables.

    Raises `MissingInputError` if an axis has no summary run or no extract run.
    """
    manifest = build_report_manifest(archive.files)
    latest_runs = {
        (run.axis, run.report_kind): run.run_folder
        for run in get_latest_runs(manifest).collect()
    }
    required_runs = [(axis.name, kind.name) for axis in axes for kind in REPORT_KINDS]
    if missing_runs := [run for run in required_runs if run not in latest_runs]:
        raise MissingInputError(
            f"a {axis} {kind} run in the archive" for axis, kind in missing_runs
        )
    summary_folders = (latest_runs[axis.name, SUMMARY.name] for axis in axes)
    is_latest_summary = " OR ".join(
        f"contains(file_path, {literal(folder)})" for folder in summary_folders
    )
    return get_latest_report_files(manifest), render_sheet_tables(
        archive.cells_where(is_latest_summary)
    )


def _get_zone_recipients(
    lines: DataFrame, copy_areas: bool, settings: Settings
) -> DataFrame:
    required_columns = ("zone_code", "zone_name", "zone_email")
    lines = conform_tracker(lines, required_columns, optional=["area_email"])
    zones = zone_addresses(lines, settings)
    return (
        zones.join(zone_cc_lists(lines, settings), "zone_code") if copy_areas else zones
    )


def _get_division_recipients(
    lines: DataFrame, recipients: DataFrame, routes: DataFrame
) -> DataFrame:
    lines = conform_tracker(lines, ("division_code", "affiliate", "division_name"))
    if missing_columns := [
        name for name in RECIPIENT_COLUMNS if name not in recipients.columns
    ]:
        logger.warning(
            "the recipient map lacks columns: %s", ", ".join(missing_columns)
        )
        recipients = recipients.withColumns(
            named_exprs(**dict.fromkeys(missing_columns, "string(NULL)"))
        )
    return division_addresses(lines, recipients, routes)


def _save_verdicts_and_draft(
    eligibility: DataFrame,
    axis: Axis,
    template: MessageTemplate,
    output: str,
    run_at: datetime,
) -> JobResult:
    """Save each owner's eligibility result, then draft and log messages for eligible owners."""
    tables_path = f"{output}/_tables/{axis.name}_Mail_{run_at:%Y%m%d}"
    owners = write_table(eligibility, tables_path, "owners")
    messages = compose_messages(
        owners.filter("reason IS NULL"), axis, template, run_at.date()
    )
    Outbox(owners.sparkSession, output).replace(messages, axis, run_at)
    recipient_count_expr = "to_count" if "to_count" in owners.columns else "1"
    counts = collect_metrics(
        owners,
        owners="count(*)",
        messages="count_if(reason IS NULL)",
        recipients=f"coalesce(sum({recipient_count_expr}) FILTER (WHERE reason IS NULL), 0)",
        skipped="count(reason)",
    )
    logger.info(
        "%s mail: %s; the reasons for skipping are in %s/owners",
        axis.name,
        counts,
        tables_path,
    )
    return JobResult(messages, counts, {"skipped": skipped_owners(owners, axis)})
