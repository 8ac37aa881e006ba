"""Audit the contents of the latest attachments before they are emailed."""

import logging

from pyspark.sql import DataFrame

from tallyline.errors import MissingInputError
from tallyline.functions.sql import exprs
from tallyline.jobs.result import JobResult
from tallyline.operators.archive import get_latest_report_files, build_report_manifest
from tallyline.operators.attachments import (
    MESSAGE_KEY,
    attachment_parts,
    validate_attachments,
    find_unmatched_rows,
)
from tallyline.operators.cleaning import conform_tracker
from tallyline.operators.groups import broadcast_if_small, join_lookup
from tallyline.operators.uploads import decoded_files, filed_lines
from tallyline.schema import AUDITED_COLUMNS
from tallyline.sources.archive import Archive
from tallyline.sources.workbooks import decode_rows
from tallyline.storage import materialize, write_table

logger = logging.getLogger(__name__)


def run_attachment_audit(
    lines: DataFrame, archive: Archive, output: str, contents: DataFrame | None = None
) -> JobResult:
    """Find incomplete, corrupt or empty attachments, and rows that do not belong to the owner.

    File bytes are read from `contents` (`file_path`, `file_bytes`), falling back to the archive.
    The result's tables list the `unreadable` parts and the `findings` by file and sheet row, and
    its metrics count the owners per axis and verdict.
    """
    lines = conform_tracker(lines, ["zone_code", "division_code", *AUDITED_COLUMNS])
    contents = contents or archive.contents
    audit_dir = f"{output}/attachment_audit"
    if contents is None:
        raise MissingInputError(["the bytes of the archive's reports"])
    latest = get_latest_report_files(build_report_manifest(archive.files))
    owners = materialize(
        latest.select(*MESSAGE_KEY, "detail_path").dropna(subset="detail_path")
    )
    all_parts = attachment_parts(contents.select("file_path"))
    parts = materialize(
        all_parts.join(owners, all_parts.attachment_path == owners.detail_path)
    )
    part_contents = contents.join(
        broadcast_if_small(parts.select("file_path")), "file_path", "left_semi"
    )
    decoded = materialize(decode_rows(part_contents))
    extract_rows = materialize(
        join_lookup(filed_lines(decoded), parts, "file_path", ["row_no"], "inner")
    )

    part_status = parts.join(
        decoded_files(decoded).select("file_path", "error"), "file_path"
    )
    unreadable = part_status.filter("error IS NOT NULL").select(
        *MESSAGE_KEY, "file_path", "error"
    )
    tables = {
        "unreadable": write_table(unreadable, audit_dir, "unreadable"),
        "findings": write_table(
            find_unmatched_rows(extract_rows, lines), audit_dir, "findings"
        ),
    }
    row_counts = extract_rows.groupBy("file_path").agg(*exprs("count(*) AS data_rows"))
    parts_with_counts = part_status.join(row_counts, "file_path", "left")
    validated = validate_attachments(owners, parts_with_counts, tables["findings"])
    verdicts = write_table(validated, audit_dir, "verdicts")
    counts = sorted(verdicts.groupBy("axis", "verdict").count().collect())
    metrics = {f"{axis.lower()}s_{verdict}": count for axis, verdict, count in counts}
    logger.info("attachments by axis and verdict: %s", metrics)
    return JobResult(verdicts, metrics, tables)
