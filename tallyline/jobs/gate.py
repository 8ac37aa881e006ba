"""Release gate: validate the written zone report files before any message is sent.

A zone blocks the release if its files are invalid or missing, its extract contains another zone's
rows, its totals do not reconcile, or the drift between extract and summary exceeds the tolerance.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from tallyline.functions.funnel import SUMMARY_COUNTS
from tallyline.functions.naming import DETAIL, SUMMARY, ReportKind
from tallyline.functions.sql import exprs, literal
from tallyline.jobs.publishing import Delivery
from tallyline.jobs.result import JobResult, collect_metrics
from tallyline.operators import archive as reports
from tallyline.operators.cleaning import conform_tracker
from tallyline.operators.groups import join_lookup
from tallyline.operators.release import DRIFT_TOLERANCE, gate_verdicts
from tallyline.schema import AUDITED_COLUMNS, ZONE
from tallyline.session import run_concurrently
from tallyline.sinks.sheets import get_extract_layout, get_summary_layout
from tallyline.sources.archive import Archive
from tallyline.sources.reports import read_reports
from tallyline.storage import materialize, write_table
from tallyline.stores.holds import HoldStore

logger = logging.getLogger(__name__)

_CHECK_NAME = "release_gate"

# Report kind -> (sheet layout, text columns to read, numeric columns to read).
_READBACK_SPECS = {
    SUMMARY: (get_summary_layout(ZONE), ["area_label"], SUMMARY_COUNTS),
    DETAIL: (
        get_extract_layout(ZONE),
        ["request_id", "item_code", "area_code"],
        ["quantity"],
    ),
}


def run_release_gate(
    lines: DataFrame,
    archive: Archive,
    header_tests: DataFrame,
    filed: DataFrame,
    output: str,
    run_at: datetime,
    tolerance: float = DRIFT_TOLERANCE,
) -> JobResult:
    """Validate an archive's latest zone reports and hold the day's messages if any zone fails.

    `filed` contains the rows read back from the extracts. The hold is placed before validation,
    and is lifted only when a run of this check completes with no 'stop' verdict.
    """
    spark = lines.sparkSession
    lines = conform_tracker(lines, ["zone_code", *AUDITED_COLUMNS])
    hold = HoldStore(spark, output).place(run_at.date(), ZONE, _CHECK_NAME)
    manifest = reports.build_report_manifest(archive.files).filter("axis = 'Zone'")
    latest = materialize(reports.get_latest_report_files(manifest))
    summary_path = (
        latest.selectExpr("substring_index(min(summary_path), '/', -2)").first()[0]
        or ""
    )
    cells = archive.cells_where(
        f"contains(file_path, {literal(summary_path.partition('/')[0])})"
    )
    summaries = manifest.join(
        latest.selectExpr("summary_path AS file_path"), "file_path"
    )
    extracts = latest.selectExpr("detail_path AS file_path", "owner_code AS zone_code")
    zones = reports.count_report_files(lines, latest, [ZONE]).selectExpr(
        "owner_code AS zone_code", "summary_files", "detail_files", "has_wrong_files"
    )
    verdicts = gate_verdicts(
        zones,
        materialize(reports.extract_summary_figures(summaries, cells, header_tests)),
        join_lookup(
            filed.drop("zone_code"), extracts, "file_path", ["row_no"], "inner"
        ),
        lines,
        tolerance,
    )
    result = _save_verdicts(verdicts, f"{output}/_tables/Zone_Gate_{run_at:%Y%m%d}")
    if not result.needs_attention:
        hold.lift()
    return result


def check_written_reports(
    lines: DataFrame,
    manifests: dict[ReportKind, DataFrame],
    delivery: Delivery,
    tables_dir: str,
    tolerance: float = DRIFT_TOLERANCE,
) -> JobResult:
    """Run the release gate on a run's newly written files and save the verdicts to `tables_dir`.

    A zone's files are invalid if any file in `manifests` does not read back with its row count.
    """
    (summaries, summary_files), (extracts, detail_files) = run_concurrently(
        lines.sparkSession,
        lambda: _read_back(manifests[SUMMARY], SUMMARY, delivery),
        lambda: _read_back(manifests[DETAIL], DETAIL, delivery),
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in SUMMARY_COUNTS)
    # Treat all parts of a summary as one table, with the unlabelled total row last.
    summary_metrics = summaries.selectExpr(
        "zone_code AS file_path",
        "zone_code AS owner_code",
        f"'{ZONE.name}' AS axis",
        f"TIMESTAMP_NTZ '{delivery.run_at}' AS run_at",
        "area_label IS NULL AS is_total",
        "int(area_label IS NULL) AS row_no",
        f"stack({len(SUMMARY_COUNTS)}, {stack_args}) AS (field_name, figure)",
    )
    extract_rows = extracts.selectExpr("*", "stored_name AS file_path", "1 AS row_no")
    by_zone = summary_files.union(detail_files).groupBy("zone_code")
    zones = by_zone.agg(*exprs("NOT every(is_whole) AS has_wrong_files"))
    return _save_verdicts(
        gate_verdicts(zones, summary_metrics, extract_rows, lines, tolerance),
        tables_dir,
    )


def _read_back(
    manifest: DataFrame, kind: ReportKind, delivery: Delivery
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of a manifest's files with `zone_code`, and a per-file `is_whole` flag."""
    layout, text_cols, numeric_cols = _READBACK_SPECS[kind]
    run_dir = f"{delivery.output}/{kind.run_folder(ZONE, delivery.run_at)}"
    rows = materialize(
        read_reports(
            manifest.sparkSession,
            run_dir,
            layout,
            delivery.file_format,
            text_cols,
            numeric_cols,
        )
    )
    files = manifest.selectExpr(
        "substring_index(file_path, '/', -1) AS stored_name",
        "owner_code AS zone_code",
        "data_rows",
    )
    row_counts = files.join(rows.groupBy("stored_name").count(), "stored_name", "left")
    return (
        join_lookup(rows, files.drop("data_rows"), "stored_name", text_cols, "inner"),
        row_counts.selectExpr(
            "zone_code", "coalesce(count = data_rows, false) AS is_whole"
        ),
    )


def _save_verdicts(verdicts: DataFrame, output_dir: str) -> JobResult:
    saved_verdicts = write_table(verdicts, output_dir, "verdicts")
    metrics = collect_metrics(
        saved_verdicts,
        zones_stopped="count_if(verdict = 'stop')",
        zones_unchecked="count_if(verdict = 'unchecked')",
        zones_passed="count_if(verdict = 'pass')",
    )
    if stopped_count := metrics["zones_stopped"]:
        logger.warning(
            "%d zones stop the release, see %s/verdicts", stopped_count, output_dir
        )
    return JobResult(
        saved_verdicts.selectExpr("*", f"{stopped_count > 0} AS run_held"), metrics
    )
