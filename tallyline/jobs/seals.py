"""Verify report file integrity as the final check before a release."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyline.errors import MissingInputError
from tallyline.functions.naming import REPORT_KINDS
from tallyline.jobs.result import JobResult, collect_metrics
from tallyline.operators.seals import INTEGRITY_FAILURE_CONDITIONS, verify_checksums
from tallyline.schema import ZONE, Axis
from tallyline.sources.files import scan_files
from tallyline.sources.seals import read_checksums, find_folders_with_manifest
from tallyline.storage import Location, write_table
from tallyline.stores.outbox import Outbox

logger = logging.getLogger(__name__)

_CHECK_NAME = "seals"


def run_seal_check(
    spark: SparkSession, output: str, run_at: datetime, axis: Axis = ZONE
) -> JobResult:
    """Hold the day's messages if a report in their runs was modified, deleted or added.

    Every summary and extract in those runs, and in the run at `run_at`, is verified against the
    checksum recorded at write time. The hold is placed before any report is read and is lifted
    only if all files are intact. Raises `MissingInputError` if no run has a manifest.
    """
    outbox = Outbox(spark, output)
    run_date = run_at.date()
    messages = outbox.messages(run_date).filter(f"axis = '{axis.name}'")
    current_run_folders = (
        f"{output}/{kind.run_folder(axis, run_at)}" for kind in REPORT_KINDS
    )
    folders = find_folders_with_manifest(messages, current_run_folders)
    if not folders:
        raise MissingInputError([f"sealed {axis.name} reports of {run_date}"])
    hold = outbox.holds.place(run_date, axis, _CHECK_NAME)

    folder_scans = (
        scan_files(spark, folder)
        for folder in folders
        if Location(spark, folder).exists()
    )
    files = reduce(
        DataFrame.union,
        (scan.select("file_path", "file_bytes") for scan in folder_scans),
        spark.sql("SELECT '' AS file_path, X'' AS file_bytes LIMIT 0"),
    )
    tables_path = f"{output}/_tables/{axis.name}_Seals_{run_at:%Y%m%d}"
    file_states = write_table(
        verify_checksums(read_checksums(spark, folders), files), tables_path, "states"
    )
    failure_count_exprs = {
        f"files_{state}": f"count_if(state = '{state}')"
        for state in INTEGRITY_FAILURE_CONDITIONS
    }
    counts = collect_metrics(
        file_states,
        files="count(*)",
        files_failed="count_if(state <> 'intact')",
        **failure_count_exprs,
    )
    if failed_count := counts["files_failed"]:
        logger.warning(
            "%d reports are not as they were written, see %s/states",
            failed_count,
            tables_path,
        )
    else:
        hold.lift()
    return JobResult(file_states, counts)
