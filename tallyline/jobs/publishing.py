"""Publish a run's reports as a table of all rows, per-owner files and a manifest."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.errors import JobError
from tallyline.functions.naming import ReportKind
from tallyline.jobs.result import JobResult, collect_metrics
from tallyline.schema import Axis
from tallyline.sinks.file_tasks import WRITTEN_FILE
from tallyline.sinks.owner_files import (
    FileFormat,
    build_manifest,
    start_run_folder,
    write_owner_files,
)
from tallyline.sinks.sheets import SheetLayout
from tallyline.storage import Location, write_table
from tallyline.stores.outbox import hold_before_replacing

logger = logging.getLogger(__name__)

ROWS_PER_DATA_FILE = 100_000


@dataclass(frozen=True)
class Delivery:
    """Output configuration for a run's reports.

    Files are written to ``<output>/<run folder>`` and tables to
    ``<output>/_tables/<run folder>``. `rows_per_file` defaults to the sheet's row capacity
    for workbooks and to `ROWS_PER_DATA_FILE` for other formats.
    """

    output: str
    run_at: datetime
    file_format: FileFormat = FileFormat.XLSX
    rows_per_file: int | None = None

    def capacity(self, layout: SheetLayout) -> int:
        """Return the maximum number of rows per file before an owner's output is split."""
        if self.file_format == FileFormat.XLSX:
            return min(self.rows_per_file or layout.capacity, layout.capacity)
        return self.rows_per_file or ROWS_PER_DATA_FILE


class RunFolder:
    """A run's report files and associated tables for one report kind and axis."""

    def __init__(self, delivery: Delivery, kind: ReportKind, axis: Axis):
        self._delivery = delivery
        self._axis = axis
        self.name = kind.run_folder(axis, delivery.run_at)
        self.tables_path = f"{delivery.output}/_tables/{self.name}"

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Write a table for this run and return the saved table."""
        return write_table(rows, self.tables_path, name)

    def publish(self, rows: DataFrame, layout: SheetLayout) -> JobResult:
        """Write per-owner files and save the rows in one pass. The manifest is the `files` table.

        Failed files are reported without stopping the others. Raises `JobError` if all fail.
        """
        delivery = self._delivery
        folder = self._start(rows.sparkSession)
        owner_column = self._axis.code_column
        max_rows = delivery.capacity(layout)
        written_rows = write_owner_files(
            rows, owner_column, layout, folder, delivery.file_format, max_rows
        )
        saved_rows = self.store(written_rows, "rows")
        files = self.store(build_manifest(saved_rows), "files")
        return JobResult(
            saved_rows.drop(WRITTEN_FILE),
            count_files(files, self.name),
            {"files": files},
        )

    def _start(self, spark: SparkSession) -> str:
        """Clear the run folder, first placing a hold on messages that depend on its files."""
        output = self._delivery.output
        run_date = self._delivery.run_at.date()
        if Location(spark, f"{output}/{self.name}").exists():
            hold_before_replacing(spark, output, self._axis, self.name, run_date)
        return start_run_folder(spark, output, self.name)


def count_files(files: DataFrame, run_folder: str) -> dict[str, int]:
    """Count and log a manifest's written and failed files. Raises `JobError` if all failed."""
    counts = collect_metrics(
        files, files_written="count(file_path)", files_failed="count(error)"
    )
    if counts["files_failed"]:
        (error,) = files.selectExpr("min(concat(file_name, ': ', error))").first()
        if not counts["files_written"]:
            raise JobError(f"no file of {run_folder} could be written; {error}")
        logger.error(
            "%d files of %s failed, such as %s",
            counts["files_failed"],
            run_folder,
            error,
        )
    logger.info("%s: %s", run_folder, counts)
    return counts
