"""Input loaders and default settings shared by the plans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.publishing import Delivery
from tallyline.operators.rules import DecisionTable
from tallyline.sinks.owner_files import FileFormat
from tallyline.sources.archive import Archive
from tallyline.sources.tables import read_table, read_tables
from tallyline.storage import new_scratch_path

# Default as-of timestamp for plans called without `run_at`.
RUN_AT = datetime(2026, 7, 1, 6)


def load_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tracker lines."""
    return read_table(spark, data_dir, "tracker_lines")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines inserted, updated or deleted since the tracker snapshot."""
    return read_table(spark, data_dir, "tracker_updates")


def load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded tracker and rule workbooks."""
    return read_table(spark, data_dir, "source_workbooks")


def rules(
    spark: SparkSession, data_dir: str, table_name: str = "status_rules"
) -> DecisionTable:
    """Load and compile a decision table, defaulting to the active status rules."""
    return DecisionTable.from_rules(read_table(spark, data_dir, table_name))


def load_tracker_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DecisionTable]:
    """Load the tracker lines and compiled rules. If both are missing, the error lists both."""
    lines, status_rules = read_tables(spark, data_dir, "tracker_lines", "status_rules")
    return lines, DecisionTable.from_rules(status_rules)


def load_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Load the file listing and summary cells from previous runs."""
    return Archive.from_tables(
        *read_tables(spark, data_dir, "report_files", "report_cells")
    )


def output(spark: SparkSession) -> str:
    """Return a new scratch path for a plan's job output."""
    return new_scratch_path(spark, "output")


def create_delivery(
    spark: SparkSession, run_at: datetime, file_format: FileFormat = FileFormat.PARQUET
) -> Delivery:
    """Create delivery settings for writing reports to a new scratch directory."""
    return Delivery(output(spark), run_at, file_format)
