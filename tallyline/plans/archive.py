"""Plans for indexing archived reports and extracting tables from their formatted sheets."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.refresh import run_figure_history
from tallyline.operators import archive, grids, html
from tallyline.plans import inputs
from tallyline.sources.tables import read_table
from tallyline.storage import materialize


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_cells")


def _read_header_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "header_tests")


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis, report kind, run and owner of every archived file."""
    return archive.build_report_manifest(read_table(spark, data_dir, "report_files"))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run folder for each axis and report kind."""
    return archive.get_latest_runs(report_manifest(spark, data_dir))


def latest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary path and one extract path per owner from the latest runs."""
    return archive.get_latest_report_files(report_manifest(spark, data_dir))


def report_file_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown owners and owners without exactly one file of each kind in the latest runs."""
    latest_files = latest_report_files(spark, data_dir)
    return archive.report_file_parity(
        inputs.load_tracker(spark, data_dir), latest_files
    )


def report_merged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived cells with each merged range's value copied to all of its cells."""
    return grids.fill_merged_cells(_cells(spark, data_dir))


def report_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the header and total rows of each summary sheet."""
    return grids.report_anchors(_cells(spark, data_dir))


def report_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the columns of each summary sheet to field names."""
    return grids.map_headers_to_fields(
        _cells(spark, data_dir), _read_header_tests(spark, data_dir)
    )


def report_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each summary sheet's data table, excluding titles, side columns and footnotes."""
    return grids.extract_table_cells(_cells(spark, data_dir))


def report_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each summary sheet as an HTML table."""
    return html.render_sheet_tables(_cells(spark, data_dir))


def archived_summary_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the figures from all archived summaries to one history table and return it."""
    reports = inputs.load_archive(spark, data_dir)
    header_tests = _read_header_tests(spark, data_dir)
    return run_figure_history(reports, header_tests, inputs.output(spark)).rows


def archived_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived zone summaries whose total row differs from the sum of their area rows."""
    cells = _cells(spark, data_dir).filter("sheet_name = 'Zone'")
    manifest = report_manifest(spark, data_dir)
    header_tests = _read_header_tests(spark, data_dir)
    return archive.find_total_mismatches(
        materialize(archive.extract_summary_figures(manifest, cells, header_tests))
    )
