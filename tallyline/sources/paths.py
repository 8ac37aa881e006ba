"""Read job inputs by path, inferring the format from the file extension.

A path may be a file, a folder or a glob such as ``uploads/*.xlsx``. Paths without an extension
that the input's reader supports are read as Parquet.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyline.errors import JobError
from tallyline.functions.naming import first_part_path
from tallyline.functions.sql import literal, named_exprs
from tallyline.operators import uploads
from tallyline.operators.cleaning import normalize_column_names
from tallyline.operators.rules import DecisionTable
from tallyline.schema import ROUTE_SCHEMA, TRACKER_HEADERS
from tallyline.settings import DEFAULT_SETTINGS, Settings
from tallyline.sources.tracker_csv import POSITION, read_csv_texts
from tallyline.sources.workbooks import decode_rows, decode_rule_rows, scan_uploads
from tallyline.storage import materialize
from tallyline.stores.tracker import StoredTracker
from tallyline.stores.uploads import UploadStore


def open_tracker(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read a tracker with whichever columns it has; the calling job validates required columns.

    Workbooks, and CSV files without a `row_seq`, are ordered by path and then by row. The path
    may also be the output folder of a job that merges updates or imports tracker workbooks.
    """
    if path.endswith(".xlsx"):
        rows_df, missing_cols = _read_first_sheets(
            spark, path, TRACKER_HEADERS, settings.standard_headers
        )
        lines_df = uploads.sheet_table(
            rows_df, TRACKER_HEADERS, creator="sheet_created_by"
        )
        return materialize(uploads.in_upload_order(lines_df.drop(*missing_cols)))
    if path.endswith(".csv"):
        return _with_row_seq(
            normalize_column_names(read_csv_texts(spark, path), settings.headers)
        )
    stored_tracker = StoredTracker(spark, path)
    upload_store = UploadStore(spark, path)
    if stored_tracker.version >= 0:
        return stored_tracker.lines()
    if upload_store.loads:
        return uploads.in_upload_order(upload_store.lines())
    return normalize_column_names(spark.read.parquet(path), settings.headers)


def open_rules(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DecisionTable:
    """Read a decision table from Parquet or from the latest valid rule workbook."""
    if not path.endswith(".xlsx"):
        return DecisionTable.from_rules(spark.read.parquet(path))
    files_df = scan_uploads(spark, path, "rules")
    return uploads.newest_rules(
        materialize(decode_rule_rows(files_df, settings)), files_df
    )


def open_recipients(spark: SparkSession, path: str) -> DataFrame:
    """Read the division-to-recipient mapping from Parquet or from a workbook."""
    if not path.endswith(".xlsx"):
        return spark.read.parquet(path)
    rows_df, missing_cols = _read_first_sheets(spark, path, uploads.RECIPIENT_HEADERS)
    recipients_df = uploads.sheet_table(rows_df, uploads.RECIPIENT_HEADERS).drop(
        *missing_cols
    )
    return uploads.in_upload_order(recipients_df, "entry_seq")


def open_routes(spark: SparkSession, path: str) -> DataFrame:
    """Read the copy recipients of division messages from Parquet or a JSON array of routes."""
    if not path.endswith(".json"):
        return spark.read.parquet(path)
    return spark.read.json(path, ROUTE_SCHEMA, multiLine=True, mode="FAILFAST")


def open_filed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of delivered extracts from Parquet or directly from the workbooks.

    All rows of a split extract get the `file_path` of its first part.
    """
    if not path.endswith(".xlsx"):
        return spark.read.parquet(path)
    delivered_df = uploads.filed_lines(_read_first_sheets(spark, path, {})[0])
    return delivered_df.withColumns(named_exprs(file_path=first_part_path("file_path")))


def _with_row_seq(csv_df: DataFrame) -> DataFrame:
    """Add or cast `row_seq`, and materialize so that downstream steps do not reparse the CSV."""
    row_seq_expr = "bigint(row_seq)" if "row_seq" in csv_df.columns else POSITION
    return materialize(
        csv_df.withColumns(named_exprs(row_seq=row_seq_expr)).drop(POSITION)
    )


def _read_first_sheets(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    header_renames: Mapping[str, str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return the rows of each workbook's first sheet and the columns missing from any workbook.

    Raises `JobError` if any workbook is unreadable.
    """
    rows_df = materialize(
        decode_rows(scan_uploads(spark, path, "table"), header_renames)
    )
    presence_exprs = (
        f"bool_and(array_position(headers, {literal(h)}) > 0)" for h in headers.values()
    )
    files_df = uploads.decoded_files(rows_df)
    error, *present = files_df.selectExpr(
        "min(concat(file_path, ': ', error))", *presence_exprs
    ).first()
    if error:
        raise JobError(f"cannot read {error}")
    return rows_df, [
        name for name, is_present in zip(headers, present) if not is_present
    ]
