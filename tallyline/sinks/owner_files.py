"""Split a table into named, sorted files, one per owner.

Spark's built-in partitioned writer cannot set file names, produce xlsx, or continue when one
owner's file fails. Instead, Spark shuffles and sorts the rows, and each task streams them into
its owners' files while passing them through to the downstream table writer.
"""

import uuid
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tallyline.functions.sql import named_exprs
from tallyline.operators.attachments import attachment_parts
from tallyline.operators.file_ranges import FILE_NUMBER
from tallyline.operators.seals import REPORT_PATH_EXPR
from tallyline.session import shuffle_partitions
from tallyline.sinks import eml_writer, file_tasks, xlsx_writer
from tallyline.sinks.file_tasks import MANIFEST_ENTRY, WRITTEN_FILE
from tallyline.sinks.sheets import SheetLayout
from tallyline.storage import Location
from tallyline.workers import register_modules_by_value

REPLACED_FOLDER = "_replaced"
DRAFT_NAME_EXPR = "concat(axis, '_', owner_code, '_', run_date)"


class FileFormat(StrEnum):
    """Supported formats for owner files. Each value is the file extension."""

    XLSX = "xlsx"
    CSV = "csv"
    PARQUET = "parquet"


def start_run_folder(spark: SparkSession, output_dir: str, name: str) -> str:
    """Create an empty run folder and return its URI.

    A folder from a previous attempt is moved under ``_replaced``, which archive readers ignore.
    This keeps stale reports out of a rerun without deleting anything.
    """
    folder = Location(spark, f"{output_dir}/{name}")
    if folder.exists():
        folder.move_to(f"{output_dir}/{REPLACED_FOLDER}/{name}.{uuid.uuid4().hex}")
    folder.make_folder()
    return folder.uri


def file_number_expr(rows_per_file: int) -> str:
    """Return a SQL expression for a row's 1-based file number, filling files sequentially."""
    return f"int((row_no - 1) DIV {rows_per_file} + 1)"


def write_owner_files(
    rows: DataFrame,
    owner_col: str,
    layout: SheetLayout,
    folder_uri: str,
    file_format: FileFormat,
    rows_per_file: int,
) -> DataFrame:
    """Return `rows` plus `WRITTEN_FILE`. Evaluation writes the files, so materialize only once.

    `rows` must have a `file_name` and, unless each owner has a single row, a 1-based `row_no`.
    Workbooks also use `widths` for their column widths. An owner with more than `rows_per_file`
    rows gets multiple files, written by different tasks. Rows already partitioned by
    `FileRangePartitioner` are not shuffled again.
    """
    passthrough_cols = rows.drop(FILE_NUMBER, "widths").columns
    if "row_no" not in rows.columns:
        rows = rows.selectExpr("*", "1L AS row_no")
    parquet_cols = rows.drop(FILE_NUMBER, "widths", "file_name").columns
    if FILE_NUMBER not in rows.columns:
        numbered_df = rows.selectExpr(
            "*", f"{file_number_expr(rows_per_file)} AS {FILE_NUMBER}"
        )
        partitioned_df = numbered_df.repartition(
            shuffle_partitions(rows.sparkSession), owner_col, FILE_NUMBER
        )
        rows = partitioned_df.sortWithinPartitions(owner_col, FILE_NUMBER, "row_no")
    suffixed_name_expr = (
        f"concat(left(file_name, length(file_name) - 5), '_', {FILE_NUMBER}, '.xlsx')"
    )
    name_expr = f"IF({FILE_NUMBER} = 1, file_name, {suffixed_name_expr})"
    rows = rows.withColumns(named_exprs(_owner_code=owner_col, _file_name=name_expr))

    match FileFormat(file_format):
        case FileFormat.XLSX:
            sheet_row_expr = f"(row_no - 1) % {rows_per_file} + {layout.header_row + 1}"
            rows = rows.withColumns(named_exprs(_sheet_row=sheet_row_expr))
            render = partial(xlsx_writer.render_rows, columns=list(layout.headers))
            encode = partial(
                xlsx_writer.encode_xlsx,
                sheet_name=layout.sheet_name,
                headers=list(layout.headers.values()),
                header_row=layout.header_row,
            )
        case FileFormat.CSV:
            render = partial(file_tasks.under_headers, headers=layout.headers)
            encode = file_tasks.encode_csv
        case FileFormat.PARQUET:
            render = partial(
                file_tasks.under_headers, headers=dict(zip(parquet_cols, parquet_cols))
            )
            encode = file_tasks.encode_parquet
    options = {"folder_uri": folder_uri, "extension": str(file_format)}
    return _write_files(rows, passthrough_cols, **options, encode=encode, render=render)


def build_manifest(written_df: DataFrame) -> DataFrame:
    """Extract one manifest row per file from the materialized rows."""
    return written_df.where(f"{WRITTEN_FILE}.file_no IS NOT NULL").select(
        f"{WRITTEN_FILE}.*"
    )


def write_draft_files(
    drafts_df: DataFrame,
    folder_uri: str,
    checksums_df: DataFrame,
    contents_df: DataFrame | None = None,
) -> DataFrame:
    """Return a manifest that, when evaluated, writes one .eml file per message.

    Files are named by `DRAFT_NAME_EXPR`. Attachments come from `contents_df` (`file_path`,
    `file_bytes`) if given, otherwise from their paths. The exact bytes being attached are
    verified against `checksums_df`, so a file cannot change between check and use.
    """
    if contents_df is None:
        explode_expr = "posexplode(attachment_paths) AS (part_no, file_path)"
        parts_df = drafts_df.selectExpr("*", explode_expr, "binary(NULL) AS file_bytes")
    else:
        parts_df = drafts_df.join(attachment_parts(contents_df), "attachment_path")
    with_checksums_df = parts_df.selectExpr("*", REPORT_PATH_EXPR).join(
        checksums_df.select("report", "seal"), "report", "left"
    )
    keyed_df = with_checksums_df.drop("attachment_paths").selectExpr(
        "*",
        "owner_code AS _owner_code",
        f"1 AS {FILE_NUMBER}",
        f"{DRAFT_NAME_EXPR} AS _file_name",
    )
    partitioned_df = keyed_df.repartition(
        shuffle_partitions(drafts_df.sparkSession), "_file_name"
    )
    sorted_df = partitioned_df.sortWithinPartitions("_file_name", "part_no")
    options = {
        "folder_uri": folder_uri,
        "extension": "eml",
        "encode": eml_writer.encode_eml,
    }
    return build_manifest(_write_files(sorted_df, ["part_no"], **options))


def _write_files(rows: DataFrame, passed: list[str], **options) -> DataFrame:
    register_modules_by_value(file_tasks, eml_writer, xlsx_writer)
    schema = StructType([rows.schema[name] for name in passed])
    write_partition = partial(file_tasks.write_files, passed=passed, **options)
    return rows.mapInArrow(
        write_partition, schema.add(WRITTEN_FILE, from_arrow_type(MANIFEST_ENTRY))
    )
