"""Read xlsx files in parallel as cells or sheet rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.functions.sql import literal
from tallyline.operators.groups import join_lookup
from tallyline.schema import ANSWER_HEADER
from tallyline.session import shuffle_partitions
from tallyline.settings import DEFAULT_SETTINGS, Settings
from tallyline.sources import workbook_tasks, xlsx_reader
from tallyline.sources.files import scan_files
from tallyline.storage import materialize
from tallyline.workers import register_modules_by_value

_CELL_SCHEMA = (
    "sheet_no int, sheet_name string, row_no bigint, col_no bigint, cell_text string,"
    " fill_argb string, row_span int, col_span int"
)
_ROW_SCHEMA = "row_no bigint, headers array<string>, texts array<string>"


def scan_uploads(spark: SparkSession, path: str, file_kind: str) -> DataFrame:
    """Scan `path` recursively for xlsx files and return them as uploads of `file_kind`."""
    return scan_files(spark, path, "*.xlsx").selectExpr(
        *("file_path", f"{literal(file_kind)} AS file_kind"),
        *("modified_at AS uploaded_at", "file_bytes"),
    )


def read_cells(uploads_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all cells of the readable files, and the `file_path` and `error` of the rest.

    Sheets are streamed rather than loaded into memory, so a file may prove corrupt after it has
    already emitted cells. Those cells are removed with an anti join.
    """
    decoded_df = materialize(
        _decode(uploads_df, workbook_tasks.cell_records, _CELL_SCHEMA)
    )
    cells_df = decoded_df.where("error IS NULL").drop("error", "is_cut_short")
    partial_files_df = decoded_df.where("is_cut_short").select("file_path")
    return (
        join_lookup(cells_df, partial_files_df, "file_path", ["row_no"], "left_anti"),
        decoded_df.where("error IS NOT NULL").select("file_path", "error"),
    )


def decode_rows(
    uploads_df: DataFrame,
    header_renames: Mapping[str, str | None] | None = None,
    sheet_names: Sequence[str] = (),
    header_row: int = 1,
    needed: Sequence[str] = (),
) -> DataFrame:
    """Decode one sheet per file into rows of `row_no` and `texts`, for `operators.uploads`.

    Uses the first of `sheet_names` found in the file, or its first sheet if no names are given.
    Each file also produces exactly one metadata row with a null `row_no`. It holds either the
    `headers` after applying `header_renames` (null if no sheet matches), or the `error` of an
    unreadable file, whose other rows must then be ignored. Materialize the result before use.

    If `needed` lists headers (by their original names), values in other columns may be null.
    """
    options = {
        "sheet_names": sheet_names,
        "renamed": header_renames or {},
        "header_row": header_row,
    }
    extract_records = partial(workbook_tasks.row_records, **options, needed=needed)
    return _decode(uploads_df, extract_records, _ROW_SCHEMA)


def decode_rule_rows(
    uploads_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode rule sheets with `decode_rows`, renaming the answer column to its standard header."""
    header_renames = {
        ANSWER_HEADER: None,
        **dict.fromkeys(settings.answer_headers, ANSWER_HEADER),
    }
    return decode_rows(uploads_df, header_renames, settings.rule_sheets)


def _decode(uploads_df: DataFrame, records_of: Callable, columns: str) -> DataFrame:
    register_modules_by_value(workbook_tasks, xlsx_reader)
    schema = StructType.fromDDL(
        f"file_path string, error string, is_cut_short boolean, {columns}"
    )
    arrow_schema = to_arrow_schema(schema)
    decode_partition = partial(
        workbook_tasks.decode_files, records_of=records_of, schema=arrow_schema
    )
    # Decoding costs far more than shuffling the compressed bytes, so repartition to balance it.
    num_partitions = shuffle_partitions(uploads_df.sparkSession)
    files_df = uploads_df.selectExpr("file_path", "file_bytes").repartition(
        num_partitions, "file_path"
    )
    return files_df.mapInArrow(decode_partition, schema)
