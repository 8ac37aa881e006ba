"""Read back the report files of a run folder in any supported format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.uploads import sheet_table
from tallyline.sinks.owner_files import FileFormat
from tallyline.sinks.sheets import SheetLayout
from tallyline.sources.csv_records import FILE_PATH
from tallyline.sources.tracker_csv import csv_reader
from tallyline.sources.workbooks import decode_rows, scan_uploads
from tallyline.storage import materialize

_FILE_PATH_EXPR = f"{FILE_PATH} AS file_path"


def read_reports(
    spark: SparkSession,
    folder: str,
    layout: SheetLayout,
    file_format: FileFormat,
    string_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Read the given columns from every readable file, tagging rows with its `stored_name`."""
    match FileFormat(file_format):
        case FileFormat.XLSX:
            files_df = scan_uploads(spark, folder, "report")
            headers = {
                name: layout.headers[name] for name in (*string_cols, *numeric_cols)
            }
            decoded_df = decode_rows(
                files_df, header_row=layout.header_row, needed=[*headers.values()]
            )
            rows_df = sheet_table(materialize(decoded_df), headers)
        case FileFormat.CSV:
            schema = ", ".join(f"{name} string" for name in layout.headers)
            rows_df = (
                csv_reader(spark)
                .csv(folder, schema, lineSep="\n")
                .selectExpr("*", _FILE_PATH_EXPR)
            )
        case FileFormat.PARQUET:
            fields = [f"{name} string" for name in string_cols] + [
                f"{name} bigint" for name in numeric_cols
            ]
            reader = spark.read.schema(", ".join(fields)).option(
                "ignoreCorruptFiles", "true"
            )
            rows_df = reader.parquet(folder).selectExpr("*", _FILE_PATH_EXPR)
    return rows_df.selectExpr(
        "substring_index(file_path, '/', -1) AS stored_name",
        *string_cols,
        *(f"try_cast({name} AS bigint) AS {name}" for name in numeric_cols),
    )
