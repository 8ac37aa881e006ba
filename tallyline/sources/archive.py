"""Readers for archived reports and the raw logs of previous message runs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.naming import first_part_path
from tallyline.operators.groups import SkewAwareGroups, row_number
from tallyline.sources.csv_records import FILE_PATH
from tallyline.sources.files import scan_files
from tallyline.sources.workbooks import read_cells
from tallyline.storage import materialize


@dataclass(frozen=True)
class Archive:
    """A listing of archived reports, with on-demand access to their cells.

    `files` has one row per report; `parts` also includes the additional files of split extracts.
    `cells_where` takes a SQL predicate on `file_path` and opens only the matching files.
    `contents` has the `file_bytes` of each part if the archive is backed by a folder.
    """

    files: DataFrame
    parts: DataFrame
    cells_where: Callable[[str], DataFrame]
    contents: DataFrame | None = None

    @classmethod
    def from_tables(cls, listing_df: DataFrame, cells_df: DataFrame) -> "Archive":
        """Create an archive from existing listing and cell tables."""
        return cls(listing_df, listing_df, cells_df.where)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Archive":
        """Create an archive from run folders of xlsx files, such as the jobs' output folder."""
        files_df = scan_files(spark, root)
        contents_df = files_df.filter("endswith(file_path, '.xlsx')").select(
            "file_path", "file_bytes"
        )

        def read_matching_cells(predicate: str) -> DataFrame:
            cells_df, _ = read_cells(contents_df.filter(predicate))
            return cells_df.drop("sheet_no")

        listing_df = files_df.drop("file_bytes")
        reports_df = listing_df.filter(f"file_path = {first_part_path('file_path')}")
        return cls(reports_df, listing_df, read_matching_cells, contents_df)


def scan_text_logs(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the UTF-8 log files at `root` as numbered lines.

    Large files are split into blocks that multiple tasks read and number.
    """
    raw_df = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
    lines_df = materialize(
        raw_df.selectExpr(
            f"{FILE_PATH} AS log_path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS place",
            r"regexp_replace(value, r'\r\z', '') AS line_text",
        )
    )
    file_groups = SkewAwareGroups(lines_df, ["log_path"], ["block_start", "place"])
    numbered_df = file_groups.with_columns(lines_df, line_no=row_number())
    return numbered_df.selectExpr("log_path", "bigint(line_no) AS line_no", "line_text")
