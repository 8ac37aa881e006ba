"""Look up checksums in run manifests for the report files that messages reference."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.seals import REPORT_PATH_EXPR
from tallyline.storage import Location


def find_folders_with_manifest(
    messages_df: DataFrame, extra_folders: Iterable[str] = ()
) -> list[str]:
    """Return the run folders, from the messages' reports and `extra_folders`, with a manifest.

    Collecting them is cheap: a day's messages come from a few runs, regardless of owner count.
    """
    spark = messages_df.sparkSession
    paths_df = messages_df.selectExpr(
        "explode(array(summary_path, attachment_path)) AS path"
    ).dropna()
    folder_rows = (
        paths_df.selectExpr("regexp_extract(path, '(?s)(.*)/')").distinct().collect()
    )
    folders = (*(folder for (folder,) in folder_rows), *extra_folders)
    with_manifest = (
        folder for folder in folders if Location(spark, _manifest_path(folder)).exists()
    )
    return sorted({Location(spark, folder).uri for folder in with_manifest})


def read_checksums(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Read the `owner_code` and checksum (`seal`) of each `report` written to these run folders."""
    reader = spark.read.schema("owner_code string, file_path string, sha256 string")
    manifest_df = reader.parquet(*map(_manifest_path, folders)).filter(
        "sha256 IS NOT NULL"
    )
    return manifest_df.selectExpr(
        REPORT_PATH_EXPR, "owner_code", "sha256 AS seal"
    ).distinct()


def _manifest_path(run_folder: str) -> str:
    archive, slash, name = run_folder.rpartition("/")
    return f"{archive}{slash}_tables/{name}/files"
