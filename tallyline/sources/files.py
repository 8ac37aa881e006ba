"""Read binary files as one row per file, including empty files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import shuffle_partitions
from tallyline.storage import Location

_FILES_PER_TASK = 256


def scan_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Scan `root` recursively, returning `file_path`, `size_bytes`, `modified_at`, `file_bytes`.

    Spark lists zero-byte files but returns no rows for them, so they are added back from the
    listing. A full disk leaves such files, and audits must report them as corrupt, not missing.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.load(root, pathGlobFilter=pattern, recursiveFileLookup=True)
    # Keep the listing in the JVM unless it is needed: Python would fetch it one path at a time.
    listed_count = len(files_df._jdf.inputFiles())
    # Spark costs each file at 4 MB or more, so coalesce to avoid a task for every few small files.
    files_df = files_df.coalesce(
        max(shuffle_partitions(spark), listed_count // _FILES_PER_TASK)
    )
    if listed_count > files_df.count():
        paths = [
            (unquote(uri).replace(":///", ":/", 1),) for uri in files_df.inputFiles()
        ]
        skipped_df = spark.createDataFrame(paths, "path string").join(
            files_df, "path", "left_anti"
        )
        mtimes = [
            (path, Location(spark, path).modified_millis())
            for (path,) in skipped_df.collect()
        ]
        empty_files_df = spark.createDataFrame(
            mtimes, "path string, millis long"
        ).selectExpr(
            "path",
            "timestamp_millis(millis) AS modificationTime",
            "0L AS length",
            "X'' AS content",
        )
        files_df = files_df.unionByName(empty_files_df)
    return files_df.selectExpr(
        "path AS file_path",
        "length AS size_bytes",
        "CAST(modificationTime AS timestamp_ntz) AS modified_at",
        "content AS file_bytes",
    )
