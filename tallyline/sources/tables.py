"""Batch and streaming readers for Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyline.errors import MissingInputError
from tallyline.storage import Location


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise `MissingInputError` listing every path or glob that matches nothing, if any."""
    if missing := [path for path in paths if not Location(spark, path).has_match()]:
        raise MissingInputError(missing)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`. It may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read required tables with their stored schemas so that missing columns can be detected."""
    paths = [table_path(data_dir, name) for name in names]
    require_paths(spark, paths)
    return [spark.read.parquet(path) for path in paths]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table from `data_dir`."""
    return read_tables(spark, data_dir, name)[0]


def stream_table(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Stream a Parquet file, or a folder of incoming files, in size-limited micro-batches."""
    require_paths(spark, [path])
    folder, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # The file stream source requires a directory unless the path is a glob.
    return reader.parquet(f"{folder}{slash}{{{name}}}")
