"""Helpers for paths and intermediate tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyline.errors import JobError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Location:
    """A path, resolved through the same Hadoop file system that Spark itself would use."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has_match(self) -> bool:
        """Return whether any path matches this glob pattern."""
        return len(self._files.globStatus(self._path) or ()) > 0

    def modified_millis(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        """Create this directory and its parents if they are missing."""
        self._files.mkdirs(self._path)

    def glob(self) -> list[str]:
        """Return the paths that match this glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def move_to(self, target: str) -> None:
        """Move this file or directory to `target`."""
        destination = self._new_path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path, destination):
            raise JobError(f"could not move {self.uri} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path inside the shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise JobError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyline-{label}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, base_dir: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table `name` under `base_dir` with `rows` and read it back.

    The partition columns, `by`, come last in the result.
    """
    path = f"{base_dir}/{name}"
    rows.write.parquet(path, mode="overwrite", partitionBy=list(by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(
    rows: DataFrame, base_dir: str, name: str, by: list[str]
) -> DataFrame:
    """Overwrite only the partitions present in `rows` and return the full table."""
    path = f"{base_dir}/{name}"
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


class _ScratchFolder(Location):
    """A newly created, randomly named scratch directory. Only these are ever deleted."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "scratch")
        super().__init__(spark, self.path)
        self.make_folder()

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


def materialize(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` to shared storage, for plans that read them several times.

    Unlike a cache, the table survives executor loss, lets each reader prune columns and gives
    the optimizer accurate size statistics. It is deleted when the application exits.
    """
    scratch_dir = _ScratchFolder(rows.sparkSession)
    scratch_dir.remove_at_exit()
    return write_table(rows, scratch_dir.path, "rows", by)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up when the context exits. Use in long-running streams."""
    scratch_dir = _ScratchFolder(rows.sparkSession)
    try:
        yield write_table(rows, scratch_dir.path, "rows")
    finally:
        scratch_dir.remove()
