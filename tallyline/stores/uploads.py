"""Storage for lines from uploaded tracker workbooks, with a ledger of each file's load outcome."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.sql import exprs
from tallyline.operators.groups import broadcast_if_small
from tallyline.operators.uploads import tracker_file_outcomes, tracker_lines
from tallyline.schema import TRACKER_TYPES
from tallyline.sources.workbooks import decode_rows
from tallyline.storage import Location, temporary_table, write_table

_COMMIT_MARKER = "_COMPLETE"
_LINE_SCHEMA = ", ".join(["row_no bigint", *map(" ".join, TRACKER_TYPES.items())])
_LEDGER_SCHEMA = "outcome string, reason string, lines_loaded bigint, requests bigint"


class UploadStore:
    """Manages two append-only Parquet tables. Each `load` adds one partition to both.

    A load is committed by its final step, which writes a marker to its ledger partition.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._lines = f"{base_dir}/uploaded_lines"
        self._ledger = f"{base_dir}/upload_ledger"
        self.loads = len(
            Location(spark, f"{self._ledger}/load=*/{_COMMIT_MARKER}").glob()
        )

    def load(self, uploads: DataFrame) -> None:
        """Load files, superseding earlier loads of the same paths. Each file is decoded once."""
        partition = f"load={self.loads}"
        with temporary_table(
            decode_rows(uploads.filter("file_kind = 'tracker'"))
        ) as rows:
            lines = write_table(tracker_lines(rows), self._lines, partition)
            agg_exprs = exprs(
                "count(*) AS lines_loaded", "count(DISTINCT request_id) AS requests"
            )
            ledger = (
                uploads.select("file_path")
                .join(tracker_file_outcomes(rows), "file_path", "left")
                .join(lines.groupBy("file_path").agg(*agg_exprs), "file_path", "left")
            )
            write_table(
                ledger.fillna({"outcome": "ignored"}).fillna(0), self._ledger, partition
            )
        Location(
            self._spark, f"{self._ledger}/{partition}/{_COMMIT_MARKER}"
        ).write_text("")
        self.loads += 1

    def load_new(self, uploads: DataFrame) -> None:
        """Load only the files whose path is not yet in the ledger."""
        if self.loads:
            uploads = uploads.join(self._entries(), "file_path", "left_anti")
        self.load(uploads)

    def lines(self) -> DataFrame:
        """Return the lines from accepted files."""
        return self._current(self._read(self._lines, _LINE_SCHEMA))

    def ledger(self) -> DataFrame:
        """Return one row per file path, with the `outcome` of its latest load."""
        return self._current(self._entries())

    def quarantine(self) -> DataFrame:
        """Return the rejected tracker files, each with its `outcome` and `reason`."""
        rejected = self.ledger().filter("outcome NOT IN ('loaded', 'ignored')")
        return rejected.select("file_path", "outcome", "reason")

    def _entries(self) -> DataFrame:
        return self._read(self._ledger, _LEDGER_SCHEMA)

    def _read(self, path: str, columns: str) -> DataFrame:
        reader = self._spark.read.schema(f"file_path string, {columns}, load int")
        return reader.parquet(path).filter(f"load < {self.loads}")

    def _current(self, rows: DataFrame) -> DataFrame:
        """Filter out rows superseded by a later load of the same path."""
        if self.loads > 1:
            latest_load_expr = "max(load) OVER (PARTITION BY file_path) AS latest"
            entries = self._entries().selectExpr("file_path", "load", latest_load_expr)
            superseded = broadcast_if_small(entries.filter("load < latest"))
            rows = rows.join(superseded, ["file_path", "load"], "left_anti")
        return rows.drop("load")
