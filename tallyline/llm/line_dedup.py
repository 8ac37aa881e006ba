"""Incremental line-level deduplication across documents.

Hashes of all previously seen lines are stored as sorted runs in an LSM tree (O'Neil et al., 1996).
Each new batch is merge-anti-joined against the existing runs, and its remaining hashes become a
level-0 run. A full level is compacted into a single run at the next level, so the number of runs
is logarithmic in the number of batches.

Runs are bucketed Parquet tables, so a sort-merge join reads them without a shuffle. Each batch is
pre-aggregated to one row per hash before it is shuffled, so even a line shared by a third of all
documents causes no skew.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyline.errors import JobError
from tallyline.functions.sql import literal
from tallyline.llm.columns import bind, text_or_empty
from tallyline.session import shuffle_partitions
from tallyline.storage import (
    Location,
    new_scratch_path,
    materialize,
    temporary_table,
    write_table,
)

_WHITESPACE = " \t\n\v\f\r"
# With 128 bits, the collision probability across a trillion lines is below 1 in 10^14.
_HASH_BYTES = 16


class LineIndex:
    """A persistent index mapping each line seen so far to the first document that contained it.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. Normalized lines shorter
    than `min_chars` code points are never treated as duplicates. Compaction merges `fanout` runs
    into one run at the next level. An `index_dir` must always be opened with the same `min_chars`
    and `fanout`. Its bucket count is fixed at creation to the session's shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, min_chars: int = 10, fanout: int = 2
    ):
        if fanout < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._folder = index_dir
        self._min_chars = min_chars
        self._fanout = fanout

    def add(
        self, batch_df: DataFrame, batch_id: int, text_col: str = "text"
    ) -> DataFrame:
        """Index a batch under its zero-based `batch_id` and return it without duplicate lines.

        A line is kept unless its normalized form appears in an earlier batch or under a smaller
        `doc_id` in this one. Re-adding a batch with the same `batch_id` is idempotent. See
        `deduplicate_lines` for the output columns and edge cases.
        """
        lines = materialize(self.hashed_lines(batch_df, text_col))
        return _keep_first_occurrences(
            batch_df, text_col, lines, self.add_run(lines, batch_id)
        )

    def follow(
        self, stream_df: DataFrame, output_dir: str, text_col: str = "text"
    ) -> DataStreamWriter:
        """Return an unstarted stream writer that deduplicates each micro-batch as `add` does.

        Results are written as Parquet to ``<output_dir>/batch-<batch_id>``. The stream assigns the
        batch ids, so it needs a dedicated index. After a failure at any step it replays the current
        batch without writing a document twice or treating the replayed lines as duplicates.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            index = LineIndex(
                batch_df.sparkSession, self._folder, self._min_chars, self._fanout
            )
            with temporary_table(index.hashed_lines(batch_df, text_col)) as lines:
                deduped_df = _keep_first_occurrences(
                    batch_df, text_col, lines, index.add_run(lines, batch_id)
                )
                write_table(deduped_df, output_dir, f"batch-{batch_id}")

        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self._folder}/stream"
        )
        return writer.foreachBatch(process_batch)

    def hashed_lines(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return `doc_id`, `text_hash`, `line_no` and `line_hash` for lines meeting `min_chars`."""
        split_df = docs.select(
            _row_key(text_col).alias("row_key"), _split_lines(text_col).alias("lines")
        )
        lines = split_df.select(
            "row_key.*", F.posexplode("lines").alias("line_no", "line")
        )
        line = F.col("line")
        trimmed_df = lines.withColumn("line", F.btrim(line, F.lit(_WHITESPACE)))
        # For ASCII lines, `lower` gives the same result as `translate` and is much faster.
        normalized = F.when(
            F.length(line) == F.octet_length(line), F.lower(line)
        ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
        line_hash = F.substring(F.unhex(F.sha2(normalized, 256)), 1, _HASH_BYTES)
        eligible_df = trimmed_df.filter(F.length(line) >= self._min_chars)
        return eligible_df.withColumn("line_hash", line_hash).drop("line")

    def add_run(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a run of each new `line_hash` in `lines`, with its `first_id`."""
        if not self._find(0, batch_id):
            new_hashes = lines.groupBy("line_hash").agg(
                F.min("doc_id").alias("first_id")
            )
            for run in self.runs(batch_id):
                new_hashes = new_hashes.join(
                    run.hint("merge"), "line_hash", "left_anti"
                )
            self._write(new_hashes, 0, batch_id)
        return self._run(0, batch_id)

    def runs(self, num_batches: int) -> list[DataFrame]:
        """Return the runs covering the first `num_batches` batches, compacting as needed.

        The runs correspond to the base-`fanout` digits of `num_batches`, so no manifest is needed.
        """
        runs, level = [], 0
        while num_batches:
            run_ids = range(num_batches - num_batches % self._fanout, num_batches)
            runs += (self._run(level, run_id) for run_id in run_ids)
            num_batches, level = num_batches // self._fanout, level + 1
        return runs

    def _run(self, level: int, run_id: int) -> DataFrame:
        if not self._find(level, run_id):
            if level == 0:
                raise JobError(f"batch {run_id} has not been added to {self._folder}")
            child_ids = range(run_id * self._fanout, (run_id + 1) * self._fanout)
            merged_df = reduce(
                DataFrame.union,
                (self._run(level - 1, child_id) for child_id in child_ids),
            )
            self._write(
                merged_df.repartition(self._buckets(), "line_hash"), level, run_id
            )
        with _temp_catalog_table(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} (line_hash binary, first_id bigint) USING parquet"
                f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets()} BUCKETS"
                f" LOCATION {literal(self._find(level, run_id))}"
            )
            return self._spark.table(table_name)

    def _write(self, hashes: DataFrame, level: int, run_id: int) -> None:
        """Write a run to a per-attempt directory, which is committed once `_SUCCESS` exists."""
        num_buckets = self._buckets()
        path = f"{self._folder}/level-{level}/run-{run_id}/{uuid.uuid4().hex}-{num_buckets}"
        writer = hashes.write.bucketBy(num_buckets, "line_hash").sortBy("line_hash")
        with _temp_catalog_table(self._spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=Location(self._spark, path).uri
            )

    def _find(self, level: int, run_id: int) -> str | None:
        pattern = f"{self._folder}/level-{level}/run-{run_id}/*/_SUCCESS"
        return (
            min(Location(self._spark, pattern).glob(), default="").rpartition("/")[0]
            or None
        )

    def _buckets(self) -> int:
        first_run_path = self._find(0, 0)
        return (
            int(first_run_path.rpartition("-")[2])
            if first_run_path
            else shuffle_partitions(self._spark)
        )


def deduplicate_lines(
    docs: DataFrame, text_col: str = "text", min_chars: int = 10, num_batches: int = 4
) -> DataFrame:
    """Deduplicate lines across documents, keeping all occurrences in the smallest `doc_id`.

    The input is added to a new `LineIndex` in `num_batches` id ranges; the batch count does not
    affect the result. All rows and columns are preserved. Duplicate lines are removed from
    `text_col`, and `n_lines` (before deduplication) and `n_dropped` are added, overwriting columns
    with the same names. A null or empty text counts as one empty line, and a text whose lines are
    all removed becomes empty. Rows with the same id are treated as one document and are not
    deduplicated against each other; null ids form one document that sorts last. Runtime is linear
    in text length. Empty input produces empty output.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_path(spark, "lines"), min_chars)
    ids = docs.select(F.col("doc_id").cast("long"))
    quantiles = [batch / num_batches for batch in range(1, num_batches + 1)]
    bounds = sorted(set(ids.approxQuantile("doc_id", quantiles, 0.01)))[:-1]
    exceeds_bounds = (
        F.coalesce(F.col("doc_id") > bound, F.lit(True)).cast("int") for bound in bounds
    )
    batched_df = index.hashed_lines(docs, text_col).withColumn(
        "batch", sum(exceeds_bounds, F.lit(0))
    )
    lines = materialize(batched_df, by=["batch"])
    runs = [
        index.add_run(lines.filter(f"batch = {n}"), n) for n in range(len(bounds) + 1)
    ]
    return _keep_first_occurrences(docs, text_col, lines, reduce(DataFrame.union, runs))


def _keep_first_occurrences(
    docs: DataFrame, text_col: str, lines: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Remove each hashed line from its document unless `first_seen` maps it to that document."""
    # Including the id in the join key spreads frequent lines across tasks and avoids skew.
    is_first = (lines.line_hash == first_seen.line_hash) & lines.doc_id.eqNullSafe(
        first_seen.first_id
    )
    duplicates_df = lines.join(first_seen.hint("merge"), is_first, "left_anti")
    by_row = duplicates_df.groupBy(F.struct("doc_id", "text_hash").alias("row_key"))
    dropped_df = by_row.agg(F.collect_set("line_no").alias("dropped"))
    drop_indices = F.coalesce("dropped", F.array().cast("array<int>"))

    def rebuild_row(text_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), drop_indices
        )
        return (
            F.col("row")
            .withField(
                text_col,
                F.array_join(F.transform(keep_indices, lambda i: text_lines[i]), "\n"),
            )
            .withField("n_lines", F.size(text_lines).cast("long"))
            .withField("n_dropped", F.size(drop_indices).cast("long"))
        )

    keyed_df = docs.select(
        _row_key(text_col).alias("row_key"), F.struct("*").alias("row")
    )
    joined_df = keyed_df.join(dropped_df.hint("merge"), "row_key", "left")
    return joined_df.select(
        F.inline(F.array(bind(_split_lines(f"row.{text_col}"), rebuild_row)))
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_or_empty(text_col), "\n")


def _row_key(text_col: str) -> Column:
    """Build a composite key that distinguishes different texts with the same `doc_id`."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit, leaving its data files in place.

    Spark only supports bucketing through catalog tables.
    """
    table_name = f"tallyline_line_run_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
