"""Split each owner's ordered rows into fixed-size files, computing boundaries before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.sql import exprs, named_exprs
from tallyline.operators.groups import (
    SLICE_COLUMN,
    SkewAwareGroups,
    join_lookup,
    with_bucket_index,
)
from tallyline.session import shuffle_partitions
from tallyline.storage import materialize

# Column holding the 1-based file number within each owner.
FILE_NUMBER = "_file_no"

MAX_BROADCAST_FILES = 1_000_000

# Roughly how many wide rows a task can sort without spilling, allowing for uneven partitions.
_ROWS_PER_TASK = 150_000


class FileRangePartitioner:
    """Range-partition rows by `owner_col` and `order_by`, with one range per output file.

    Only owners with more than `rows_per_file` rows need boundaries; `owner_counts` provides each
    owner's `line_count`. The narrow `keys_df` is counted per slice and sorted only in slices that
    contain a file boundary. The wide rows are then shuffled once, by file, whatever the owner size.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        owner_counts: DataFrame,
        owner_col: str,
        order_by: Sequence[str],
        rows_per_file: int,
    ):
        self._owner = owner_col
        self._order = order_by
        self._capacity = rows_per_file
        self._position = (
            f"struct({', '.join(f'{key} AS f{i}' for i, key in enumerate(order_by))})"
        )
        self._file_count = self._file_of("line_count")
        needs_split = f"line_count > {rows_per_file}"
        self._split_files, self._row_count = owner_counts.selectExpr(
            f"sum({self._file_count}) FILTER (WHERE {needs_split})",
            "coalesce(sum(line_count), 0)",
        ).first()
        if self._split_files:
            large_owners = owner_counts.filter(needs_split).select(owner_col)
            large_owner_keys = materialize(
                join_lookup(keys_df, large_owners, owner_col, order_by, "left_semi")
            )
            self._owners = SkewAwareGroups(large_owner_keys, [owner_col], order_by)
            self._boundaries = materialize(self._boundaries_by_slice(large_owner_keys))

    def arrange(self, rows: DataFrame, owners: DataFrame) -> DataFrame:
        """Partition and sort the rows by file, adding 1-based `FILE_NUMBER` and `row_no` columns.

        Like `owner_counts`, `owners` holds each owner's `line_count`; its other columns are added
        to the result. It is joined on the file keys to avoid shuffling the rows again.
        """
        if self._split_files:
            file_keys = [self._owner, FILE_NUMBER]
            numbered = self._numbered(rows)
            file_numbers_expr = (
                f"explode(sequence(1, {self._file_count})) AS {FILE_NUMBER}"
            )
            owners = owners.selectExpr("*", file_numbers_expr)
        else:
            file_keys = [self._owner]
            numbered = rows.selectExpr("*", f"1 AS {FILE_NUMBER}")
        # Project the sort keys as columns so Spark reuses the window's ordering for the final sort.
        sort_cols = {f"_order_{i}": key for i, key in enumerate(self._order)}
        file_window = f"OVER (PARTITION BY {', '.join(file_keys)} ORDER BY {', '.join(sort_cols)})"
        row_no = f"({FILE_NUMBER} - 1L) * {self._capacity} + row_number() {file_window}"
        num_partitions = max(
            shuffle_partitions(rows.sparkSession), self._row_count // _ROWS_PER_TASK
        )
        return (
            numbered.repartition(num_partitions, *file_keys)
            .withColumns(named_exprs(**sort_cols))
            .withColumns(named_exprs(row_no=row_no))
            .join(owners.drop("line_count"), file_keys, "left")
            .sortWithinPartitions(*file_keys, *sort_cols)
            .drop(*sort_cols)
        )

    def _file_of(self, row_no: str) -> str:
        return f"int(greatest({row_no} - 1, 0) DIV {self._capacity} + 1)"

    def _as_lookup(self, slices: DataFrame) -> DataFrame:
        return (
            F.broadcast(slices) if self._split_files <= MAX_BROADCAST_FILES else slices
        )

    def _boundaries_by_slice(self, keys_df: DataFrame) -> DataFrame:
        """Return, per owner and slice, the file open at its start and the boundaries within it."""
        owner_col = self._owner
        sliced = self._owners.sliced(keys_df, unrolled=True)
        row_offset = f"sum(count) OVER (PARTITION BY {owner_col} ORDER BY {SLICE_COLUMN}) - count"
        slice_counts = (
            sliced.groupBy(owner_col, SLICE_COLUMN)
            .count()
            .withColumns(named_exprs(_before=row_offset))
        )
        slices = materialize(
            slice_counts.withColumns(named_exprs(_open_file=self._file_of("_before")))
        )
        boundary_slices = slices.filter(
            f"{self._file_of('_before + count')} > _open_file"
        )
        slice_window = f"OVER (PARTITION BY {owner_col}, {SLICE_COLUMN} ORDER BY {', '.join(self._order)})"
        file_starts = (
            sliced.join(self._as_lookup(boundary_slices), [owner_col, SLICE_COLUMN])
            .withColumns(named_exprs(row_no=f"_before + row_number() {slice_window}"))
            .filter(f"row_no > 1 AND (row_no - 1) % {self._capacity} = 0")
            .groupBy(owner_col, SLICE_COLUMN)
            .agg(*exprs(f"sort_array(collect_list({self._position})) AS _starts"))
        )
        return slices.select(owner_col, SLICE_COLUMN, "_open_file").join(
            file_starts, [owner_col, SLICE_COLUMN], "left"
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        (max_boundaries,) = self._boundaries.selectExpr(
            "max(array_size(_starts))"
        ).first()
        sliced = self._owners.sliced(rows, unrolled=True)
        with_boundaries = sliced.join(
            self._as_lookup(self._boundaries), [self._owner, SLICE_COLUMN], "left"
        )
        bucketed = with_bucket_index(
            with_boundaries, "_started", self._position, "_starts", max_boundaries
        )
        file_number_expr = f"coalesce(_open_file, 1) + _started AS {FILE_NUMBER}"
        return bucketed.selectExpr(*rows.columns, file_number_expr)
