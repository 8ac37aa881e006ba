"""Skew-aware joins and window functions.

A bulk request, the largest zone or a catch-all customer code can account for a third of all rows.
Aggregations tolerate this skew because they combine rows map-side. Joins and windows do not, so
they go through `SkewAwareGroups`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.sql import exprs, literal, named_exprs
from tallyline.session import shuffle_partitions

# Session config: groups with fewer rows than this are too small to be worth splitting.
MIN_HOT_ROWS_SETTING = "spark.tallyline.minHotRows"
DEFAULT_MIN_HOT_ROWS = 5_000

# Session config: `join_lookup` never broadcasts a table with more rows than this.
MAX_BROADCAST_ROWS_SETTING = "spark.tallyline.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 100_000

SLICE_COLUMN = "_slice"

_SAMPLES_PER_HOT_KEY = 50
_SAMPLES_PER_SLICE = 20
_SLICES_PER_SHARE = 8
_SEED = 17


@dataclass(frozen=True)
class SlicedWindowFunction:
    """SQL templates for evaluating a window function slice by slice.

    `local` evaluates the function within a slice. `summary` aggregates a slice to one value,
    `carry` computes each slice's carry-over from the other slices' summaries, and `combined`
    merges that carry-over with the local result.
    """

    value: str
    local: str
    summary: str
    carry: str
    combined: str


def running_sum(value: str) -> SlicedWindowFunction:
    """Build a cumulative sum of a non-null value within the group, including the current row."""
    return SlicedWindowFunction(
        value,
        local="sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        summary="sum({value})",
        carry="sum({summary}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        combined="{local} + coalesce({carry}, 0)",
    )


def row_number() -> SlicedWindowFunction:
    """Build a 1-based row number within the group. Unlike Spark's built-in, it can exceed 2^31."""
    return running_sum("1L")


def lag(value: str) -> SlicedWindowFunction:
    """Build a window function that returns the value from the group's previous row."""
    return SlicedWindowFunction(
        value,
        local="lag({value}) OVER ({window})",
        summary="max_by({value}, {position})",
        carry="lag({summary}) OVER ({window})",
        combined="IF(lag(true) OVER ({window}), {local}, {carry})",
    )


def lead(value: str) -> SlicedWindowFunction:
    """Build a window function that returns the value from the group's next row."""
    return SlicedWindowFunction(
        value,
        local="lead({value}) OVER ({window})",
        summary="min_by({value}, {position})",
        carry="lead({summary}) OVER ({window})",
        combined="IF(lead(true) OVER ({window}), {local}, {carry})",
    )


def group_aggregate(agg_func: str, value: str) -> SlicedWindowFunction:
    """Build a windowed ``min``, ``max`` or ``sum`` of a value over the entire group."""
    frame = "{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return SlicedWindowFunction(
        value,
        local=f"{agg_func}({{value}}) OVER ({frame})",
        summary=f"{agg_func}({{value}})",
        carry=f"{agg_func}({{summary}}) OVER ({frame})",
        combined="coalesce({carry}, {local})",
    )


class SkewAwareGroups:
    """Group rows by `keys`, distributing hot keys across multiple tasks.

    `order_by` lists expressions that uniquely order a group's rows, ascending with nulls first.
    Hot keys are detected by sampling `source`, which can be the data itself or a cheaper
    upstream DataFrame. The sample only affects how the work is partitioned; results are always
    exact.
    """

    def __init__(self, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._source = source
        self._keys = list(keys)
        self._order = ", ".join(order_by)
        self._key_hash = f"xxhash64({', '.join(keys)})"
        fields = (f"{expr} AS f{i}" for i, expr in enumerate([*keys, *order_by]))
        self._position = f"struct({', '.join(fields)})"
        self._hot_rows, self._slice_counts = self._find_hot_keys()

    @property
    def has_hot_keys(self) -> bool:
        """Whether any group is large enough to be split across tasks."""
        return bool(self._slice_counts)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        salt_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `df` to a `lookup` that has at most one row per key.

        Hot keys are salted by `salt_by`, which defaults to the ordering expressions, and only
        their lookup rows are replicated per salt. `how` must not keep unmatched lookup rows.
        """
        if not self.has_hot_keys:
            return df.join(lookup, self._keys, how)
        when_clauses = (
            f"WHEN {key}L THEN {count}" for key, count in self._slice_counts.items()
        )
        num_salts = f"CASE {self._key_hash} {' '.join(when_clauses)} ELSE 1 END"
        salt_inputs = ", ".join(salt_by) or self._order
        salted = df.selectExpr("*", f"pmod(hash({salt_inputs}), {num_salts}) AS _salt")
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def sliced(self, df: DataFrame, unrolled: bool = False) -> DataFrame:
        """Add `SLICE_COLUMN`, the index of each row's slice within its group.

        An `unrolled` binary search gives a larger query plan but a lower cost per row,
        especially for strings.
        """
        if unrolled and self.has_hot_keys:
            sort_key = f"IF({self._is_hot}, {self._position}, NULL)"
            return with_bucket_index(df, SLICE_COLUMN, sort_key, *self._cut_points)
        slice_index = (
            f"IF({self._is_hot}, {self._slice_number}, 0)" if self.has_hot_keys else "0"
        )
        return df.selectExpr("*", f"{slice_index} AS {SLICE_COLUMN}")

    def with_columns(
        self,
        df: DataFrame,
        pre_aggregated: DataFrame | None = None,
        **functions: SlicedWindowFunction,
    ) -> DataFrame:
        """Add window functions over each group's ordered rows as new columns. No key may be null.

        A hot group is split into consecutive slices, each evaluated by its own task. Summarizing
        the slices takes a second pass over `df` unless the caller supplies `pre_aggregated`: an
        aggregate of the `sliced` rows that yields the same slice summaries.
        """
        if self.has_hot_keys:
            return self._with_columns_by_slice(df, pre_aggregated, functions)
        window = f"PARTITION BY {', '.join(self._keys)} ORDER BY {self._order}"
        columns = {
            name: function.local.format(value=function.value, window=window)
            for name, function in functions.items()
        }
        return df.withColumns(named_exprs(**columns))

    def _with_columns_by_slice(
        self,
        df: DataFrame,
        pre_aggregated: DataFrame | None,
        functions: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        keys = ", ".join(self._keys)
        slice_window = f"PARTITION BY {keys}, {SLICE_COLUMN} ORDER BY {self._order}"
        cross_slice_window = f"PARTITION BY {keys} ORDER BY {SLICE_COLUMN}"
        summary_exprs, carry_exprs, columns = [], {}, {}
        for name, function in functions.items():
            carry_col = f"_carry_{name}"
            local_expr = function.local.format(
                value=function.value, window=slice_window
            )
            summary_expr = function.summary.format(
                value=function.value, position=self._position
            )
            summary_exprs.append(f"{summary_expr} AS {carry_col}")
            carry_exprs[carry_col] = function.carry.format(
                summary=carry_col, window=cross_slice_window
            )
            columns[name] = function.combined.format(
                local=local_expr, carry=carry_col, window=slice_window
            )

        sliced = self.sliced(df)
        summary_input = sliced if pre_aggregated is None else pre_aggregated
        hot_slices = summary_input.filter(self._is_hot).groupBy(
            *self._keys, SLICE_COLUMN
        )
        carry_df = hot_slices.agg(*exprs(*summary_exprs)).withColumns(
            named_exprs(**carry_exprs)
        )
        # Safe to broadcast: one row per slice, which scales with shuffle partitions, not data size.
        joined = sliced.join(F.broadcast(carry_df), [*self._keys, SLICE_COLUMN], "left")
        return joined.withColumns(named_exprs(**columns)).selectExpr(
            *df.columns, *columns
        )

    def _find_hot_keys(self) -> tuple[float, dict[int, int]]:
        """Estimate the total row count of hot keys and the number of slices per hot key hash.

        A key is hot if it has more rows than an average shuffle partition.
        """
        spark = self._source.sparkSession
        num_partitions = max(shuffle_partitions(spark), 8)
        rate = _sampling_rate(spark)
        sample = self._source.sample(rate, _SEED).selectExpr(
            f"{self._key_hash} AS key_hash"
        )
        candidates = (
            sample.rollup("key_hash")
            .count()
            .filter(f"count >= {_min_hot_rows(spark) * rate}")
        )
        key_counts = dict(
            candidates.orderBy(F.expr("-count")).limit(num_partitions + 1).collect()
        )
        avg_partition_rows = key_counts.pop(None, 0) / num_partitions
        hot_counts = {
            key: count
            for key, count in key_counts.items()
            if count > avg_partition_rows
        }
        slice_counts = {
            key: math.ceil(_SLICES_PER_SHARE * count / avg_partition_rows)
            for key, count in hot_counts.items()
        }
        return sum(hot_counts.values()) / rate, slice_counts

    @property
    def _is_hot(self) -> str:
        return f"{self._key_hash} IN ({', '.join(f'{key}L' for key in self._slice_counts)})"

    @cached_property
    def _cut_points(self) -> tuple[str, int]:
        """SQL for the sorted array of sampled slice boundaries, and the array's length.

        The boundaries are inlined as literals so slicing is deterministic across task retries.
        """
        sample_size = _SAMPLES_PER_SLICE * sum(self._slice_counts.values())
        sample = self._source.sample(
            min(1.0, sample_size / self._hot_rows), _SEED
        ).filter(self._is_hot)
        positions = sample.selectExpr(f"{self._position} AS position").limit(
            2 * sample_size
        )
        sorted_positions = "sort_array(collect_list(position))"
        boundaries = f"filter({sorted_positions}, (cut, place) -> place % {_SAMPLES_PER_SLICE} = 0)"
        boundaries_json, count = positions.selectExpr(
            f"to_json({boundaries})", f"size({boundaries})"
        ).first()
        position_type = positions.schema["position"].dataType.simpleString()
        return f"from_json({literal(boundaries_json)}, 'array<{position_type}>')", count

    @property
    def _slice_number(self) -> str:
        """SQL for a row's slice index: a binary search counting the boundaries at or before it."""
        boundaries, count = self._cut_points
        steps = ", ".join(str(2**power) for power in range(count.bit_length(), -1, -1))
        at_or_after = f"{self._position} >= try_element_at({boundaries}, low + step)"
        return f"aggregate(array({steps}), 0, (low, step) -> IF({at_or_after}, low + step, low))"


def with_bucket_index(
    df: DataFrame, output_col: str, value: str, boundaries: str, max_boundaries: int
) -> DataFrame:
    """Add `output_col`, the number of sorted `boundaries` less than or equal to `value`.

    `max_boundaries` is an upper bound on the array's length. The binary search uses one projection
    per step so Spark can generate code for it; a lambda would be interpreted. A null value or
    array yields 0.
    """
    search_df = df.selectExpr("*", f"{value} AS _sought", "0 AS _passed")
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        increment = f"IF(_sought >= get({boundaries}, _passed + {step - 1}), {step}, 0)"
        search_df = search_df.withColumns(named_exprs(_passed=f"_passed + {increment}"))
    # The explode stops the optimizer from collapsing the steps into one huge join key or filter.
    return search_df.selectExpr("*", f"explode(array(_passed)) AS {output_col}").drop(
        "_sought", "_passed"
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a lookup table for broadcast if it has at most `max_rows` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on `join_key`, broadcasting a small `lookup` or else salting hot keys by `salt_by`."""
    max_rows = df.sparkSession.conf.get(
        MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
    )
    hinted_lookup = broadcast_if_small(lookup, int(max_rows))
    if hinted_lookup is lookup:
        return SkewAwareGroups(df, [join_key], salt_by).join(df, lookup, how)
    return df.join(hinted_lookup, join_key, how)


def _min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def _sampling_rate(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / _min_hot_rows(spark))
