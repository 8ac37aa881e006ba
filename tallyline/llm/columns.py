"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once; in a lambda Spark recomputes it per use."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a large nested literal from one JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by stride doubling; appending would take quadratic time."""

    def apply_stride(sums: Column, stride: Column) -> Column:
        def add_preceding_sum(total: Column, index: Column) -> Column:
            return total + F.coalesce(F.get(sums, index - stride), F.lit(0))

        return F.when(
            stride < F.size(sums), F.transform(sums, add_preceding_sum)
        ).otherwise(sums)

    return F.aggregate(F.lit([2**power for power in range(31)]), numbers, apply_stride)


def text_or_empty(name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
