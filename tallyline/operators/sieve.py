"""Bloom filter joins that avoid shuffling most of a large table when few of its rows match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.sql import exprs
from tallyline.operators.groups import (
    DEFAULT_MAX_BROADCAST_ROWS,
    MAX_BROADCAST_ROWS_SETTING,
    SkewAwareGroups,
)

# Each key sets three bits of one 64-bit word, giving a false positive rate of about 2%.
_KEYS_PER_WORD = 6
_MAX_WORDS = 1_000_000


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` is within the session's broadcast row limit."""
    limit = spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    return row_count <= int(limit)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on all columns of `keys`.

    The Bloom filter avoids shuffling `rows`. Its size is capped, so false positives increase
    beyond a few million keys, but there are no false negatives. Each output re-evaluates `rows`,
    so the input must be deterministic.
    """
    common_types = rows.select(keys.columns).union(keys).dtypes
    key_hash = f"xxhash64({', '.join(f'CAST({name} AS {dtype})' for name, dtype in common_types)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {min(key_count // _KEYS_PER_WORD + 1, _MAX_WORDS)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    words = keys.groupBy(*exprs(f"{word_index} AS _word")).agg(
        *exprs(f"bit_or({bitmask}) AS _bits")
    )
    bloom_filter = F.broadcast(words)
    might_contain = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def join_with_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Like `join_lookup`, but shuffle only possible matches if `lookup` is too large to broadcast.

    `salt_columns` distinguish rows that share a hot key, and can be omitted if `rows` has no skew.
    """
    key_count = lookup.count()
    if fits_broadcast(rows.sparkSession, key_count):
        return rows.join(F.broadcast(lookup), key, how)
    candidates, unmatched = split_by_bloom_filter(rows, lookup.select(key), key_count)
    if salt_columns:
        joined = SkewAwareGroups(candidates, [key], salt_columns).join(
            candidates, lookup, how
        )
    else:
        joined = candidates.join(lookup, key, how)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )
