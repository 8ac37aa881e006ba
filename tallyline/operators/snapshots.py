"""Diff two full snapshots of the tracker, whose lines have no primary key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyline.functions.sql import exprs, case_when
from tallyline.operators.groups import SkewAwareGroups, broadcast_if_small, row_number
from tallyline.operators.sieve import join_with_bloom_filter, split_by_bloom_filter
from tallyline.schema import TRACKER_COLUMNS
from tallyline.storage import materialize

_LINE_ITEM_KEYS = ("request_id", "item_code")


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the 'added', 'edited' and 'removed' lines, with the full `new_line` where present.

    `row_seq` only orders lines within a snapshot. Identical lines are matched in order of
    occurrence and treated as unchanged. The remaining lines are matched the same way per request
    and item, and treated as edits. Unchanged lines are shuffled once, as digests; full rows are
    fetched only for changed lines.
    """
    snapshots = {"old": old, "new": new}
    digests = _digests_with_count_mismatch(snapshots)
    content_pairs = _join_by_occurrence(*digests, ["content", "product"])
    unmatched = materialize(
        content_pairs.filter("old_row_seq IS NULL OR new_row_seq IS NULL")
    )
    unmatched_by_side = (
        unmatched.select("product", f"{side}_row_seq").dropna() for side in snapshots
    )
    change_pairs = materialize(_join_by_occurrence(*unmatched_by_side, ["product"]))

    def fetch_changed_lines(side: str) -> DataFrame:
        join_key = f"{side}_row_seq"
        changed_keys = change_pairs.select("product", "turn", join_key).dropna()
        lines = snapshots[side].withColumnRenamed("row_seq", join_key)
        candidates, _ = split_by_bloom_filter(
            lines, changed_keys.select(join_key), changed_keys.count()
        )
        full_rows = candidates.selectExpr(
            join_key, f"struct({', '.join(TRACKER_COLUMNS)}) AS {side}_line"
        )
        return full_rows.join(broadcast_if_small(changed_keys), join_key)

    old_lines, new_lines = map(fetch_changed_lines, snapshots)
    change_conditions = {
        "added": "old_row_seq IS NULL",
        "removed": "new_row_seq IS NULL",
    }
    column_diffs = ", ".join(
        f"IF(old_line.{name} <=> new_line.{name}, NULL, '{name}')"
        for name in sorted(TRACKER_COLUMNS)
    )
    return old_lines.join(new_lines, ["product", "turn"], "full").selectExpr(
        "old_row_seq",
        "new_row_seq",
        f"{case_when(change_conditions, 'edited')} AS change_kind",
        *(
            f"coalesce(new_line.{name}, old_line.{name}) AS {name}"
            for name in _LINE_ITEM_KEYS
        ),
        "old_line.request_status AS old_status",
        "new_line.request_status AS new_status",
        f"IF({' OR '.join(change_conditions.values())}, NULL, concat_ws(',', {column_diffs})) AS changed_columns",
        "new_line",
    )


def _digests_with_count_mismatch(snapshots: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return, per snapshot, the digests of lines whose occurrence count differs between the two."""
    content_hash = f"{_digest(TRACKER_COLUMNS)} AS content"
    key_hash = f"{_digest(_LINE_ITEM_KEYS)} AS product"
    old, new = digests = [
        materialize(lines.selectExpr("row_seq", content_hash, *_LINE_ITEM_KEYS))
        for lines in snapshots.values()
    ]
    deltas = old.selectExpr("content", "-1 AS gain").union(
        new.selectExpr("content", "1")
    )
    net_deltas = deltas.groupBy("content").agg(*exprs("sum(gain) AS gain"))
    mismatched = materialize(net_deltas.filter("gain <> 0").select("content"))
    filtered_digests = (
        join_with_bloom_filter(df, mismatched, "content", "left_semi", ["row_seq"])
        for df in digests
    )
    return [
        materialize(df.selectExpr(f"row_seq AS {side}_row_seq", "content", key_hash))
        for side, df in zip(snapshots, filtered_digests)
    ]


def _join_by_occurrence(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join old and new rows on `keys` and their row number within each key (`turn`)."""
    old_numbered, new_numbered = (
        SkewAwareGroups(df, keys, [order_column]).with_columns(df, turn=row_number())
        for df, order_column in ((old, "old_row_seq"), (new, "new_row_seq"))
    )
    return old_numbered.join(new_numbered, [*keys, "turn"], "full")


def _digest(columns: Sequence[str]) -> str:
    return f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))"
