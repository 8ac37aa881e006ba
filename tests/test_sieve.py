"""Tests that selective joins return the same rows as regular joins with minimal shuffle."""

import pytest

from tallyline.operators import sieve
from tallyline.operators.snapshots import diff_snapshots
from tests.builders import values
from tests.task_metrics import (
    NOISE_BYTES,
    make_no_broadcast_session,
    make_incompressible_tracker,
    measure_shuffle,
)


@pytest.mark.parametrize("max_words", [2, 1_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_join_matches_regular_join_even_when_saturated(
    spark, monkeypatch, how, max_words
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    session = make_no_broadcast_session(spark)
    df = session.range(2_000).selectExpr("nullif(id % 700, 7) AS key", "id")
    lookup_df = session.range(90).selectExpr(
        "int(nullif(id, 3) * 9) AS key", "id AS value"
    )
    joined_df = sieve.join_with_bloom_filter(df, lookup_df, "key", how, ["id"])
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


def test_snapshot_diff_does_not_shuffle_unchanged_lines(spark, monkeypatch):
    monkeypatch.setattr(
        "tallyline.operators.snapshots.broadcast_if_small", lambda df: df
    )
    tracker_df = make_incompressible_tracker(make_no_broadcast_session(spark), 1_000)
    old_df = tracker_df.filter("row_seq <> 5")
    new_df = tracker_df.filter("row_seq <> 9")

    shuffle = measure_shuffle(
        spark,
        lambda: values(diff_snapshots(old_df, new_df), "request_id", "change_kind"),
    )

    assert shuffle.result == [("R5", "added"), ("R9", "removed")]
    assert shuffle.rows < 2_200 and shuffle.size < 200 * NOISE_BYTES
