"""Shuffle cost of applying a batch of updates to the per-owner line store."""

from tallyline.stores.owner_lines import IncrementalOwnerLines, OwnerLines
from tests.builders import make_tracker, values
from tests.live_costs import EDITS, LINES, measure_incremental_update
from tests.task_metrics import make_no_broadcast_session, measure_shuffle


def test_unchanged_lines_in_updated_division_are_not_shuffled(spark, rules, output):
    owner_lines, shuffled_rows = measure_incremental_update(
        spark, IncrementalOwnerLines, rules, output
    )
    counts = values(owner_lines, "count(*)", "count_if(final_status = 'Return')")
    assert counts == [(3 * LINES, 3 * EDITS)]
    assert shuffled_rows < 2 * LINES


def test_lines_consistent_with_their_request_skip_status_shuffle(spark, rules, output):
    session = make_no_broadcast_session(spark)
    rows = ({"request_id": f"R{n // 8}", "zone_code": "a:b"} for n in range(LINES))
    lines = make_tracker(session, *rows)
    shuffle = measure_shuffle(
        spark, lambda: IncrementalOwnerLines(session, output, rules).start(lines)
    )

    zone_lines = OwnerLines(session, output).slice(zones=["a:b"])
    actual = values(zone_lines, "owner_kind", "owner_code", "final_status")
    assert actual == [("zone", "a:b", "Delivered")] * LINES
    # Each line is shuffled once by request, once by position and once for each of its three owners.
    assert shuffle.rows < 5.5 * LINES
