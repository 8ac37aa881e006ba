"""Shuffle cost of applying a batch of updates to the zone board."""

import pytest

from tallyline.operators.board import build_board_records
from tallyline.settings import DEFAULT_SETTINGS
from tests.builders import make_tracker, update, updates, values
from tests.live_costs import LINES
from tests.task_metrics import make_no_broadcast_session, measure_shuffle


def test_request_is_shuffled_once_each_for_facts_and_timeline(spark, rules):
    lines = make_tracker(
        make_no_broadcast_session(spark),
        *({"request_id": f"R{n}"} for n in range(LINES)),
    )
    records = build_board_records(lines, rules, DEFAULT_SETTINGS)
    shuffle = measure_shuffle(
        spark, lambda: values(records, "count(final_status)", "count(stage)")
    )
    assert shuffle.result == [(LINES, LINES)]
    assert shuffle.rows < 2.1 * LINES
