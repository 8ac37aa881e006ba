"""Tests that streams produce the same tables regardless of batching and resume after a crash."""

from pathlib import Path

import duckdb
import pytest
from pyarrow import parquet

from tallyline.plans import inputs
from tallyline.stores.dispatches import DispatchTracker
from tests.awkward_tables import write_edge_case_tables
from tests.builders import update, updates, values


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Path:
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(tables_dir, seed=2)
    return tables_dir


def test_waiting_line_becomes_overdue_when_other_lines_advance_event_time(
    spark, output
):
    tracker = DispatchTracker(spark, output)
    in_transit = {"request_status": "Dispatched & In Transit"}
    tracker.apply(
        updates(spark, update(1, 1, 1, **in_transit), update(2, 8, 2, **in_transit))
    )
    assert values(tracker.outcomes.read(), "outcome") == ["waiting", "waiting"]
    tracker.apply(updates(spark, update(3, 9, 3, removed=True)))
    assert values(tracker.outcomes.read(), "row_seq", "outcome") == [
        (1, "overdue"),
        (2, "waiting"),
    ]
