"""Holds block the export of messages whose files have not been validated."""

from datetime import date

import pytest

from tallyline.errors import JobError
from tallyline.jobs import mail
from tallyline.schema import DIVISION, ZONE
from tallyline.stores.holds import Hold, HoldStore
from tests.builders import RUN_AT, make_tracker

DAY = RUN_AT.date()


def simulate_cluster_failure(*_, **__):
    raise OSError("no executors left")


def is_export_blocked(spark, output: str, run_at=RUN_AT) -> bool:
    with pytest.raises(JobError, match="on hold"):
        mail.run_draft_export(spark, output, run_at)
    return True


def test_hold_is_released_only_by_check_that_placed_it(spark, output):
    store = HoldStore(spark, output)
    store.place(DAY, ZONE, "first")
    store.place(DAY, ZONE, "second").lift()
    assert store.pending(DAY) == ["Zone_first"] and not store.pending(date(2026, 7, 2))
    store.place(DAY, ZONE, "first").lift()
    assert not store.pending(DAY)


def test_check_started_before_file_overwrite_cannot_release_hold(spark, output):
    store = HoldStore(spark, output)
    active_holds: list[Hold] = [
        store.place(DAY, axis, "gate") for axis in (ZONE, DIVISION)
    ]
    store.void_checks(DAY, ZONE)
    for hold in active_holds:
        hold.lift()
    assert store.pending(DAY) == ["Zone_gate"]
