"""Holds that block a day's messages from being sent.

Any operation that could invalidate a draft places a hold before it starts and releases it on
success. A job that fails at any step therefore leaves the messages on hold and needs no cleanup.
"""

import uuid
from datetime import date

from pyspark.sql import SparkSession

from tallyline.schema import Axis
from tallyline.storage import Location

_PASSED = "passed"


class Hold:
    """A hold that takes effect on construction."""

    def __init__(self, state_file: Location):
        self._record = state_file
        self._ticket = uuid.uuid4().hex
        state_file.write_text(self._ticket)

    def lift(self) -> None:
        """Mark the check as passed, unless a newer hold has made this result stale."""
        if self._record.read_text() == self._ticket:
            self._record.write_text(f"{self._ticket} {_PASSED}")


class HoldStore:
    """Stores one state file per day, axis and check under ``holds``.

    A day is on hold until all of its checks have passed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = f"{base_dir}/holds"

    def place(self, day: date, axis: Axis, check: str) -> Hold:
        """Put the day's messages on hold until `check` passes."""
        return Hold(Location(self._spark, f"{self._folder}/{day}/{axis.name}_{check}"))

    def void_checks(self, day: date, axis: Axis) -> None:
        """Invalidate the day's checks for `axis`, as the files they checked are being replaced."""
        for path in Location(self._spark, f"{self._folder}/{day}/{axis.name}_*").glob():
            Hold(Location(self._spark, path))

    def records(self, day: date) -> dict[str, str]:
        """Return each check's state. Two results match only if no hold was placed in between."""
        paths = Location(self._spark, f"{self._folder}/{day}/*").glob()
        return {
            path.rpartition("/")[2]: Location(self._spark, path).read_text()
            for path in paths
        }

    def pending(self, day: date) -> list[str]:
        """Return the checks that must still pass before the day's messages can be sent."""
        states = self.records(day)
        return sorted(check for check in states if not states[check].endswith(_PASSED))
