"""Persistent store for the outcome of each dispatched line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.dispatches import DEADLINE, dispatch_outcomes, status_events
from tallyline.storage import temporary_table, write_table
from tallyline.stores.bucketed_table import BucketedTable


class DispatchTracker:
    """Maintains the `outcomes` table incrementally.

    Events are retained because a late-arriving event can change when a line was dispatched.
    Each version also has two small unbucketed tables: its batch of new events, with the `clock`
    (the maximum event time so far), and the waiting lines, so they can expire without a full scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._events = BucketedTable(spark, f"{base_dir}/events", "row_seq")
        self.outcomes = BucketedTable(spark, f"{base_dir}/outcomes", "row_seq")

    def apply(self, updates: DataFrame) -> None:
        """Recompute outcomes for lines that have new updates or a newly expired deadline."""
        self._store_new(status_events(updates))
        for version in range(self.outcomes.version + 1, self._events.version + 1):
            self._refresh(version)

    def _store_new(self, events: DataFrame) -> None:
        version = self._events.version + 1
        previous_clock = F.lit(None)
        if version:
            existing_events = self._events.buckets_of(events)
            events = events.join(existing_events, "update_id", "left_anti")
            previous_clock = (
                self._read("batches", version - 1).select("clock").limit(1).scalar()
            )
        with temporary_table(events) as new_events:
            clock = F.greatest(
                previous_clock, new_events.selectExpr("max(changed_at)").scalar()
            )
            write_table(
                new_events.withColumn("clock", clock),
                self._folder,
                f"batches/{version}",
            )
            if not version:
                self._events.write(new_events, new_events.count())
            elif not new_events.isEmpty():
                self._events.replace(
                    new_events.select("row_seq", "update_id"), new_events
                )

    def _refresh(self, version: int) -> None:
        events = self._read("batches", version)
        clock = events.selectExpr("max(clock)").scalar()
        if version:
            previous_waiting = self._read("waiting", version - 1)
            expired = previous_waiting.filter(clock > F.expr(DEADLINE))
            keys = events.select("row_seq").union(expired.select("row_seq")).distinct()
            events = self._events.matching(keys, ["update_id"], version)
        with temporary_table(dispatch_outcomes(events, clock)) as new_outcomes:
            waiting = new_outcomes.filter("outcome = 'waiting'")
            if version:
                waiting = waiting.unionByName(
                    previous_waiting.join(keys, "row_seq", "left_anti")
                )
            write_table(waiting, self._folder, f"waiting/{version}")
            if version:
                self.outcomes.replace(new_outcomes.select("row_seq"), new_outcomes)
            else:
                self.outcomes.write(new_outcomes, new_outcomes.count())

    def _read(self, table: str, version: int) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{table}/{version}")
