"""Storage for draft messages and the mail log. This module does not send mail."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.sql import literal
from tallyline.operators.messages import MESSAGE_COLUMNS
from tallyline.schema import Axis
from tallyline.storage import Location, write_table
from tallyline.stores.holds import HoldStore

_DRAFTS_CHECK = "drafts"
_OWNER_KEY = ["axis", "owner_code"]
_LOG_COLUMNS = ("axis", "owner_code", "owner_name", "to_list", "cc_list", "bcc_list")
_RECIPIENTS_EXPR = "struct(axis, owner_code, to_list, cc_list, bcc_list) AS addressed"
_MESSAGE_TYPES = {
    **dict.fromkeys(MESSAGE_COLUMNS, "string"),
    "attachment_paths": "array<string>",
    "run_date": "date",
}
_MESSAGE_SCHEMA = ", ".join(map(" ".join, _MESSAGE_TYPES.items()))
_LOG_SCHEMA = (
    ", ".join(f"{name} string" for name in _LOG_COLUMNS)
    + ", logged_at timestamp_ntz, log_path string, line_no bigint, log_date date"
)


class Outbox:
    """Manages the ``outbox`` and ``mail_log`` Parquet tables, both partitioned by date.

    Appends skip existing rows, so every step is idempotent. The `holds` are stored separately
    from the drafts, so writing drafts never releases another check's hold.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._outbox = f"{base_dir}/outbox"
        self._log = f"{base_dir}/mail_log"
        self.holds = HoldStore(spark, base_dir)
        for path in (self._outbox, self._log):
            Location(spark, path).make_folder()

    def messages(self, day: date) -> DataFrame:
        """Return the drafts for `day`. Senders must skip those flagged `on_hold`."""
        drafts = self._spark.read.schema(_MESSAGE_SCHEMA).parquet(self._outbox)
        on_hold_expr = f"{bool(self.holds.pending(day))} AS on_hold"
        return drafts.filter(f"run_date = DATE '{day}'").selectExpr("*", on_hold_expr)

    def log(self) -> DataFrame:
        """Return all log entries. Those imported from text logs have a `log_path` and `line_no`."""
        return self._spark.read.schema(_LOG_SCHEMA).parquet(self._log)

    def not_logged(self, messages: DataFrame, day: date) -> DataFrame:
        """Return the messages whose owner has no log entry on `day`."""
        logged = (
            self.log().filter(f"log_date = DATE '{day}'").select(*_OWNER_KEY).distinct()
        )
        return messages.join(logged, _OWNER_KEY, "left_anti")

    def replace(self, messages: DataFrame, axis: Axis, run_at: datetime) -> None:
        """Overwrite the day's drafts for `axis` and log those with recipients not yet logged."""
        hold = self.holds.place(run_at.date(), axis, _DRAFTS_CHECK)
        drafts = messages.selectExpr(*MESSAGE_COLUMNS).drop("axis")
        stored = write_table(
            drafts, self._outbox, f"run_date={run_at.date()}/axis={axis.name}"
        )
        self._append_to_log(stored.selectExpr("*", f"'{axis.name}' AS axis"), run_at)
        hold.lift()

    def add(self, messages: DataFrame, run_at: datetime) -> None:
        """Append and log drafts for owners that have no draft on the run date."""
        drafts = messages.join(self.messages(run_at.date()), _OWNER_KEY, "left_anti")
        dated_drafts = drafts.selectExpr(
            *MESSAGE_COLUMNS, f"DATE '{run_at.date()}' AS run_date"
        )
        dated_drafts.write.parquet(
            self._outbox, mode="append", partitionBy=["run_date", "axis"]
        )
        self._append_to_log(messages, run_at)

    def take_over(self, entries: DataFrame) -> None:
        """Import entries parsed from text logs, skipping lines that were already imported."""
        new_entries = entries.join(self.log(), ["log_path", "line_no"], "left_anti")
        self._append(
            new_entries.selectExpr(*_LOG_COLUMNS, "logged_at", "log_path", "line_no")
        )

    def _append_to_log(self, messages: DataFrame, run_at: datetime) -> None:
        logged = (
            self.log()
            .filter(f"log_date = DATE '{run_at.date()}'")
            .selectExpr(_RECIPIENTS_EXPR)
        )
        unlogged = messages.selectExpr("*", _RECIPIENTS_EXPR).join(
            logged, "addressed", "left_anti"
        )
        self._append(
            unlogged.selectExpr(
                *_LOG_COLUMNS,
                f"TIMESTAMP_NTZ '{run_at}' AS logged_at",
                "string(NULL) AS log_path",
                "bigint(NULL) AS line_no",
            )
        )

    def _append(self, entries: DataFrame) -> None:
        dated_entries = entries.selectExpr("*", "date(logged_at) AS log_date")
        dated_entries.write.parquet(self._log, mode="append", partitionBy=["log_date"])


def hold_before_replacing(
    spark: SparkSession, base_dir: str, axis: Axis, run_dir: str, run_date: date
) -> None:
    """Hold each day whose drafts reference reports in `run_dir` until its drafts are regenerated.

    Also invalidates the checks for those days and for `run_date`, so they must pass again.
    """
    holds = HoldStore(spark, base_dir)
    affected_days = set()
    if Location(spark, f"{base_dir}/outbox").exists():
        drafts = spark.read.schema(_MESSAGE_SCHEMA).parquet(f"{base_dir}/outbox")
        predicate = f"contains(concat_ws(' ', summary_path, attachment_path), {literal(run_dir)})"
        affected_days = {
            day
            for (day,) in drafts.filter(predicate)
            .select("run_date")
            .distinct()
            .collect()
        }
    for day in affected_days:
        holds.place(day, axis, _DRAFTS_CHECK)
    for day in affected_days | {run_date}:
        holds.void_checks(day, axis)
