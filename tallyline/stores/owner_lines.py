"""Resolved tracker lines, partitioned by owner for lookups without a full table scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.sql import literals, named_exprs
from tallyline.operators.cleaning import conform_tracker
from tallyline.operators.extracts import (
    OWNER_KINDS,
    SLICED_COLUMNS,
    chosen_owners,
    lines_by_owner,
)
from tallyline.operators.rules import DecisionTable
from tallyline.storage import temporary_table
from tallyline.stores.bucketed_table import BucketedTable
from tallyline.stores.live import LiveTable

# Live tables are keyed by request, so a line with a null request_id gets its own surrogate key.
_ENCODED_REQUEST_ID_EXPR = "coalesce('R' || request_id, 'L' || row_seq)"
_DECODED_REQUEST_ID_EXPR = (
    "IF(startswith(request_id, 'R'), substr(request_id, 2), NULL)"
)

_OWNER_COLUMN_EXPRS = {
    "owner_kind": "substring_index(owner, ':', 1)",
    "owner_code": "substr(owner, instr(owner, ':') + 1)",
}


class OwnerLines:
    """Stores each line under its zone, area and division, partitioned and sorted by owner."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.table = BucketedTable(
            spark, f"{base_dir}/owner_lines", "owner", derived=_OWNER_COLUMN_EXPRS
        )

    def store(self, lines: DataFrame, rules: DecisionTable) -> None:
        """Resolve and write all lines. Readers see the previous version until the write commits."""
        self.table.write(
            _explode_by_owner(rules.attach_in_place(lines, lines)), lines.count()
        )

    def slice(
        self,
        zones: Sequence[str] = (),
        areas: Sequence[str] = (),
        divisions: Sequence[str] = (),
    ) -> DataFrame:
        """Return the same rows as `owner_slice`, using partition pruning and no shuffle."""
        selected = chosen_owners(zones, areas, divisions)
        owners = literals(
            f"{kind}:{code}" for kind, codes in selected.items() for code in codes
        )
        keys = self._spark.sql(f"SELECT explode(array({owners})) AS owner")
        return self.table.buckets_of(keys).filter(f"owner IN ({owners})").drop("owner")


class IncrementalOwnerLines(LiveTable):
    """Maintains an `OwnerLines` table incrementally, so that slices reflect the latest updates.

    A status change in one zone propagates to the request's lines under all other owners. Only
    the partitions of owners with a changed row are rewritten, and in-progress reads keep seeing
    the version they started with.
    """

    columns = (*SLICED_COLUMNS, *(f"{kind}_code" for kind in OWNER_KINDS))
    _result_name = "owner_lines"
    _result_key = "owner"
    _result_derived = _OWNER_COLUMN_EXPRS

    def start(self, lines: DataFrame) -> None:
        """Run the initial load of lines by owner, unless the table already exists."""
        lines = conform_tracker(lines, self.columns)
        super().start(
            lines.withColumns(named_exprs(request_id=_ENCODED_REQUEST_ID_EXPR))
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply updates to the stored lines. Duplicate and stale updates are ignored."""
        super().apply(
            updates.withColumns(named_exprs(request_id=_ENCODED_REQUEST_ID_EXPR))
        )

    def _build(self, lines: DataFrame, line_count: int) -> None:
        lines = _decode_request_ids(lines)
        self.result.write(
            _explode_by_owner(self._rules.attach_in_place(lines, lines)), line_count
        )

    def _refresh(self, before: DataFrame, after: DataFrame, version: int) -> None:
        old = self._resolved(before)
        new = self._resolved(after)
        deltas = old.selectExpr("*", "-1 AS gain").unionByName(
            new.selectExpr("*", "1 AS gain")
        )
        # Co-locate a line's old and new rows before exploding by owner, so they shuffle only once.
        owner_deltas = _explode_by_owner(deltas.repartition("row_seq"), "gain")
        columns = owner_deltas.drop("gain").columns
        net_deltas = owner_deltas.groupBy(columns).sum("gain").toDF(*columns, "gain")
        with temporary_table(net_deltas.filter("gain <> 0")) as changes:
            self.result.replace(
                changes.select("owner", "row_seq"), changes.filter("gain > 0")
            )

    def _resolved(self, encoded_lines: DataFrame) -> DataFrame:
        lines = _decode_request_ids(encoded_lines)
        return self._rules.attach(lines, lines)


def _decode_request_ids(encoded_lines: DataFrame) -> DataFrame:
    return encoded_lines.withColumns(named_exprs(request_id=_DECODED_REQUEST_ID_EXPR))


def _explode_by_owner(resolved_lines: DataFrame, *extra_columns: str) -> DataFrame:
    exploded = lines_by_owner(
        resolved_lines, dict.fromkeys(OWNER_KINDS, "true"), *extra_columns
    )
    return exploded.selectExpr("*", "owner_kind || ':' || owner_code AS owner")
