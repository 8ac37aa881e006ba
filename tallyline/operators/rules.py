"""Decision table that maps a request's set of line statuses to its final status."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.funnel import NO_RULE, normalize_status, status_set
from tallyline.functions.sql import exprs, literal, named_exprs, quote_identifier
from tallyline.operators.groups import SkewAwareGroups
from tallyline.operators.sieve import join_with_bloom_filter
from tallyline.schema import require_columns
from tallyline.storage import materialize

MAX_BROADCAST_CELLS = 1_000_000


def with_normalized_status(lines: DataFrame) -> DataFrame:
    """Add a normalized `status` column."""
    return lines.withColumns(named_exprs(status=normalize_status()))


def status_set_agg(condition: str = "true") -> str:
    """Return SQL that collects `status` into the sorted set `statuses` where `condition` holds."""
    return f"sort_array(collect_set(IF({condition}, status, NULL))) AS statuses"


def request_status_sets(lines: DataFrame, *aggregates: str) -> DataFrame:
    """Return one row per request with its sorted `statuses` and any additional aggregates."""
    by_request = with_normalized_status(lines.filter("request_id IS NOT NULL")).groupBy(
        "request_id"
    )
    return by_request.agg(*exprs(status_set_agg(), *aggregates))


class DecisionTable:
    """A compiled rule table of any size. Status sets must match exactly; the last match wins."""

    def __init__(self, rule_sets: DataFrame):
        """Initialize from rows of `rule_seq`, `statuses` (a `status_set`) and `final_answer`."""
        self.rule_sets = rule_sets

    @classmethod
    def from_rules(cls, rules: DataFrame) -> "DecisionTable":
        """Compile a table of `rule_seq`, `final_answer` and any number of status columns."""
        required = ("rule_seq", "final_answer")
        require_columns(rules, required, "the rule table")
        status_exprs = [
            f"string({quote_identifier(name)})"
            for name in rules.columns
            if name not in required
        ]
        statuses = status_set(
            f"CAST(array({', '.join(status_exprs)}) AS ARRAY<STRING>)"
        )
        return cls(
            rules.selectExpr("rule_seq", f"{statuses} AS statuses", "final_answer")
        )

    def fingerprint(self) -> str:
        """Return a short hash of the rules for change detection."""
        hash_expr = "hex(coalesce(bit_xor(xxhash64(to_json(struct(*)))), 0))"
        return self.rule_sets.selectExpr(hash_expr).first()[0]

    def decide(self, df: DataFrame) -> DataFrame:
        """Add `final_status` and the matched `rule_seq` to rows of `request_id` and `statuses`.

        Most requests share a few status sets, so the join is salted if the rules are too large to
        broadcast.
        """
        effective_rules = self.rule_sets.groupBy("statuses").agg(
            *exprs(
                "max(rule_seq) AS rule_seq",
                "max_by(final_answer, rule_seq) AS final_status",
            )
        )
        if self._cells <= MAX_BROADCAST_CELLS:
            joined = df.join(F.broadcast(effective_rules), "statuses", "left")
        else:
            joined = SkewAwareGroups(df, ["statuses"], ["request_id"]).join(
                df, effective_rules
            )
        # A rule's result can be null, so use `rule_seq` to detect whether a rule matched.
        final_status = f"IF(rule_seq IS NULL, {literal(NO_RULE)}, final_status)"
        return joined.withColumns(named_exprs(final_status=final_status))

    def resolve(self, lines: DataFrame, *aggregates: str) -> DataFrame:
        """Return one row per request with its `final_status` and any additional aggregates."""
        return self.decide(request_status_sets(lines, *aggregates)).drop(
            "statuses", "rule_seq"
        )

    def attach(
        self,
        df: DataFrame,
        lines: DataFrame,
        salt_columns: Sequence[str] = ("row_seq",),
    ) -> DataFrame:
        """Resolve each request's `final_status` from `lines` and join it to `df`.

        `salt_columns` must distinguish rows within a request. Rows without a request ID get a
        null status.
        """
        return SkewAwareGroups(lines, ["request_id"], salt_columns).join(
            df, self.resolve(lines)
        )

    def attach_in_place(self, line_subset: DataFrame, lines: DataFrame) -> DataFrame:
        """Like `attach` for a materialized subset of `lines`, shuffling only mixed-status requests.

        For all other requests, each line's own status is already the complete status set.
        """
        mixed_requests = materialize(
            request_status_sets(lines).filter("size(statuses) > 1")
        )
        joined = join_with_bloom_filter(
            line_subset, mixed_requests, "request_id", "left", ["row_seq"]
        )
        statuses = f"coalesce(statuses, array({normalize_status()}))"
        return self._final_statuses(joined.withColumns(named_exprs(statuses=statuses)))

    def settle(self, partials: DataFrame, request_groups: SkewAwareGroups) -> DataFrame:
        """Replace each partial aggregate's `statuses` with the whole request's `final_status`.

        If `request_groups` has no hot keys, a window merges the status sets in a single pass.
        """
        if request_groups.has_hot_keys:
            exploded = partials.selectExpr("request_id", "explode(statuses) AS status")
            status_sets = exploded.groupBy("request_id").agg(*exprs(status_set_agg()))
            merged = request_groups.join(partials.drop("statuses"), status_sets)
        else:
            all_statuses = (
                "flatten(collect_set(statuses) OVER (PARTITION BY request_id))"
            )
            merged = partials.withColumns(
                named_exprs(statuses=f"sort_array(array_distinct({all_statuses}))")
            )
        return self._final_statuses(merged)

    def _final_statuses(self, df: DataFrame) -> DataFrame:
        resolved = self.decide(df).drop("statuses", "rule_seq")
        return resolved.withColumns(
            named_exprs(final_status="IF(request_id IS NULL, NULL, final_status)")
        )

    @cached_property
    def _cells(self) -> int:
        return self.rule_sets.selectExpr("coalesce(sum(size(statuses)), 0)").first()[0]
