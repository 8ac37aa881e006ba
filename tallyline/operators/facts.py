"""Aggregate tracker lines into facts at the summary grain: one record per request and owner."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.functions.funnel import STANDARD_VOCABULARY, Vocabulary, normalize_reason
from tallyline.functions.sql import exprs, first_non_null, named_exprs
from tallyline.operators.groups import SkewAwareGroups
from tallyline.operators.rules import (
    DecisionTable,
    status_set_agg,
    with_normalized_status,
)

FACT_KEYS = ["request_id", "zone_code", "area_code"]
AREA_KEYS = ["zone_code", "area_code", "area_manager"]
FACT_VALUES = (
    "zone_name",
    "zone_email",
    "area_manager",
    "area_email",
    "area_hq",
    "rep_hq",
    "rep_email",
    "created_by",
    "customer_code",
    "rto_reason",
)


def with_reason_category(
    lines: DataFrame, terms: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Add a `reason` category to avoid shuffling long free text when counting return reasons."""
    return lines.withColumns(named_exprs(reason=normalize_reason(terms=terms)))


def first_non_null_aggs(value_columns: Sequence[str]) -> list[str]:
    """Return SQL aggregates for each column's first non-null by `row_seq`, keeping its name."""
    return [f"{first_non_null(name)} AS {name}" for name in value_columns]


def first_values(
    lines: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the first non-null value of each column by `row_seq`.

    Columns are resolved independently. Lines with a null in any key column are dropped.
    """
    valid_lines = lines.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return valid_lines.groupBy(*keys).agg(*exprs(*first_non_null_aggs(value_columns)))


def request_facts(
    lines: DataFrame, value_columns: Sequence[str] = FACT_VALUES
) -> DataFrame:
    """Return one record per request, zone and area. A request in two areas yields two records."""
    return first_values(lines, FACT_KEYS, value_columns)


def resolve_request_facts(
    lines: DataFrame,
    decision_table: DecisionTable,
    value_columns: Sequence[str] = FACT_VALUES,
) -> DataFrame:
    """Return `request_facts` with a `final_status` resolved from the request's lines in all zones.

    Unless `request_id` has hot keys, the facts and their status share a single shuffle.
    """
    owner_keys = FACT_KEYS[1:]
    request_groups = SkewAwareGroups(lines, ["request_id"], owner_keys)
    if request_groups.has_hot_keys:
        return request_groups.join(
            request_facts(lines, value_columns), decision_table.resolve(lines)
        )
    partitioned_lines = lines.filter("request_id IS NOT NULL").repartition("request_id")
    partials = aggregate_request_partials(
        partitioned_lines, owner_keys, *first_non_null_aggs(value_columns)
    )
    return decision_table.settle(partials, request_groups).dropna(subset=owner_keys)


def aggregate_request_partials(
    lines: DataFrame, owner_keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute `statuses` and the given `aggregates` for each request and owner.

    Null keys are kept so that `resolve_request_partials` can resolve requests from this smaller
    table alone.
    """
    grouped_lines = with_normalized_status(lines).groupBy("request_id", *owner_keys)
    return grouped_lines.agg(*exprs(status_set_agg(), *aggregates))


def resolve_request_partials(
    partials: DataFrame,
    decision_table: DecisionTable,
    owner_keys: Sequence[str],
    source_df: DataFrame,
) -> DataFrame:
    """Add `final_status` to the output of `aggregate_request_partials`, dropping null request IDs.

    Hot keys are detected in `source_df`: pass the partials if they are materialised, or their
    source lines otherwise.
    """
    request_groups = SkewAwareGroups(source_df, ["request_id"], owner_keys)
    return decision_table.settle(
        partials.filter("request_id IS NOT NULL"), request_groups
    )


def filter_facts_with_manager(facts: DataFrame) -> DataFrame:
    """Keep facts that have an area manager, which summary rows require."""
    return facts.filter("area_manager IS NOT NULL")
