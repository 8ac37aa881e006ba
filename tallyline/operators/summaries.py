"""Aggregate the fulfilment funnel and return reasons by area, zone and division."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyline.functions.funnel import (
    REASON_COUNTS,
    STANDARD_VOCABULARY,
    SUMMARY_COUNTS,
    ReasonPolicy,
    Vocabulary,
    area_label,
    funnel_counts,
    in_stages,
    reason_counts,
    excess_reason_count,
)
from tallyline.functions.naming import SUMMARY
from tallyline.functions.sql import exprs, first_non_null
from tallyline.operators.cleaning import filter_valid_lines, with_rep_key
from tallyline.operators.directories import mode_by_key
from tallyline.operators.facts import (
    AREA_KEYS,
    FACT_KEYS,
    first_non_null_aggs,
    filter_facts_with_manager,
    aggregate_request_partials,
    resolve_request_facts,
    resolve_request_partials,
    with_reason_category,
)
from tallyline.operators.groups import SkewAwareGroups, row_number, group_aggregate
from tallyline.operators.rules import DecisionTable
from tallyline.schema import DIVISION, ZONE
from tallyline.storage import materialize

TOTAL_LABEL = "Total"
FUNNEL_VALUES = ("area_manager", "rep_email", "customer_code")
ZONE_SUMMARY_SCHEMA = (
    "zone_code string, row_no bigint, is_total boolean, area_code string, area_label string,"
    f" area_manager string, {' bigint, '.join(SUMMARY_COUNTS)} bigint, file_name string"
)

_SUMMARY_VALUES = (
    "zone_name",
    "area_manager",
    "area_hq",
    "rep_hq",
    "customer_code",
    "rep_key",
    "reason",
)


def summary_facts(
    lines: DataFrame, decision_table: DecisionTable, by_creator: bool = False
) -> DataFrame:
    """Return the resolved facts needed for a zone summary, including `rep_key` and `reason`."""
    enriched = with_reason_category(with_rep_key(lines, by_creator))
    return resolve_request_facts(enriched, decision_table, _SUMMARY_VALUES)


def summary_partials(
    lines: DataFrame,
    decision_table: DecisionTable,
    by_creator: bool,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Like `summary_facts`, but scan the lines once and keep rows without a zone or area."""
    enriched = with_reason_category(with_rep_key(lines, by_creator), vocabulary)
    owner_keys = FACT_KEYS[1:]
    partials = aggregate_request_partials(
        enriched, owner_keys, *first_non_null_aggs(_SUMMARY_VALUES)
    )
    return resolve_request_partials(partials, decision_table, owner_keys, lines)


def area_funnel(
    facts: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Compute reach and stage counts per area. Requests without a stage still count as raised."""
    return (
        filter_facts_with_manager(facts)
        .groupBy(*AREA_KEYS)
        .agg(*exprs(*funnel_counts(terms=vocabulary)))
    )


def area_return_reasons(facts: DataFrame) -> DataFrame:
    """Count return reasons per area under every policy in a single pass over `summary_facts`."""
    policy_structs = (
        f"struct('{policy}' AS policy, {', '.join(reason_counts(policy))})"
        for policy in ReasonPolicy
    )
    count_exprs = exprs(
        f"count_if({in_stages(['rto'])}) AS rto",
        f"array({', '.join(policy_structs)}) AS per",
    )
    areas = filter_facts_with_manager(facts).groupBy(*AREA_KEYS).agg(*count_exprs)
    return areas.selectExpr(*AREA_KEYS, "rto", "inline(per)").selectExpr(
        *AREA_KEYS,
        "policy",
        "rto",
        *REASON_COUNTS,
        f"{excess_reason_count()} AS reason_gap",
    )


def area_summary(
    facts: DataFrame,
    policy: ReasonPolicy = ReasonPolicy.GATED,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
) -> DataFrame:
    """Build the labelled area rows of all zone summaries from materialized `summary_facts`.

    Labels are aggregated separately because their string values would force the distinct counts
    to use sort aggregation instead of hash aggregation.
    """
    by_area = filter_facts_with_manager(facts).groupBy(*AREA_KEYS)
    label_expr = area_label(
        first_non_null("area_hq", "request_id"), first_non_null("rep_hq", "request_id")
    )
    counts = by_area.agg(
        *exprs(
            *funnel_counts("rep_key", vocabulary), *reason_counts(policy, vocabulary)
        )
    )
    return by_area.agg(*exprs(f"{label_expr} AS area_label")).join(counts, AREA_KEYS)


def zone_summary(areas: DataFrame, facts: DataFrame, run_at: datetime) -> DataFrame:
    """Build each zone's report: numbered `area_summary` rows, a total row and the file name.

    The total sums the area rows, so a customer served by two areas is counted twice.
    """
    areas = areas.selectExpr("*", "false AS is_total")
    zone_sums = areas.groupBy("zone_code").agg(
        *exprs(*(f"sum({c}) AS {c}" for c in SUMMARY_COUNTS))
    )
    total_rows = zone_sums.join(
        mode_by_key(facts, ["zone_code"], ["zone_name"]), "zone_code"
    ).selectExpr(
        "* EXCEPT (zone_name)",
        "true AS is_total",
        f"'{TOTAL_LABEL}' AS area_manager",
        f"{SUMMARY.file_name(ZONE, 'zone_name', run_at)} AS zone_file",
    )
    zone_groups = SkewAwareGroups(
        areas, ["zone_code"], ["is_total", "area_code", "area_manager"]
    )
    report_rows = zone_groups.with_columns(
        areas.unionByName(total_rows, allowMissingColumns=True),
        row_no=row_number(),
        file_name=group_aggregate("min", "zone_file"),
    )
    label_columns = (
        "zone_code",
        "row_no",
        "is_total",
        "area_code",
        "area_label",
        "area_manager",
    )
    return report_rows.selectExpr(*label_columns, *SUMMARY_COUNTS, "file_name")


def division_summary(
    lines: DataFrame,
    decision_table: DecisionTable,
    run_at: datetime,
    policy: ReasonPolicy = ReasonPolicy.GATED,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
) -> DataFrame:
    """Return each division's counts and file name. A request spanning areas is counted once."""
    owner_keys = ["division_code"]
    name_columns = ("affiliate", "division_name")
    per_request = aggregate_request_partials(
        with_reason_category(filter_valid_lines(lines, DIVISION), vocabulary),
        owner_keys,
        *first_non_null_aggs(["rep_email", "customer_code", "reason"]),
        *(
            f"min(IF({name} IS NULL, NULL, struct(row_seq, {name}))) AS {name}"
            for name in name_columns
        ),
    )
    partials = materialize(per_request)
    count_exprs = exprs(
        *funnel_counts(terms=vocabulary), *reason_counts(policy, vocabulary)
    )
    counts = (
        resolve_request_partials(partials, decision_table, owner_keys, partials)
        .groupBy(owner_keys)
        .agg(*count_exprs)
    )
    divisions = partials.groupBy(owner_keys).agg(
        *exprs(*(f"min({c}).{c} AS {c}" for c in name_columns))
    )
    return divisions.join(counts, "division_code", "left").selectExpr(
        *divisions.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in SUMMARY_COUNTS),
        f"{SUMMARY.file_name(DIVISION, 'division_name', run_at)} AS file_name",
    )
