"""Build the zone board: summary totals, backlog and transit times for each zone."""

from pyspark.sql import DataFrame

from tallyline.functions.funnel import (
    OPEN_STAGES,
    SUMMARY_COUNTS,
    ReasonPolicy,
    Vocabulary,
    funnel_counts,
    reason_counts,
)
from tallyline.functions.sql import exprs, literals
from tallyline.operators.cleaning import conform_tracker
from tallyline.operators.facts import (
    AREA_KEYS,
    FACT_KEYS,
    filter_facts_with_manager,
    resolve_request_facts,
    with_reason_category,
)
from tallyline.operators.rules import DecisionTable
from tallyline.operators.summaries import FUNNEL_VALUES
from tallyline.operators.timeline import TIMELINE_COLUMNS, request_timeline
from tallyline.settings import Settings

BOARD_COLUMNS = (
    *(*FACT_KEYS, *FUNNEL_VALUES, "request_status", "rto_reason"),
    *("request_date", "dispatch_date", "delivery_date"),
)


def build_board_records(
    lines: DataFrame, decision_table: DecisionTable, settings: Settings
) -> DataFrame:
    """Union each request's per-area facts with a timeline row (with `stage`) for its first zone."""
    categorized_lines = with_reason_category(lines, settings.terms)
    facts = resolve_request_facts(
        categorized_lines, decision_table, (*FUNNEL_VALUES, "reason")
    )
    timeline = request_timeline(
        conform_tracker(lines, (), TIMELINE_COLUMNS), decision_table, settings
    )
    service_records = timeline.select(
        "request_id", "zone_code", "stage", "raised_on", "transit_days"
    )
    return filter_facts_with_manager(facts).unionByName(
        service_records.dropna(subset="zone_code"), allowMissingColumns=True
    )


def zone_board(records: DataFrame, terms: Vocabulary) -> DataFrame:
    """Return one row of metrics for each zone that has a summary.

    Funnel counts are computed per area and then summed, matching the summary's total row.
    """
    count_exprs = exprs(
        *funnel_counts(terms=terms), *reason_counts(ReasonPolicy.GATED, terms)
    )
    area_counts = (
        filter_facts_with_manager(records).groupBy(*AREA_KEYS).agg(*count_exprs)
    )
    zone_totals = area_counts.groupBy("zone_code").agg(
        *exprs(*(f"sum({c}) AS {c}" for c in SUMMARY_COUNTS))
    )
    is_open = f"stage IN ({literals(OPEN_STAGES)})"
    service_metrics = records.groupBy("zone_code").agg(
        *exprs(
            f"count_if({is_open}) AS open_requests",
            f"min(raised_on) FILTER (WHERE {is_open}) AS oldest_open_on",
            "count(transit_days) AS timed_requests",
            "avg(transit_days) AS mean_transit_days",
        )
    )
    return zone_totals.join(service_metrics, "zone_code")
