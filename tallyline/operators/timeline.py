"""Request-level timeline and the service quality metrics derived from it."""

from datetime import date

from pyspark.sql import DataFrame

from tallyline.functions.dates import month_start
from tallyline.functions.funnel import (
    CLOSED_STAGES,
    DISPATCHED_STAGES,
    OPEN_STAGES,
    count_by_stage,
    status_to_stage,
)
from tallyline.functions.sql import exprs, literals, named_exprs
from tallyline.functions.text import is_blank, strip
from tallyline.operators.cleaning import with_parsed_dates
from tallyline.operators.groups import SkewAwareGroups, running_sum
from tallyline.operators.rankings import duration_percentiles
from tallyline.operators.rules import DecisionTable
from tallyline.schema import DATE_COLUMNS
from tallyline.settings import DEFAULT_SETTINGS, Settings
from tallyline.storage import materialize

# Aging buckets for open requests, in days.
AGE_BUCKETS = {
    "days_0_7": "age BETWEEN 0 AND 7",
    "days_8_30": "age BETWEEN 8 AND 30",
    "days_31_90": "age BETWEEN 31 AND 90",
    "days_over_90": "age > 90",
    "age_unknown": "age IS NULL",
}

_OWNER_COLUMNS = ("division_code", "zone_code", "area_code", "customer_code")
TIMELINE_COLUMNS = (
    "request_id",
    "request_status",
    *_OWNER_COLUMNS,
    "transporter",
    *DATE_COLUMNS,
)


def request_timeline(
    lines: DataFrame, rules: DecisionTable, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per request with its owners, carrier, milestones, stage and transit days."""
    text_columns = (*_OWNER_COLUMNS, "transporter")
    requests = rules.resolve(
        with_parsed_dates(lines, settings.date_shapes),
        *(
            f"min_by({name}, IF({is_blank(name)}, NULL, row_seq)) AS {name}"
            for name in text_columns
        ),
        "min(request_date) AS raised_on",
        "max(invoice_date) AS invoiced_on",
        "max(dispatch_date) AS dispatched_on",
        "max(delivery_date) AS delivered_on",
    )
    has_transit_time = "stage = 'delivered' AND delivered_on >= dispatched_on"
    trimmed = {name: strip(name) for name in _OWNER_COLUMNS}
    carrier = f"lower({strip('transporter')})"
    stage = status_to_stage(terms=settings.terms)
    return requests.withColumns(
        named_exprs(**trimmed, transporter=carrier, stage=stage)
    ).selectExpr(
        "*",
        f"IF({has_transit_time}, datediff(delivered_on, dispatched_on), NULL) AS transit_days",
    )


def monthly_division_funnel(timeline: DataFrame) -> DataFrame:
    """Aggregate funnel counts and return rate by division and request month."""
    valid_requests = timeline.filter(
        "division_code IS NOT NULL AND raised_on IS NOT NULL"
    )
    monthly_counts = (
        valid_requests.withColumns(named_exprs(month_start=month_start("raised_on")))
        .groupBy("division_code", "month_start")
        .agg(*exprs("count(*) AS requests", *count_by_stage()))
    )
    window = "OVER (PARTITION BY division_code ORDER BY month_start)"
    is_consecutive_month = f"lag(month_start) {window} = add_months(month_start, -1)"
    return monthly_counts.selectExpr(
        "*",
        f"try_divide(rto, {' + '.join(DISPATCHED_STAGES)}) AS return_rate",
        f"IF({is_consecutive_month}, lag(requests) {window}, 0) AS previous_requests",
        f"sum(requests) {window} AS requests_to_date",
    )


def transporter_scorecard(timeline: DataFrame) -> DataFrame:
    """Compute volume, return rate and transit time statistics for each carrier."""
    carrier_stats = duration_percentiles(
        timeline.filter(
            f"transporter IS NOT NULL AND stage IN ({literals(DISPATCHED_STAGES)})"
        ),
        ["transporter"],
        "transit_days",
        percents={"median_days": 50, "p90_days": 90},
        counts={stage: f"stage = '{stage}'" for stage in DISPATCHED_STAGES},
    )
    dispatched_expr = " + ".join(DISPATCHED_STAGES)
    return carrier_stats.selectExpr(
        "transporter",
        f"{dispatched_expr} AS dispatched",
        *DISPATCHED_STAGES,
        f"rto / ({dispatched_expr}) AS return_rate",
        "timed AS timed_requests",
        "mean_days",
        "median_days",
        "p90_days",
    )


def open_request_aging(timeline: DataFrame, as_of: date) -> DataFrame:
    """Count open requests per aging bucket and find the oldest, by zone and stage."""
    as_of_literal = f"DATE '{as_of.isoformat()}'"
    open_requests = timeline.filter(
        f"zone_code IS NOT NULL AND stage IN ({literals(OPEN_STAGES)})"
    )
    age_expr = (
        f"IF(raised_on <= {as_of_literal}, datediff({as_of_literal}, raised_on), NULL)"
    )
    oldest_id_expr = (
        "min_by(request_id, struct(-age, request_id)) FILTER (WHERE age IS NOT NULL)"
    )
    grouped = open_requests.withColumns(named_exprs(age=age_expr)).groupBy(
        "zone_code", "stage"
    )
    return grouped.agg(
        *exprs(
            "count(*) AS open_requests",
            *(
                f"count_if({predicate}) AS {name}"
                for name, predicate in AGE_BUCKETS.items()
            ),
            "max(age) AS oldest_days",
            f"{oldest_id_expr} AS oldest_request_id",
        )
    )


def repeat_return_customers(timeline: DataFrame, min_returns: int = 2) -> DataFrame:
    """Compute return streaks and request counts for customers with at least `min_returns` returns.

    Streaks use gaps-and-islands grouping: each delivery starts a new `run`, so the returns within
    a run are consecutive.
    """
    valid_rows = timeline.filter(
        f"customer_code <> '0' AND stage IN ({literals(CLOSED_STAGES + OPEN_STAGES)})"
    )
    requests = materialize(
        valid_rows.selectExpr("customer_code", "raised_on", "request_id", "stage")
    )
    with_run_id = SkewAwareGroups(
        requests, ["customer_code"], ["raised_on", "request_id"]
    ).with_columns(requests, run=running_sum("int(stage = 'delivered')"))
    run_counts = with_run_id.groupBy("customer_code", "run").agg(
        *exprs("count(*) AS requests", *count_by_stage(CLOSED_STAGES))
    )
    customer_stats = run_counts.groupBy("customer_code").agg(
        *exprs(
            "sum(delivered + rto) AS closed_requests",
            "sum(rto) AS returned_requests",
            "max(rto) AS longest_streak",
            "max_by(rto, run) AS current_streak",
            "sum(requests - delivered - rto) AS open_requests",
        )
    )
    return customer_stats.filter(f"returned_requests >= {min_returns}")
