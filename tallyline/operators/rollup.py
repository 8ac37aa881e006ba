"""Roll up the funnel to every hierarchy level, with distinct request and customer counts."""

from pyspark.sql import DataFrame

from tallyline.functions.funnel import ALL_STAGES, count_by_stage, status_to_stage
from tallyline.functions.sql import exprs, literals
from tallyline.operators.facts import resolve_request_facts
from tallyline.operators.groups import SkewAwareGroups, lag
from tallyline.operators.rules import DecisionTable

# Levels from top to bottom. The level at depth n is identified by the first n hierarchy keys.
HIERARCHY_LEVELS = ("company", "zone", "area", "rep")
_HIERARCHY_KEYS = ["zone_code", "area_code", "rep_email"]

# Maps each distinct-count metric to its source column.
_DISTINCT_COUNT_COLUMNS = {
    "requests": "request_id",
    "unique_reps": "rep_email",
    "unique_customers": "customer_code",
}


def hierarchy_rollup(lines: DataFrame, decision_table: DecisionTable) -> DataFrame:
    """Count distinct requests by stage, reps and customers at rep, area, zone and company level.

    Sorting a member's hierarchy paths gives the highest level at which each path differs from the
    previous one. The path counts once at that level and every level below it, which turns forty
    distinct counts into plain sums.
    """
    facts = resolve_request_facts(lines, decision_table, ["rep_email", "customer_code"])
    stage_expr = f"IF(kind = 'requests', {status_to_stage()}, NULL) AS stage"
    paths = SkewAwareGroups(
        _explode_members(lines), ["member", "kind"], _HIERARCHY_KEYS
    ).with_columns(
        _explode_members(facts)
        .selectExpr("member", "kind", *_HIERARCHY_KEYS, stage_expr)
        .distinct(),
        zone_before=lag("zone_code"),
        area_before=lag("area_code"),
    )
    start_depth_expr = """CASE WHEN zone_before IS NULL THEN 0 WHEN zone_before <> zone_code THEN 1
        WHEN area_before <> area_code THEN 2 ELSE 3 END AS new_from"""
    count_exprs = (
        f"count_if(kind = '{kind}') AS {kind}" for kind in _DISTINCT_COUNT_COLUMNS
    )
    metric_columns = (*_DISTINCT_COUNT_COLUMNS, *ALL_STAGES)
    partial_counts = (
        paths.selectExpr("*", start_depth_expr)
        .groupBy(*_HIERARCHY_KEYS, "new_from")
        .agg(*exprs(*count_exprs, *count_by_stage()))
        .selectExpr(
            "*", f"explode(sequence(new_from, {len(_HIERARCHY_KEYS)})) AS depth"
        )
        .selectExpr(
            f"elt(depth + 1, {literals(HIERARCHY_LEVELS)}) AS tier",
            *(
                f"IF(depth > {index}, {key}, NULL) AS {key}"
                for index, key in enumerate(_HIERARCHY_KEYS)
            ),
            *metric_columns,
        )
    )
    # Always emit a company row, even when the input is empty.
    company_row = lines.sparkSession.sql(f"SELECT '{HIERARCHY_LEVELS[0]}' AS tier")
    grouped = partial_counts.unionByName(company_row, allowMissingColumns=True).groupBy(
        "tier", *_HIERARCHY_KEYS
    )
    return grouped.agg(
        *exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in metric_columns))
    )


def _explode_members(df: DataFrame) -> DataFrame:
    """Unpivot the request, rep and customer columns into `kind` and `member`, dropping nulls."""
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    unpivoted = df.selectExpr(
        "*", f"stack({len(_DISTINCT_COUNT_COLUMNS)}, {stack_args}) AS (kind, member)"
    )
    return unpivoted.filter("member IS NOT NULL")
