"""Estimate distinct customers per owner using mergeable monthly HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyline.functions.dates import DATE_FORMATS, month_start, parse_date
from tallyline.functions.sql import exprs
from tallyline.functions.text import strip

# 2^15 registers give a standard error near 0.6%. Low-cardinality sketches use far less space.
SKETCH_PRECISION = 15

_OWNER_KEYS = ["axis", "owner_code"]


def build_reach_sketches(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Build a monthly `sketch` of customer codes for each zone, each division and 'All'."""
    valid_lines = lines.selectExpr(
        f"{month_start(parse_date('request_date', date_formats))} AS month_start",
        *(
            f"{strip(column)} AS {column}"
            for column in ("customer_code", "zone_code", "division_code")
        ),
    ).filter("month_start IS NOT NULL AND customer_code NOT IN ('', '0')")
    stack_expr = "stack(3, 'Zone', zone_code, 'Division', division_code, 'All', '')"
    per_axis = valid_lines.selectExpr("*", f"{stack_expr} AS (axis, owner_code)")
    owner_lines = per_axis.filter("axis = 'All' OR owner_code <> ''")
    sketch_expr = f"hll_sketch_agg(customer_code, {SKETCH_PRECISION}) AS sketch"
    return owner_lines.groupBy(*_OWNER_KEYS, "month_start").agg(
        *exprs("count(*) AS line_count", sketch_expr)
    )


def cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each owner's monthly and cumulative distinct customer counts."""
    cumulative_sketch = f"hll_union_agg(sketch) OVER (PARTITION BY {', '.join(_OWNER_KEYS)} ORDER BY month_start)"
    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        "hll_sketch_estimate(sketch) AS customers",
        f"hll_sketch_estimate({cumulative_sketch}) AS customers_to_date",
    )


def estimate_reach_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct customers per owner over a month range, without reading the tracker."""
    in_range = sketches.filter(
        sketches["month_start"].between(first_month.replace(day=1), last_month)
    )
    estimate_expr = "hll_sketch_estimate(hll_union_agg(sketch)) AS customers"
    return in_range.groupBy(*_OWNER_KEYS).agg(
        *exprs("sum(line_count) AS line_count", estimate_expr)
    )
