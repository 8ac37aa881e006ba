"""Line-level supply metrics: product shortages and fulfilment lead times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.functions.dates import DATE_FORMATS, month_start, parse_date
from tallyline.functions.funnel import normalize_status
from tallyline.functions.sql import exprs, named_exprs
from tallyline.functions.text import is_blank, strip
from tallyline.operators.cleaning import with_parsed_dates
from tallyline.operators.rankings import duration_percentiles, top_k_rows

# Maps each fulfilment leg to its start and end date columns.
LEAD_TIME_LEGS = {
    "invoicing": ("request_date", "invoice_date"),
    "dispatch": ("invoice_date", "dispatch_date"),
    "transit": ("dispatch_date", "delivery_date"),
    "overall": ("request_date", "delivery_date"),
}
LEAD_TIME_PERCENTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99}


def item_shortage_ranking(
    lines: DataFrame, k: int = 5, date_shapes: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the top `k` products by out-of-stock request count per division and month."""
    keys = ["division_code", "month_start"]
    demand = lines.filter("request_id IS NOT NULL").selectExpr(
        f"{strip('division_code')} AS division_code",
        f"{month_start(parse_date('request_date', date_shapes))} AS month_start",
        f"{strip('item_code')} AS item_code",
        "request_id",
        f"{normalize_status()} = 'out of stock' AS is_short",
    )
    shortages = (
        demand.filter(
            "division_code <> '' AND item_code <> '' AND month_start IS NOT NULL"
        )
        .groupBy(*keys, "item_code", "request_id")
        .agg(*exprs("bool_or(is_short) AS is_short"))
        .groupBy(*keys, "item_code")
        .agg(*exprs("count_if(is_short) AS short_requests", "count(*) AS requests"))
        .filter("short_requests > 0")
    )
    return top_k_rows(
        shortages, keys, ["short_requests DESC", "item_code"], k
    ).selectExpr(
        *keys,
        "rank_no",
        "item_code",
        "short_requests",
        "requests",
        "short_requests / requests AS short_share",
    )


def lead_times(
    lines: DataFrame, date_shapes: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Compute lead time percentiles in days per division and fulfilment leg.

    Negative durations are treated as data entry errors and excluded.
    """
    duration_exprs = (
        f"'{leg}', datediff({end}, {start})"
        for leg, (start, end) in LEAD_TIME_LEGS.items()
    )
    parsed_lines = with_parsed_dates(
        lines.filter(f"NOT {is_blank('division_code')}"), date_shapes
    )
    durations = parsed_lines.withColumns(
        named_exprs(division_code=strip("division_code"))
    ).selectExpr(
        "division_code",
        f"stack({len(LEAD_TIME_LEGS)}, {', '.join(duration_exprs)}) AS (leg, days)",
    )
    keys = ["division_code", "leg"]
    percentiles = duration_percentiles(
        durations.filter("days >= 0"), keys, "days", LEAD_TIME_PERCENTILES
    )
    return percentiles.selectExpr(*keys, "timed AS line_count", *LEAD_TIME_PERCENTILES)
