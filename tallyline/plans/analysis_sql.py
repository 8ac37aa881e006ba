"""DuckDB reference queries for `tallyline.plans.analysis`."""

from tallyline.plans.shared_sql import (
    STAGE_NAMES,
    counted,
    day_of,
    first,
    normalised,
    real_value,
    stage,
    stripped,
)
from tallyline.plans.statuses_sql import final_statuses

_IS_OPEN = (
    "stage IN ('pending_at_ho', 'pending_invoicing', 'pending_dispatch', 'in_transit')"
)
_MONTH = f"date_trunc('month', {day_of('request_date')})::DATE"


def _first_non_blank(column: str) -> str:
    return first(f"nullif({stripped(column)}, '')")


REQUEST_TIMELINE = f"""
SELECT requests.*, final_status, {stage()} AS stage,
    if(stage = 'delivered' AND delivered_on >= dispatched_on, delivered_on - dispatched_on, NULL)
        ::INT AS transit_days
FROM (
    SELECT request_id, {_first_non_blank("division_code")} AS division_code,
        {_first_non_blank("zone_code")} AS zone_code, {_first_non_blank("area_code")} AS area_code,
        {_first_non_blank("customer_code")} AS customer_code,
        lower({_first_non_blank("transporter")}) AS transporter,
        min({day_of("request_date")}) AS raised_on, max({day_of("invoice_date")}) AS invoiced_on,
        max({day_of("dispatch_date")}) AS dispatched_on,
        max({day_of("delivery_date")}) AS delivered_on
    FROM tracker_lines GROUP BY request_id
) requests JOIN {final_statuses()} USING (request_id)
"""

MONTHLY_DIVISION_FUNNEL = f"""
WITH months AS (
    SELECT division_code, date_trunc('month', raised_on)::DATE AS month_start, count(*) AS requests,
        {", ".join(f"count(*) FILTER (stage = '{name}') AS {name}" for name in STAGE_NAMES)}
    FROM ({REQUEST_TIMELINE}) WHERE division_code IS NOT NULL AND raised_on IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.rto / nullif(this.delivered + this.in_transit + this.rto, 0) AS return_rate,
    coalesce(prior.requests, 0) AS previous_requests,
    (sum(this.requests) OVER (PARTITION BY this.division_code ORDER BY this.month_start))::BIGINT
        AS requests_to_date
FROM months this LEFT JOIN months prior ON prior.division_code = this.division_code
    AND prior.month_start = this.month_start - INTERVAL 1 MONTH
"""

TRANSPORTER_SCORECARD = f"""
SELECT transporter, count(*) AS dispatched, {counted("stage = 'delivered'")} AS delivered,
    {counted("stage = 'in_transit'")} AS in_transit, {counted("stage = 'rto'")} AS rto,
    rto / dispatched AS return_rate, count(transit_days) AS timed_requests,
    avg(transit_days) AS mean_days, quantile_disc(transit_days, 0.5) AS median_days,
    quantile_disc(transit_days, 0.9) AS p90_days
FROM ({REQUEST_TIMELINE})
WHERE transporter IS NOT NULL AND stage IN ('delivered', 'in_transit', 'rto') GROUP BY transporter
"""

OPEN_REQUEST_AGING = f"""
SELECT zone_code, stage, count(*) AS open_requests, {counted("age <= 7")} AS days_0_7,
    {counted("age BETWEEN 8 AND 30")} AS days_8_30,
    {counted("age BETWEEN 31 AND 90")} AS days_31_90, {counted("age > 90")} AS days_over_90,
    {counted("age IS NULL")} AS age_unknown, max(age)::INT AS oldest_days,
    first(request_id ORDER BY age DESC, request_id) FILTER (age IS NOT NULL) AS oldest_request_id
FROM (
    SELECT *, if(raised_on <= '2026-07-01', DATE '2026-07-01' - raised_on, NULL) AS age
    FROM ({REQUEST_TIMELINE})
)
WHERE zone_code IS NOT NULL AND {_IS_OPEN} GROUP BY ALL
"""

REPEAT_RETURN_CUSTOMERS = f"""
SELECT customer_code, length(history) AS closed_requests, returned_requests,
    list_max([length(run) FOR run IN string_split(history, 'd')]) AS longest_streak,
    length(string_split(history, 'd')[-1]) AS current_streak, open_requests
FROM (
    SELECT customer_code, {counted("stage = 'rto'")} AS returned_requests,
        {counted(_IS_OPEN)} AS open_requests,
        string_agg(stage[1], '' ORDER BY raised_on NULLS FIRST, request_id)
            FILTER (stage IN ('delivered', 'rto')) AS history
    FROM ({REQUEST_TIMELINE}) WHERE customer_code <> '0' GROUP BY customer_code
) WHERE returned_requests >= 2
"""

ITEM_SHORTAGE_RANKING = f"""
WITH items AS (
    SELECT {stripped("division_code")} AS division_code, {_MONTH} AS month_start,
        {stripped("item_code")} AS item_code,
        count(DISTINCT request_id) FILTER ({normalised()} = 'out of stock') AS short_requests,
        count(DISTINCT request_id) AS requests
    FROM tracker_lines GROUP BY 1, 2, 3
)
SELECT division_code, month_start, row_number() OVER (
        PARTITION BY division_code, month_start ORDER BY short_requests DESC, item_code
    )::INT AS rank_no,
    item_code, short_requests, requests, short_requests / requests AS short_share
FROM items
WHERE division_code <> '' AND item_code <> '' AND month_start IS NOT NULL AND short_requests > 0
QUALIFY rank_no <= 5
"""

LEAD_TIMES = f"""
WITH dated AS (
    SELECT {stripped("division_code")} AS division_code, {day_of("request_date")} AS raised,
        {day_of("invoice_date")} AS invoiced, {day_of("dispatch_date")} AS sent,
        {day_of("delivery_date")} AS arrived
    FROM tracker_lines
), legs AS (
    SELECT division_code, unnest(['invoicing', 'dispatch', 'transit', 'overall']) AS leg,
        unnest([invoiced - raised, sent - invoiced, arrived - sent, arrived - raised])::INT AS days
    FROM dated
)
SELECT division_code, leg, count(*) AS line_count, quantile_disc(days, 0.5) AS p50_days,
    quantile_disc(days, 0.9) AS p90_days, quantile_disc(days, 0.99) AS p99_days
FROM legs WHERE division_code <> '' AND days >= 0 GROUP BY ALL
"""

EXACT_CUMULATIVE_REACH = f"""
WITH served AS (
    SELECT unnest(['Zone', 'Division', 'All']) AS axis,
        unnest([{stripped("zone_code")}, {stripped("division_code")}, '']) AS owner_code,
        {_MONTH} AS month_start, {stripped("customer_code")} AS customer
    FROM tracker_lines
), counted AS (
    SELECT *,
        month_start = min(month_start) OVER (PARTITION BY axis, owner_code, customer) AS is_new
    FROM served
    WHERE month_start IS NOT NULL AND customer NOT IN ('', '0')
        AND (axis = 'All' OR owner_code <> '')
)
SELECT axis, owner_code, month_start, count(*) AS line_count, count(DISTINCT customer) AS customers,
    (sum(count(DISTINCT customer) FILTER (is_new))
        OVER (PARTITION BY axis, owner_code ORDER BY month_start))::BIGINT AS customers_to_date
FROM counted GROUP BY axis, owner_code, month_start
"""


def _connected_components_ctes(memberships_sql: str) -> str:
    """Build the `pairs` (member, link) and `grouped` (components by transitive closure) CTEs."""
    return f"""
    WITH RECURSIVE pairs AS (SELECT DISTINCT * FROM ({memberships_sql}) WHERE member <> ''),
    reached AS (
        SELECT member, member AS other FROM pairs
        UNION
        SELECT reached.member, far.member FROM reached
        JOIN pairs near ON near.member = reached.other JOIN pairs far ON far.link = near.link
    ), grouped AS (
        SELECT reached.member, min(other) AS smallest, count(DISTINCT other) AS group_size,
            count(DISTINCT link) AS links
        FROM reached JOIN pairs ON pairs.member = other GROUP BY reached.member
    )"""


_CUSTOMER_CODES = f"""
SELECT {real_value("customer_code")} AS member, {real_value("customer_alt_code")} AS link
FROM tracker_lines
"""

CUSTOMER_IDENTITY_GROUPS = f"""{_connected_components_ctes(_CUSTOMER_CODES)}
SELECT member AS customer_code, smallest AS identity_code, group_size, links AS alt_codes
FROM grouped
"""

_AREA_REQUESTS = f"""
SELECT {stripped("area_code")} AS member, request_id AS link
FROM tracker_lines WHERE request_id IS NOT NULL
"""

LINKED_AREA_GROUPS = f"""{_connected_components_ctes(_AREA_REQUESTS)}
SELECT member AS area_code, smallest AS group_code, group_size,
    {counted("areas > 1")} AS shared_requests, links AS group_requests
FROM grouped
JOIN (SELECT member, count(*) OVER (PARTITION BY link) AS areas FROM pairs) USING (member)
GROUP BY ALL
"""
