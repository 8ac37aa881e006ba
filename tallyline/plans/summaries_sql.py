"""DuckDB SQL for the results of `tallyline.plans.summaries`."""

from tallyline.plans.profiles_sql import (
    AREA_DIRECTORY,
    DIVISION_DIRECTORY,
    ZONE_DIRECTORY,
)
from tallyline.plans.shared_sql import (
    DIVISION_LINES,
    STAGE_NAMES,
    counted,
    first,
    report_name,
    stage,
)
from tallyline.plans.statuses_sql import facts, final_statuses

_AREA_KEYS = "zone_code, area_code, area_manager"
_SHIPPED_STAGES = "'delivered', 'in_transit', 'rto'"

_FUNNEL_AGGS = f"""
    count(DISTINCT rep) AS unique_reps, count(DISTINCT customer_code) AS unique_customers,
    count(request_id) AS requests_raised,
    {counted("stage = 'cancelled'")} AS cancelled,
    {counted("stage = 'pending_at_ho'")} AS pending_at_ho,
    {counted(f"stage IN ('pending_invoicing', 'pending_dispatch', {_SHIPPED_STAGES})")} AS sent_to_hub,
    {counted("stage = 'pending_invoicing'")} AS pending_invoicing,
    {counted("stage = 'pending_dispatch'")} AS pending_dispatch,
    {counted(f"stage IN ({_SHIPPED_STAGES})")} AS dispatched,
    {counted("stage = 'delivered'")} AS delivered,
    {counted("stage = 'in_transit'")} AS in_transit,
    {counted("stage = 'rto'")} AS rto
"""

_REASON_AGGS = f"""
    {counted("reason = 'address'")} AS rto_incomplete_address,
    {counted("reason = 'contact'")} AS rto_non_contactable,
    {counted("reason = 'refused'")} AS rto_refused,
    {counted("reason = 'hold'")} AS rto_hold_delivery
"""


def _classify_facts(
    facts_sql: str, policy: str = "gated", rep_column: str = "rep_email"
) -> str:
    """Build SQL that adds the rep, funnel stage and return reason under `policy` to each fact."""
    return f"""(
    SELECT *, {rep_column} AS rep, {stage()} AS stage, '{policy}' AS policy, CASE
        WHEN policy = 'gated' AND stage <> 'rto' THEN NULL
        WHEN contains(lower(rto_reason), 'incomplete address') THEN 'address'
        WHEN contains(lower(rto_reason), 'refused to accept') THEN 'refused'
        WHEN policy = 'gated' OR contains(lower(rto_reason), 'non contactable') THEN 'contact'
        WHEN policy = 'with_hold' AND contains(lower(rto_reason), 'hold delivery') THEN 'hold'
    END AS reason
    FROM {facts_sql})"""


def area_funnel(lines_sql: str = "tracker_lines") -> str:
    """Build the area funnel query over a table or subquery of tracker lines."""
    return f"""
    SELECT {_AREA_KEYS}, {_FUNNEL_AGGS} FROM {_classify_facts(facts(lines_sql))}
    WHERE area_manager IS NOT NULL GROUP BY ALL"""


def _zone_summary(policy: str, rep_column: str) -> str:
    return f"""
    WITH counts AS (
        SELECT {_AREA_KEYS}, {_FUNNEL_AGGS}, {_REASON_AGGS} FROM {_classify_facts(facts(), policy, rep_column)}
        WHERE area_manager IS NOT NULL GROUP BY ALL
    ), report AS (
        SELECT zone_code, false AS is_total, area_code, area_label,
            counts.* EXCLUDE (zone_code, area_code)
        FROM counts JOIN ({AREA_DIRECTORY}) USING ({_AREA_KEYS})
        UNION ALL
        SELECT zone_code, true, NULL, NULL, 'Total', sum(COLUMNS(* EXCLUDE ({_AREA_KEYS})))::BIGINT
        FROM counts GROUP BY zone_code
    )
    SELECT zone_code,
        row_number() OVER (PARTITION BY zone_code ORDER BY is_total, area_code, area_manager)
            AS row_no,
        report.* EXCLUDE (zone_code),
        {report_name("Zone_Summary", "zone_code", "zone_name", "20260701")} AS file_name
    FROM report JOIN ({ZONE_DIRECTORY}) USING (zone_code) WHERE basis = 'summary'"""


AREA_FUNNEL = area_funnel()

AREA_RETURN_REASONS = f"""
SELECT {_AREA_KEYS}, policy, {counted("stage = 'rto'")} AS rto, {_REASON_AGGS},
    count(reason) - {counted("stage = 'rto'")} AS reason_gap
FROM (
    {_classify_facts(facts(), "gated")}
    UNION ALL {_classify_facts(facts(), "independent")}
    UNION ALL {_classify_facts(facts(), "with_hold")}
)
WHERE area_manager IS NOT NULL GROUP BY ALL
"""

ZONE_SUMMARY = _zone_summary("gated", "rep_email")
ZONE_SUMMARY_ANY_STATUS = _zone_summary("independent", "rep_email")
ZONE_SUMMARY_BY_CREATOR = _zone_summary("independent", "created_by")
ZONE_SUMMARY_WITH_HOLD = _zone_summary("with_hold", "created_by")

AREA_SUMMARY = f"""
SELECT {_AREA_KEYS}, * EXCLUDE ({_AREA_KEYS}, row_no, is_total, file_name)
FROM ({ZONE_SUMMARY}) WHERE NOT is_total
"""

_DIVISION_FACTS = f"""(
    SELECT division_code, affiliate, division_name, facts.* EXCLUDE (division_code), final_status
    FROM ({DIVISION_DIRECTORY})
    LEFT JOIN (
        SELECT division_code, request_id, {first("rep_email")} AS rep_email,
            {first("customer_code")} AS customer_code, {first("rto_reason")} AS rto_reason
        FROM {DIVISION_LINES} WHERE request_id IS NOT NULL GROUP BY ALL
    ) facts USING (division_code)
    LEFT JOIN {final_statuses(DIVISION_LINES)} USING (request_id)
)"""

DIVISION_SUMMARY = f"""
SELECT division_code, affiliate, division_name, {_FUNNEL_AGGS}, {_REASON_AGGS},
    {report_name("Division_Summary", "division_code", "division_name", "20260701")} AS file_name
FROM {_classify_facts(_DIVISION_FACTS)} GROUP BY ALL
"""

SUMMARY_WORKBOOKS = f"""
SELECT 'Zone' AS axis, zone_code AS owner_code, file_name, 7::BIGINT AS header_row,
    18 AS column_count, row_no AS data_rows, requests_raised
FROM ({ZONE_SUMMARY}) WHERE is_total
UNION ALL
SELECT 'Division', division_code, file_name, 3, 19, 1, requests_raised FROM ({DIVISION_SUMMARY})
"""

HIERARCHY_ROLLUP = f"""
SELECT
    CASE grouping(zone_code, area_code, rep_email)
        WHEN 0 THEN 'rep' WHEN 1 THEN 'area' WHEN 3 THEN 'zone' ELSE 'company' END AS tier,
    zone_code, area_code, rep_email, count(DISTINCT request_id) AS requests,
    count(DISTINCT rep) AS unique_reps, count(DISTINCT customer_code) AS unique_customers,
    {", ".join(f"count(DISTINCT request_id) FILTER (stage = '{s}') AS {s}" for s in STAGE_NAMES)}
FROM {_classify_facts(facts())} GROUP BY ROLLUP (zone_code, area_code, rep_email)
"""
