"""DuckDB reference queries for `tallyline.plans.audits`."""

from tallyline.plans.shared_sql import ZONE_LINES, real_value, stage, stripped
from tallyline.plans.statuses_sql import facts
from tallyline.plans.summaries_sql import AREA_FUNNEL, AREA_RETURN_REASONS
from tallyline.schema import TRACKER_COLUMNS

UNMAPPED_STATUSES = f"""
SELECT zone_code, area_code, area_manager, final_status, count(*) AS requests,
    (sum(count(*)) OVER (PARTITION BY zone_code, area_code, area_manager))::BIGINT AS area_unmapped
FROM {facts()} WHERE area_manager IS NOT NULL AND {stage()} = 'unmapped'
GROUP BY zone_code, area_code, area_manager, final_status
"""

TALLY_MISMATCHES = f"""
SELECT zone_code, area_code, area_manager, requests_raised, cancelled, pending_at_ho, sent_to_hub,
    cancelled + pending_at_ho + sent_to_hub AS calculated,
    requests_raised - calculated AS difference
FROM ({AREA_FUNNEL}) WHERE difference <> 0
"""

REASON_MISMATCHES = f"""
SELECT * EXCLUDE (policy) FROM ({AREA_RETURN_REASONS})
WHERE policy = 'with_hold' AND reason_gap <> 0
"""

ZONE_TOTAL_MISMATCHES = f"""
SELECT zone_code, count(DISTINCT request_id) AS distinct_requests,
    count(area_manager) AS summary_total, summary_total - distinct_requests AS difference,
    count(*) - distinct_requests AS split_surplus,
    count(*) FILTER (area_manager IS NULL) AS unmanaged
FROM {facts()} GROUP BY zone_code HAVING difference <> 0
"""

DETAIL_SUMMARY_DRIFT = f"""
WITH zones AS (
    SELECT zone_code, coalesce(raised, 0)::BIGINT AS requests_raised,
        coalesce(lines, 0) AS detail_lines, coalesce(requests, 0) AS detail_requests
    FROM (
        SELECT {stripped("zone_code")} AS zone_code, sum(requests_raised) AS raised
        FROM ({AREA_FUNNEL}) GROUP BY 1
    ) FULL JOIN (
        SELECT zone_code, count(*) AS lines, count(DISTINCT request_id) AS requests
        FROM {ZONE_LINES} GROUP BY 1
    ) USING (zone_code)
)
SELECT *, abs(detail_lines - requests_raised) / nullif(requests_raised, 0) AS line_gap,
    abs(detail_requests - requests_raised) / nullif(requests_raised, 0) AS request_gap,
    20 * abs(detail_requests - requests_raised) > requests_raised AS must_stop
FROM zones
"""

ZONE_NAME_CONFLICTS = f"""
SELECT zone_code, zone_name, count(*) AS line_count, count(*) OVER each_zone AS name_count,
    min(row_seq) = min(min(row_seq)) OVER each_zone AS is_used
FROM {ZONE_LINES} GROUP BY zone_code, zone_name
WINDOW each_zone AS (PARTITION BY zone_code)
QUALIFY name_count > 1
"""

HIERARCHY_CONFLICTS = f"""
SELECT link, child, parent, count(*) AS line_count, count(*) OVER each_child AS parent_count,
    row_number() OVER (each_child ORDER BY count(*) DESC, parent) = 1 AS is_main
FROM (
    SELECT 'area_zone' AS link, {stripped("area_code")} AS child, {stripped("zone_code")} AS parent
    FROM tracker_lines
    UNION ALL
    SELECT 'rep_area', lower({real_value("rep_email")}), {stripped("area_code")} FROM tracker_lines
)
WHERE child <> '' AND parent <> '' GROUP BY link, child, parent
WINDOW each_child AS (PARTITION BY link, child)
QUALIFY parent_count > 1
"""

DUPLICATE_LINES = f"""
SELECT request_id, item_code, count(*) AS line_count,
    count(DISTINCT row({", ".join(TRACKER_COLUMNS)})) AS versions,
    min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM tracker_lines WHERE request_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY request_id, item_code HAVING count(*) > 1
"""

EXTRACT_ISOLATION_AUDIT = f"""
WITH filed AS (
    SELECT file_path, min(row_no) AS first_row_no, if(len(parts) > 3, parts[3], NULL) AS zone_code,
        request_id, item_code, quantity, area_code, count(*) AS filed_count
    FROM (SELECT *, string_split(string_split(file_path, '/')[-1], '_') AS parts FROM filed_lines)
    GROUP BY ALL
), compared AS (
    SELECT filed.*,
        count(*) FILTER ({stripped("line.zone_code")} = filed.zone_code) AS source_count,
        count(line.row_seq) AS anywhere
    FROM filed LEFT JOIN tracker_lines line
        ON filed.request_id IS NOT DISTINCT FROM line.request_id
        AND filed.item_code IS NOT DISTINCT FROM line.item_code
        AND filed.quantity IS NOT DISTINCT FROM line.quantity
        AND filed.area_code IS NOT DISTINCT FROM line.area_code
    GROUP BY ALL
)
SELECT * EXCLUDE (anywhere), CASE WHEN source_count > 0 THEN 'extra_copy'
    WHEN anywhere > 0 THEN 'wrong_owner' ELSE 'not_in_source' END AS finding
FROM compared WHERE filed_count > source_count
"""
