"""DuckDB SQL for the results of `tallyline.plans.profiles`."""

from tallyline.plans.shared_sql import DIVISION_LINES, ZONE_LINES, first
from tallyline.plans.statuses_sql import facts

ZONE_DIRECTORY = f"""
SELECT 'summary' AS basis, zone_code,
    {first("zone_name", "same_name DESC, zone_name")} AS zone_name,
    {first("zone_email", "same_email DESC, zone_email")} AS zone_email
FROM (
    SELECT *, count(*) OVER (PARTITION BY zone_code, zone_name) AS same_name,
        count(*) OVER (PARTITION BY zone_code, zone_email) AS same_email
    FROM {facts()}
) GROUP BY zone_code
UNION ALL
SELECT 'detail', zone_code, {first("zone_name")}, {first("zone_email")}
FROM {ZONE_LINES} GROUP BY zone_code
"""

AREA_DIRECTORY = f"""
SELECT *, area_code || coalesce(' - ' || coalesce(area_hq, rep_hq), '') AS area_label
FROM (
    SELECT zone_code, area_code, area_manager,
        {first("area_email", "same_email DESC, area_email")} AS area_email,
        {first("area_hq", "request_id")} AS area_hq, {first("rep_hq", "request_id")} AS rep_hq
    FROM (
        SELECT *, count(*) OVER (PARTITION BY zone_code, area_code, area_manager, area_email)
            AS same_email
        FROM {facts()} WHERE area_manager IS NOT NULL
    ) GROUP BY ALL
)
"""

DIVISION_DIRECTORY = f"""
SELECT division_code, {first("affiliate")} AS affiliate, {first("division_name")} AS division_name,
    count(DISTINCT affiliate) AS affiliate_count, count(DISTINCT division_name) AS name_count,
    affiliate_count > 1 OR name_count > 1 AS has_conflict, count(*) AS line_count
FROM {DIVISION_LINES} GROUP BY division_code
"""

_PROFILE_AGGS = """count(*) AS row_count, count(DISTINCT request_id) AS requests,
    count(DISTINCT zone_code) AS zones"""

TRACKER_PROFILE = f"""
SELECT 'raw' AS step, {_PROFILE_AGGS}, count(DISTINCT division_code) AS divisions FROM tracker_lines
UNION ALL SELECT 'facts', {_PROFILE_AGGS}, NULL FROM {facts()}
UNION ALL SELECT 'zone_detail', {_PROFILE_AGGS}, count(DISTINCT division_code) FROM {ZONE_LINES}
UNION ALL SELECT 'division_detail', {_PROFILE_AGGS}, count(DISTINCT division_code) FROM {DIVISION_LINES}
"""

_OVERVIEW_AGGS = """count(*) AS row_count, count(DISTINCT [area_code, area_manager]) AS area_pairs,
    count(DISTINCT request_id) AS requests"""

OWNER_OVERVIEW = f"""
SELECT 'zone_summary' AS basis, zone_code AS owner_code, {_OVERVIEW_AGGS} FROM {facts()} GROUP BY ALL
UNION ALL SELECT 'zone_detail', zone_code, {_OVERVIEW_AGGS} FROM {ZONE_LINES} GROUP BY ALL
UNION ALL SELECT 'division_detail', division_code, {_OVERVIEW_AGGS} FROM {DIVISION_LINES} GROUP BY ALL
"""

TOP_COLUMN_VALUES = """
SELECT column_name,
    row_number() OVER (each_column ORDER BY count(*) DESC, column_value NULLS LAST)::INT AS rank_no,
    column_value, count(*) AS line_count,
    (sum(count(column_value)) OVER each_column)::BIGINT AS filled_lines,
    (sum(count(*)) OVER each_column)::BIGINT AS total_lines
FROM tracker_lines
    UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (rto_reason, rep_hq, division_code))
GROUP BY column_name, column_value
WINDOW each_column AS (PARTITION BY column_name)
QUALIFY rank_no <= 10
"""

TOP_REASONS_PER_OWNER = f"""
SELECT axis, owner_code,
    row_number() OVER (each_owner ORDER BY count(*) DESC, rto_reason NULLS LAST)::INT AS rank_no,
    rto_reason, count(*) AS line_count,
    (sum(count(rto_reason)) OVER each_owner)::BIGINT AS filled_lines
FROM (
    SELECT 'Zone' AS axis, zone_code AS owner_code, rto_reason FROM {ZONE_LINES}
    UNION ALL SELECT 'Division', division_code, rto_reason FROM {DIVISION_LINES}
)
GROUP BY axis, owner_code, rto_reason
WINDOW each_owner AS (PARTITION BY axis, owner_code)
QUALIFY rank_no <= 5
"""
