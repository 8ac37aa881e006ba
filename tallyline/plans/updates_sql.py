"""DuckDB SQL for the results of `tallyline.plans.updates`, including final streaming outputs."""

from tallyline.functions.funnel import FUNNEL_COUNTS, SUMMARY_COUNTS
from tallyline.plans.analysis_sql import REQUEST_TIMELINE
from tallyline.plans.extracts_sql import owner_slice
from tallyline.plans.shared_sql import (
    day_of,
    division_lines,
    normalised,
    stage,
    stripped,
    zone_lines,
)
from tallyline.plans.statuses_sql import final_statuses
from tallyline.plans.summaries_sql import ZONE_SUMMARY, area_funnel
from tallyline.schema import DATE_COLUMNS, DIVISION, ZONE, Axis

_VERSIONS = "(FROM tracker_lines UNION ALL BY NAME FROM tracker_updates)"
_NEWEST_FIRST = "ORDER BY changed_at DESC NULLS LAST, update_id DESC"

UPDATED_TRACKER = f"""
SELECT * EXCLUDE (removed) FROM {_VERSIONS}
QUALIFY row_number() OVER (PARTITION BY row_seq {_NEWEST_FIRST}) = 1 AND removed IS NOT TRUE
"""

UPDATED_AREA_FUNNEL = area_funnel(f"({UPDATED_TRACKER})")

UPDATED_OWNER_SLICE = owner_slice(f"({UPDATED_TRACKER})")

UPDATED_REQUEST_STATUS = f"""
SELECT request_id, status_set, final_status, line_count
FROM {final_statuses(f"({UPDATED_TRACKER})")}
"""

FUNNEL_REFRESH = f"""
SELECT zone_code, area_code, area_manager, CASE
        WHEN earlier.rto IS NULL THEN 'added' WHEN later.rto IS NULL THEN 'removed'
        WHEN earlier <> later THEN 'changed' ELSE 'same' END AS change_kind,
    bool_or(change_kind <> 'same') OVER (PARTITION BY zone_code) AS zone_rewritten,
    {", ".join(f"coalesce(later.{name}, 0) AS {name}" for name in FUNNEL_COUNTS)}
FROM ({area_funnel()}) earlier
FULL JOIN ({UPDATED_AREA_FUNNEL}) later USING (zone_code, area_code, area_manager)
"""

REQUEST_STATUS_CHANGES = f"""
SELECT request_id, CASE
        WHEN earlier.line_count IS NULL THEN 'new' WHEN later.line_count IS NULL THEN 'gone'
        WHEN earlier.final_status IS DISTINCT FROM later.final_status THEN 'moved'
    END AS change_kind,
    earlier.final_status AS old_status, later.final_status AS new_status,
    coalesce(earlier.line_count, 0) AS old_lines, coalesce(later.line_count, 0) AS new_lines
FROM {final_statuses()} earlier FULL JOIN ({UPDATED_REQUEST_STATUS}) later USING (request_id)
WHERE change_kind IS NOT NULL
"""

LINE_STATUS_HISTORY = f"""
WITH versions AS (
    SELECT row_seq, changed_at, if(removed, NULL, {normalised()}) AS status FROM {_VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY row_seq, changed_at {_NEWEST_FIRST}) = 1
), starts AS (
    FROM versions
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY row_seq ORDER BY changed_at NULLS FIRST)
)
SELECT row_seq, (count(status) OVER in_order)::INT AS period_no, status, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY row_seq ORDER BY changed_at NULLS FIRST)
QUALIFY status IS NOT NULL
"""

# One full tracker snapshot per refresh day, with request_id as a composite (day, id) key.
_DAILY_TRACKERS = f"""(
    SELECT {{'day': day, 'id': request_id}} AS request_id, request_status
    FROM (
        FROM {_VERSIONS}
        JOIN (SELECT DISTINCT changed_at::DATE AS day FROM tracker_updates)
            ON coalesce(changed_at::DATE, '-infinity') <= day
        QUALIFY row_number() OVER (PARTITION BY day, row_seq {_NEWEST_FIRST}) = 1
    ) WHERE removed IS NOT TRUE AND request_id IS NOT NULL
)"""

DAILY_FUNNEL = f"""
SELECT request_id.day AS as_of_date, {stage()} AS stage, count(*) AS requests,
    sum(line_count)::BIGINT AS line_count
FROM {final_statuses(_DAILY_TRACKERS)} GROUP BY ALL
"""

DAILY_STATUS_COUNTS = f"""
SELECT changed_at::DATE AS change_date,
    coalesce({stripped("division_code")}, '') AS division_code, {normalised()} AS status,
    count(*) AS updates, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM (SELECT DISTINCT * FROM tracker_updates) WHERE NOT removed GROUP BY 1, 2, 3
"""

DISPATCH_OUTCOMES = f"""
WITH events AS (
    SELECT *, {normalised()} AS status FROM tracker_updates WHERE NOT removed
), dispatches AS (
    SELECT row_seq, request_id, changed_at AS dispatched_at,
        changed_at + INTERVAL 168 HOURS AS deadline
    FROM events WHERE status = 'dispatched & in transit'
    QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY changed_at, update_id) = 1
)
SELECT dispatches.* EXCLUDE (deadline), changed_at AS closed_at, coalesce(status,
    if((SELECT max(changed_at) FROM tracker_updates) > deadline, 'overdue', 'waiting')) AS outcome
FROM dispatches LEFT JOIN events
    ON events.row_seq = dispatches.row_seq AND status IN ('delivered', 'return')
    AND changed_at BETWEEN dispatched_at AND deadline
QUALIFY row_number() OVER (PARTITION BY dispatches.row_seq ORDER BY changed_at, update_id) = 1
"""


def _to_month_first(day: str) -> str:
    return rf"regexp_replace({day}, '(\d\d)/(\d\d)/', '\2/\1/') AS {day}"


def _replace_table_names(query: str) -> str:
    return query.replace("tracker_lines", "own_lines").replace(
        "status_rules", "own_rules"
    )


# Normalise the example company's terms and date formats so the standard queries can be reused.
ZONE_BOARD = f"""
WITH own_lines AS MATERIALIZED (
    SELECT * REPLACE (
        replace(replace(lower(rto_reason), 'no house number', 'incomplete address'),
            'refused', 'refused to accept') AS rto_reason,
        {", ".join(map(_to_month_first, DATE_COLUMNS))})
    FROM ({UPDATED_TRACKER})
), own_rules AS (
    SELECT * REPLACE (CASE final_answer WHEN 'On hold' THEN 'Request Raised'
        WHEN 'Action pending / In Process' THEN 'Action pending / In Process At Hub'
        ELSE final_answer END AS final_answer)
    FROM status_rules
), requests AS (
    SELECT *, stage LIKE 'pending%' OR stage = 'in_transit' AS is_open
    FROM ({_replace_table_names(REQUEST_TIMELINE)})
)
SELECT zone_code, {", ".join(SUMMARY_COUNTS)}, count(*) FILTER (is_open) AS open_requests,
    min(raised_on) FILTER (is_open) AS oldest_open_on, count(transit_days) AS timed_requests,
    avg(transit_days) AS mean_transit_days
FROM ({_replace_table_names(ZONE_SUMMARY)}) LEFT JOIN requests USING (zone_code)
WHERE is_total GROUP BY ALL
"""


def _diff_extracts(axis: Axis) -> str:
    """Build SQL that compares the full extracts before and after the updates, line by line."""
    columns = sorted({*axis.extract_headers, axis.name_column} - {"final_status"})
    projection = ", ".join(
        day_of(name) if name in DATE_COLUMNS else name for name in columns
    )

    def build_extract_sql(tracker_sql: str) -> str:
        lines_sql = (zone_lines if axis == ZONE else division_lines)(tracker_sql)
        return f"""(
        SELECT {axis.code_column} AS owner_code, row_seq, true AS is_there,
            row({projection}) AS shown, final_status
        FROM {lines_sql} LEFT JOIN {final_statuses(lines_sql)} USING (request_id))"""

    in_both = "earlier.is_there AND later.is_there"
    is_edited = "(earlier.shown IS DISTINCT FROM later.shown)"
    return f"""
    SELECT '{axis.name}' AS axis, owner_code,
        count(*) FILTER (earlier.is_there IS NULL) AS lines_added,
        count(*) FILTER (later.is_there IS NULL) AS lines_removed,
        count(*) FILTER ({in_both} AND {is_edited}) AS lines_edited,
        count(*) FILTER ({in_both} AND NOT {is_edited}
            AND earlier.final_status IS DISTINCT FROM later.final_status) AS lines_restated,
        count(later.is_there) AS data_rows
    FROM {build_extract_sql("tracker_lines")} earlier
    FULL JOIN {build_extract_sql(f"({UPDATED_TRACKER})")} later USING (owner_code, row_seq)
    GROUP BY ALL HAVING lines_added + lines_removed + lines_edited + lines_restated > 0"""


EXTRACT_CORRECTIONS = f"{_diff_extracts(ZONE)} UNION ALL {_diff_extracts(DIVISION)}"
