"""DuckDB SQL for the results of `tallyline.plans.mail`, excluding email body text."""

from tallyline.plans.archive_sql import (
    ARCHIVED_SUMMARY_FIGURES,
    ARCHIVED_TOTAL_AUDIT,
    LATEST_REPORT_FILES,
    REPORT_ANCHORS,
    REPORT_FILE_PARITY,
    REPORT_MANIFEST,
)
from tallyline.plans.audits_sql import EXTRACT_ISOLATION_AUDIT
from tallyline.plans.extracts_sql import ZONE_DETAIL
from tallyline.plans.shared_sql import first, real_value, stripped
from tallyline.plans.summaries_sql import ZONE_SUMMARY

_MAILABLE_ZONE_LINES = "(FROM tracker_lines WHERE starts_with(zone_code, 'ZN'))"

ZONE_CONTACTS = f"""
SELECT *, is_valid AND first_row_seq = min(first_row_seq) OVER (PARTITION BY zone_code, is_valid)
    AS is_chosen
FROM (
    SELECT min(row_seq) AS first_row_seq, zone_code, zone_name, zone_email, count(*) AS line_count,
        {real_value("zone_email")} IS NOT NULL AS is_valid
    FROM {_MAILABLE_ZONE_LINES} GROUP BY ALL
)
"""

ZONE_CC_LISTS = f"""
SELECT zone_code, coalesce(string_agg(address, '; ' ORDER BY seen), '') AS cc_list,
    count(address) AS cc_count
FROM (
    SELECT zone_code, {real_value("area_email")} AS address, min(row_seq) AS seen
    FROM {_MAILABLE_ZONE_LINES} GROUP BY ALL
) GROUP BY zone_code
"""

_COPY_ADDRESSES = """SELECT
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(addresses)))), '; '), '')
    FROM copy_routes route"""

DIVISION_ADDRESS_LISTS = f"""
WITH divisions AS (
    SELECT division_code, {first("affiliate")} AS affiliate,
        {first("division_name")} AS division_name
    FROM tracker_lines WHERE division_code IS NOT NULL GROUP BY division_code
), recipients AS (
    SELECT division_code, string_agg({real_value("email")}, '; ' ORDER BY entry_seq) AS to_list,
        count({real_value("email")}) AS to_count
    FROM division_recipients GROUP BY division_code
)
SELECT divisions.*, coalesce(to_list, '') AS to_list, coalesce(to_count, 0) AS to_count,
    if(affiliate IN (SELECT affiliate FROM copy_routes WHERE list_kind = 'cc'),
        ({_COPY_ADDRESSES} WHERE list_kind = 'cc' AND route.affiliate = divisions.affiliate),
        ({_COPY_ADDRESSES} WHERE list_kind = 'default_cc')) AS cc_list,
    ({_COPY_ADDRESSES} WHERE list_kind = 'bcc') AS bcc_list
FROM divisions LEFT JOIN recipients USING (division_code)
"""

_ZONES = f"""(
    SELECT zone_code, any_value(zone_name) FILTER (is_chosen) AS zone_name,
        any_value({stripped("zone_email")}) FILTER (is_chosen) AS to_list
    FROM ({ZONE_CONTACTS}) GROUP BY zone_code
)"""

_OWNER_ELIGIBILITY = f"""(
    SELECT owners.*, 'reports@example.com' AS sender, summary_path, detail_path AS attachment_path,
        if(axis = 'Zone', 'Zone Summary Report', concat(division_name, ': Request Status'))
            || ' as of 2026-07-01' AS subject,
        CASE
            WHEN axis = 'Division' AND NOT EXISTS (
                FROM division_recipients entry WHERE entry.division_code = owners.owner_code)
                THEN 'no_mapping'
            WHEN coalesce(to_list, '') = '' THEN 'no_valid_address'
            WHEN detail_path IS NULL THEN 'no_detail_file'
            WHEN summary_path IS NULL THEN 'no_summary'
            WHEN header_row IS NULL THEN 'unreadable_summary'
        END AS reason
    FROM (
        SELECT 'Zone' AS axis, zone_code AS owner_code, * FROM {_ZONES}
        UNION ALL BY NAME
        SELECT 'Division' AS axis, division_code AS owner_code, * FROM ({DIVISION_ADDRESS_LISTS})
    ) owners
    LEFT JOIN ({LATEST_REPORT_FILES}) USING (axis, owner_code)
    LEFT JOIN ({REPORT_ANCHORS}) ON file_path = summary_path AND sheet_name = axis
)"""

SKIPPED_OWNERS = f"SELECT axis, owner_code, reason FROM {_OWNER_ELIGIBILITY} WHERE reason IS NOT NULL"

ZONE_MESSAGES = f"""
SELECT zone_code, zone_name, to_list, cc_list, sender, subject, summary_path, attachment_path
FROM {_OWNER_ELIGIBILITY} WHERE axis = 'Zone' AND reason IS NULL
"""

DIVISION_MESSAGES = f"""
SELECT division_code, affiliate, division_name, to_list, to_count, cc_list, bcc_list, sender,
    subject, summary_path, attachment_path
FROM {_OWNER_ELIGIBILITY} WHERE axis = 'Division' AND reason IS NULL
"""

_ENTRY_PREFIX_PATTERN = r"(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{6})?) - Displayed email for "


def _address_list_at_offset(offset: int, prefix: str) -> str:
    return f"""(
    SELECT substr(line_text, {len(prefix) + 1}) FROM mail_log below
    WHERE below.log_path = entry.log_path AND below.line_no = entry.line_no + {offset}
        AND starts_with(below.line_text, '{prefix}'))"""


MAIL_LOG_ENTRIES = rf"""
WITH entry AS (
    SELECT log_path, line_no,
        regexp_extract(line_text, '{_ENTRY_PREFIX_PATTERN}Division ([^ ]+) \((.*)\)$',
            ['time', 'code', 'name']) AS division,
        regexp_extract(line_text, '{_ENTRY_PREFIX_PATTERN}([^ ]+) \((.*)\) - (.*)$',
            ['time', 'code', 'name', 'address']) AS zone
    FROM mail_log
)
SELECT log_path, line_no, 'Division' AS axis, try_cast(division.time AS TIMESTAMP) AS logged_at,
    division.code AS owner_code, division.name AS owner_name,
    {_address_list_at_offset(1, "   TO: ")} AS to_list, {_address_list_at_offset(2, "   CC: ")} AS cc_list,
    {_address_list_at_offset(3, "   BCC: ")} AS bcc_list
FROM entry WHERE logged_at IS NOT NULL
UNION ALL
SELECT log_path, line_no, 'Zone', try_cast(zone.time AS TIMESTAMP) AS logged_at, zone.code,
    zone.name, zone.address, NULL, NULL
FROM entry WHERE logged_at IS NOT NULL AND division.time = ''
"""

MAIL_LOG_STRAYS = f"""
SELECT * FROM mail_log ANTI JOIN (
    SELECT log_path, line_no + unnest([
        0, if(axis = 'Zone' OR to_list IS NULL, 0, 1),
        if(cc_list IS NULL, 0, 2), if(bcc_list IS NULL, 0, 3)
    ]) AS line_no
    FROM ({MAIL_LOG_ENTRIES})
) USING (log_path, line_no)
WHERE line_text <> ''
"""

MAIL_LOG_AUDIT = f"""
SELECT axis, owner_code, logged_at::DATE AS log_date, count(*) AS messages,
    count(*) FILTER (axis = 'Zone' AND NOT EXISTS (
        FROM tracker_lines
        WHERE {stripped("zone_code")} = owner_code
            AND lower({real_value("zone_email")}) = lower({stripped("to_list")})
    )) AS misaddressed,
    min(logged_at) AS first_at, max(logged_at) AS last_at
FROM ({MAIL_LOG_ENTRIES}) GROUP BY 1, 2, 3 HAVING messages > 1 OR misaddressed > 0
"""

RUN_TOTALS = f"""
SELECT coalesce(run_at, logged_at)::DATE AS run_date, axis,
    count(*) FILTER (report_kind = 'summary') AS summary_files,
    count(*) FILTER (report_kind = 'detail') AS detail_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes, count(logged_at) AS messages,
    count(DISTINCT owner_code) FILTER (logged_at IS NOT NULL) AS owners_mailed,
    coalesce(sum(len([part FOR part IN string_split(to_list, ';') IF trim(part, ' ') <> ''])), 0)
        ::BIGINT AS recipients
FROM (FROM ({REPORT_MANIFEST}) UNION ALL BY NAME FROM ({MAIL_LOG_ENTRIES}))
WHERE axis IS NOT NULL GROUP BY 1, 2
"""

MESSAGES_STILL_DUE = f"""
SELECT axis, owner_code, to_list, cc_list, bcc_list, subject, attachment_path
FROM {_OWNER_ELIGIBILITY}
ANTI JOIN (FROM ({MAIL_LOG_ENTRIES}) WHERE logged_at::DATE = '2026-07-01') USING (axis, owner_code)
WHERE reason IS NULL
"""

ZONE_REPORTS = f"""
SELECT 'summary' AS report_kind, zone_code, 'Zone_Reports_20260701' AS run_folder, file_name,
    count(*) AS data_rows, max(requests_raised) FILTER (is_total) AS requests
FROM ({ZONE_SUMMARY}) GROUP BY ALL
UNION ALL
SELECT 'detail', zone_code, 'Zone_Consolidated_Files_20260701_060000', file_name, count(*),
    count(DISTINCT request_id)
FROM ({ZONE_DETAIL}) GROUP BY ALL
"""

DAILY_ZONE_OUTCOMES = f"""
WITH reports AS ({ZONE_REPORTS})
SELECT zone_code, CASE
        WHEN to_list IS NULL THEN 'no_valid_address'
        WHEN detail.file_name IS NULL THEN 'no_detail_file'
        WHEN summary.file_name IS NULL THEN 'no_summary'
        WHEN 20 * abs(detail.requests - summary.requests) > summary.requests THEN 'held'
        ELSE 'ready' END AS outcome,
    to_list, summary.file_name AS summary_file, detail.file_name AS detail_file,
    summary.requests AS requests_raised, detail.requests AS detail_requests
FROM {_ZONES}
LEFT JOIN (FROM reports WHERE report_kind = 'summary') summary USING (zone_code)
LEFT JOIN (FROM reports WHERE report_kind = 'detail') detail USING (zone_code)
"""

RELEASE_VERDICTS = f"""
WITH latest AS (FROM ({LATEST_REPORT_FILES}) WHERE axis = 'Zone'),
faulty AS (SELECT owner_code FROM ({REPORT_FILE_PARITY}) WHERE axis = 'Zone'),
measured AS (
    SELECT owner_code AS zone_code,
        coalesce(summary_files, 0) AS summary_files, coalesce(detail_files, 0) AS detail_files,
        detail_requests,
        CASE WHEN detail_requests IS NOT NULL THEN coalesce(misfiled, 0) END AS foreign_rows,
        requests_raised, coalesce(wrong, 0) AS bad_totals
    FROM latest FULL JOIN faulty USING (owner_code)
    LEFT JOIN (SELECT file_path AS detail_path, count(DISTINCT request_id) AS detail_requests
        FROM filed_lines GROUP BY 1) USING (detail_path)
    LEFT JOIN (SELECT file_path AS detail_path, sum(filed_count)::BIGINT AS misfiled
        FROM ({EXTRACT_ISOLATION_AUDIT}) WHERE finding = 'wrong_owner' GROUP BY 1)
        USING (detail_path)
    LEFT JOIN (SELECT file_path AS summary_path, first(figure ORDER BY row_no) AS requests_raised
        FROM ({ARCHIVED_SUMMARY_FIGURES}) WHERE is_total AND field_name = 'requests_raised'
        GROUP BY 1) USING (summary_path)
    LEFT JOIN (SELECT file_path AS summary_path, count(*) AS wrong
        FROM ({ARCHIVED_TOTAL_AUDIT}) GROUP BY 1) USING (summary_path)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN zone_code IN (FROM faulty) THEN 'files' END,
        CASE WHEN foreign_rows > 0 THEN 'foreign_rows' END,
        CASE WHEN bad_totals > 0 THEN 'bad_totals' END,
        CASE WHEN 20 * abs(detail_requests - requests_raised) > abs(requests_raised)
            THEN 'drift' END) AS stop_reasons
    FROM measured
)
SELECT *, CASE WHEN stop_reasons <> '' THEN 'stop'
        WHEN detail_requests IS NULL OR requests_raised IS NULL THEN 'unchecked'
        ELSE 'pass' END AS verdict,
    bool_or(stop_reasons <> '') OVER () AS run_held
FROM judged
"""

DRAFT_ATTACHMENTS = f"""
WITH messages AS (
    SELECT 'Zone' AS axis, zone_code AS owner_code, to_list, subject, attachment_path
    FROM ({ZONE_MESSAGES})
    UNION ALL SELECT 'Division', division_code, to_list, subject, attachment_path
    FROM ({DIVISION_MESSAGES})
), complete AS (
    SELECT axis, owner_code, count(*) AS attachments,
        sum(octet_length(file_bytes))::BIGINT AS attachment_bytes,
        string_agg(sha256(file_bytes), ',' ORDER BY part_no) AS attachment_digests
    FROM messages CROSS JOIN range(1, 100) parts(part_no) JOIN report_contents
        ON file_path = attachment_path[:-6] || IF(part_no = 1, '', '_' || part_no) || '.xlsx'
    GROUP BY ALL HAVING count(*) = max(part_no)
)
SELECT axis, owner_code, to_list, subject,
    IF(attachments IS NULL, 'missing_attachment', 'drafted') AS outcome,
    attachments, attachment_bytes, attachment_digests
FROM messages LEFT JOIN complete USING (axis, owner_code)
"""

SEALED_REPORTS = f"""
SELECT zone_code, run_folder, 'intact' AS state, ((data_rows - 1) // 1048575 + 1)::BIGINT AS files
FROM ({ZONE_REPORTS})
"""
