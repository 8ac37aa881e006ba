"""DuckDB reference queries for `tallyline.plans.archive`."""

from tallyline.plans.shared_sql import stripped

_SHEET_KEYS = "file_path, sheet_name"
_REPORT_PATH_PATTERN = (
    r"(?:^|/)((Zone|Division)_(Reports_\d{8}|Consolidated_Files_\d{8}_\d{6}))"
    r"/(Zone|Division)_(Summary|Consolidated)_([^_/]+)_[^/]*\.xlsx$"
)

REPORT_MANIFEST = f"""
WITH parts AS (
    SELECT file_path, unnest(regexp_extract(
        file_path, '{_REPORT_PATH_PATTERN}', ['run_folder', 'axis', 'run', 'file_axis', 'word', 'code']))
    FROM report_files
), reports AS (
    SELECT *, if(word = 'Summary', 'summary', 'detail') AS kind,
        if(word = 'Summary', try_strptime(run, 'Reports_%Y%m%d'),
            try_strptime(run, 'Consolidated_Files_%Y%m%d_%H%M%S')) AS run_at
    FROM parts WHERE axis = file_axis AND year(run_at) > 0
)
SELECT file_path, coalesce(kind, 'other') AS report_kind, axis, code AS owner_code, run_folder,
    run_at, size_bytes
FROM report_files LEFT JOIN reports USING (file_path)
"""

_LATEST_RUN_MANIFEST = f"""(
    FROM ({REPORT_MANIFEST}) QUALIFY run_at = max(run_at) OVER (PARTITION BY axis, report_kind)
)"""

LATEST_RUNS = (
    f"SELECT DISTINCT axis, report_kind, run_folder, run_at FROM {_LATEST_RUN_MANIFEST}"
)

LATEST_REPORT_FILES = f"""
SELECT axis, owner_code, min(file_path) FILTER (report_kind = 'summary') AS summary_path,
    min(file_path) FILTER (report_kind = 'detail') AS detail_path,
    count(*) FILTER (report_kind = 'summary') AS summary_files,
    count(*) FILTER (report_kind = 'detail') AS detail_files
FROM {_LATEST_RUN_MANIFEST} GROUP BY ALL
"""

REPORT_FILE_PARITY = f"""
WITH known AS (
    FROM (
        SELECT 'Zone' AS axis, {stripped("zone_code")} AS owner_code FROM tracker_lines
        UNION SELECT 'Division', {stripped("division_code")} FROM tracker_lines
    ) WHERE owner_code <> ''
)
SELECT axis, owner_code, known.axis IS NOT NULL AS in_tracker,
    coalesce(summary_files, 0) AS summary_files, coalesce(detail_files, 0) AS detail_files
FROM known FULL JOIN ({LATEST_REPORT_FILES}) USING (axis, owner_code)
WHERE NOT in_tracker OR summary_files IS DISTINCT FROM 1 OR detail_files IS DISTINCT FROM 1
"""

_EXPANDED_CELLS = f"""(
    SELECT {_SHEET_KEYS}, row_no,
        unnest(range(source_col, source_col + greatest(col_span, 1))) AS col_no,
        cell_text, source_row, source_col
    FROM (
        SELECT {_SHEET_KEYS}, cell_text, col_span, row_no AS source_row, col_no AS source_col,
            unnest(range(row_no, row_no + greatest(row_span, 1))) AS row_no
        FROM report_cells
    )
)"""

REPORT_MERGED_CELLS = f"""
SELECT * FROM {_EXPANDED_CELLS}
QUALIFY row_number() OVER (
    PARTITION BY {_SHEET_KEYS}, row_no, col_no ORDER BY source_row, source_col) = 1
"""

REPORT_ANCHORS = f"""
WITH marked AS (
    SELECT *, contains(cell_text, if(sheet_name = 'Zone', 'Area Name', 'Affiliate'))
        AND row_no BETWEEN 1 AND 14 AND col_no BETWEEN 1 AND 29 AS is_anchor
    FROM report_cells WHERE sheet_name IN ('Zone', 'Division')
), sheets AS (
    SELECT {_SHEET_KEYS}, min(row_no) FILTER (is_anchor AND col_no <= 19) AS header_row,
        first(col_no ORDER BY row_no, col_no) FILTER (is_anchor AND col_no <= 19) AS start_col,
        coalesce(min(row_no) FILTER (is_anchor), if(sheet_name = 'Zone', 7, 3)) AS template_row
    FROM marked GROUP BY {_SHEET_KEYS}
)
SELECT sheets.*, if(sheet_name = 'Zone', NULL, coalesce(min(row_no) FILTER (
        col_no = 1 AND contains(cell_text, 'Total') AND row_no - template_row BETWEEN 1 AND 19
    ), template_row + 6)) AS total_row
FROM sheets JOIN ({REPORT_MERGED_CELLS}) USING ({_SHEET_KEYS})
GROUP BY {_SHEET_KEYS}, header_row, start_col, template_row
"""

REPORT_HEADER_MAP = f"""
WITH headers AS (
    SELECT {_SHEET_KEYS}, col_no, {stripped("cell_text")} AS header_text
    FROM ({REPORT_ANCHORS}) JOIN ({REPORT_MERGED_CELLS}) USING ({_SHEET_KEYS})
    WHERE row_no = template_row AND col_no BETWEEN 1 AND 29 AND header_text <> ''
), taken AS (
    SELECT {_SHEET_KEYS}, field_name, col_no, header_text, test_seq
    FROM headers JOIN header_tests USING (sheet_name)
    WHERE coalesce(header_text = equal_to, true) AND coalesce(contains(header_text, has_text), true)
        AND coalesce(contains(header_text, also_has), true)
        AND coalesce(NOT contains(header_text, lacks_text), true)
    QUALIFY test_seq = min(test_seq) OVER (PARTITION BY {_SHEET_KEYS}, col_no)
)
SELECT * FROM taken QUALIFY col_no = max(col_no) OVER (PARTITION BY {_SHEET_KEYS}, field_name)
"""

_TABLE_COLUMNS = f"""(
    SELECT {_SHEET_KEYS}, header_row, start_col, col_no, {stripped("cell_text")} AS header_text
    FROM ({REPORT_ANCHORS}) JOIN report_cells USING ({_SHEET_KEYS})
    WHERE row_no = header_row AND col_no >= start_col AND header_text <> ''
    QUALIFY col_no - start_col + 1 = row_number() OVER (PARTITION BY {_SHEET_KEYS} ORDER BY col_no)
)"""

REPORT_TABLE_CELLS = f"""
WITH table_columns AS {_TABLE_COLUMNS}, filled AS (
    SELECT DISTINCT {_SHEET_KEYS}, header_row, row_no
    FROM table_columns JOIN report_cells USING ({_SHEET_KEYS}, col_no)
    WHERE row_no > header_row AND {stripped("cell_text")} <> ''
), spaced AS (
    SELECT *,
        row_no - lag(row_no, 1, header_row) OVER (PARTITION BY {_SHEET_KEYS} ORDER BY row_no) AS step
    FROM filled
), data_rows AS (
    SELECT {_SHEET_KEYS}, row_no, row_number() OVER downwards AS data_row_no FROM spaced
    WINDOW downwards AS (PARTITION BY {_SHEET_KEYS} ORDER BY row_no)
    QUALIFY max(step) OVER downwards <= 2
)
SELECT {_SHEET_KEYS}, row_no, col_no, data_row_no, header_text, {stripped("cell_text")} AS cell_text,
    count(*) FILTER (col_no - start_col < 2 AND lower({stripped("cell_text")}) = 'total')
        OVER (PARTITION BY {_SHEET_KEYS}, row_no) > 0 AS is_total
FROM data_rows JOIN table_columns USING ({_SHEET_KEYS})
LEFT JOIN report_cells USING ({_SHEET_KEYS}, row_no, col_no)
"""

REPORT_TABLE_SIZES = f"""
WITH hidden AS (
    SELECT DISTINCT {_SHEET_KEYS}, row_no, col_no, true AS is_hidden
    FROM {_EXPANDED_CELLS} JOIN ({REPORT_ANCHORS}) USING ({_SHEET_KEYS})
    WHERE source_row >= header_row AND (row_no <> source_row OR col_no <> source_col)
)
SELECT {_SHEET_KEYS}, count(DISTINCT col_no)::INT AS column_count,
    count(DISTINCT row_no)::INT AS row_count,
    (count(DISTINCT row_no) FILTER (is_total))::INT AS total_rows,
    (count(row_no) - count(is_hidden))::INT AS cell_count
FROM {_TABLE_COLUMNS} LEFT JOIN ({REPORT_TABLE_CELLS}) USING ({_SHEET_KEYS}, col_no)
LEFT JOIN hidden USING ({_SHEET_KEYS}, row_no, col_no)
GROUP BY {_SHEET_KEYS}
"""

ARCHIVED_SUMMARY_FIGURES = rf"""
SELECT file_path, row_no, field_name, axis, owner_code, run_at, row_label, is_total,
    try_cast(regexp_extract(cell_text, '^(-?\d{{1,15}})(\.0)?$', 1) AS BIGINT) AS figure
FROM (
    SELECT *, first_value(cell_text) OVER (PARTITION BY {_SHEET_KEYS}, row_no ORDER BY col_no)
        AS row_label
    FROM ({REPORT_TABLE_CELLS})
)
JOIN ({REPORT_HEADER_MAP}) USING ({_SHEET_KEYS}, col_no)
JOIN ({REPORT_MANIFEST}) USING (file_path)
WHERE report_kind = 'summary' AND sheet_name = axis AND field_name
    NOT IN ('area_label', 'area_manager', 'affiliate', 'division_code', 'division_name')
"""

ARCHIVED_TOTAL_AUDIT = f"""
SELECT file_path, field_name, owner_code, run_at,
    max(figure) FILTER (row_no = total_row) AS stated_total,
    coalesce(sum(figure) FILTER (row_no < total_row), 0)::BIGINT AS row_sum,
    stated_total - row_sum AS difference,
    count(*) FILTER (row_no < total_row AND figure IS NULL) AS unreadable_cells
FROM (
    SELECT *, min(row_no) FILTER (is_total) OVER (PARTITION BY file_path) AS total_row
    FROM ({ARCHIVED_SUMMARY_FIGURES}) WHERE axis = 'Zone'
)
WHERE total_row IS NOT NULL
GROUP BY file_path, field_name, owner_code, run_at HAVING difference IS DISTINCT FROM 0
"""
