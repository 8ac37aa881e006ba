"""DuckDB equivalents of the queries in `tallyline.llm.queries` that can be expressed in SQL."""

INFILLING_EXAMPLES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || sha256('7:' || doc_id)[at_digit:at_digit + 7])::BIGINT
            FOR at_digit IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM split
), parts AS (
    SELECT *, coalesce(array_to_string(lines[1:low], ''), '') AS prefix,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:n], ''), '') AS suffix
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM parts
"""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS row_no,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT doc_id, row_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_repeat
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_repeat) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_repeat), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id, row_no
"""
