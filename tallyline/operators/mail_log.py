"""Parse and audit the text logs of previous email runs."""

from pyspark.sql import DataFrame

from tallyline.functions.dates import DATE_PATTERN, TIME_PATTERN
from tallyline.functions.sql import exprs, case_when, literal
from tallyline.functions.text import field, strip, usable

# Prefixes of the three recipient lines that follow a division entry, in order.
LIST_PREFIXES = {"to_list": "   TO: ", "cc_list": "   CC: ", "bcc_list": "   BCC: "}

# Entry line patterns. The capture groups are the owner name and, for zones, the email address.
_ENTRY_PREFIX_PATTERN = (
    rf"(?s)^{DATE_PATTERN} {TIME_PATTERN}(?:\.\d{{6}})? - Displayed email for "
)
_DIVISION_ENTRY_PATTERN = literal(_ENTRY_PREFIX_PATTERN + r"Division [^ ]+ \((.*)\)\z")
_ZONE_ENTRY_PATTERN = literal(_ENTRY_PREFIX_PATTERN + r"[^ ]+ \((.*)\) - (.*)\z")


def _group_log_lines(log_df: DataFrame) -> DataFrame:
    """Group each `head` line with its recipient lines, setting `logged_at` for valid entries.

    A recipient line's prefix gives its offset from the entry line, so grouping by the entry's
    line number reassembles multiline entries without sorting the log file.
    """
    offset_cases = " ".join(
        f"WHEN startswith(line_text, '{prefix}') THEN {offset}"
        for offset, prefix in enumerate(LIST_PREFIXES.values(), 1)
    )
    lines = log_df.filter("line_text <> ''").selectExpr(
        "*", f"CASE {offset_cases} ELSE 0 END AS distance"
    )
    keyed_lines = lines.selectExpr(
        "log_path", "line_no - distance AS line_no", "distance", "line_text"
    )
    pivot_exprs = (
        f"max(line_text) FILTER (WHERE distance = {offset}) AS {name}"
        for offset, name in enumerate(["head", *LIST_PREFIXES])
    )
    axis_conditions = {
        "Division": f"head RLIKE {_DIVISION_ENTRY_PATTERN}",
        "Zone": f"head RLIKE {_ZONE_ENTRY_PATTERN}",
    }
    timestamp_expr = "try_cast(substring_index(head, ' - ', 1) AS timestamp_ntz)"
    return (
        keyed_lines.groupBy("log_path", "line_no")
        .agg(*exprs(*pivot_exprs))
        .selectExpr("*", f"{case_when(axis_conditions)} AS axis")
        .selectExpr("*", f"IF(axis IS NULL, NULL, {timestamp_expr}) AS logged_at")
    )


def parse_log_entries(log_df: DataFrame) -> DataFrame:
    """Return one row per logged message, with its timestamp, owner and recipient lists."""
    recipients = {
        name: f"substr({name}, {len(prefix) + 1})"
        for name, prefix in LIST_PREFIXES.items()
    }
    axis_exprs = {
        "owner_code": (field("head", " ", 7), field("head", " ", 8)),
        "owner_name": [
            f"regexp_extract(head, {pattern}, 1)"
            for pattern in (_ZONE_ENTRY_PATTERN, _DIVISION_ENTRY_PATTERN)
        ],
        "to_list": (
            f"regexp_extract(head, {_ZONE_ENTRY_PATTERN}, 2)",
            recipients["to_list"],
        ),
        "cc_list": ("NULL", recipients["cc_list"]),
        "bcc_list": ("NULL", recipients["bcc_list"]),
    }
    column_exprs = (
        f"IF(axis = 'Zone', {zone_expr}, {division_expr}) AS {name}"
        for name, (zone_expr, division_expr) in axis_exprs.items()
    )
    entries = _group_log_lines(log_df).filter("logged_at IS NOT NULL")
    return entries.selectExpr("log_path", "line_no", "axis", "logged_at", *column_exprs)


def find_unparsed_lines(log_df: DataFrame) -> DataFrame:
    """Return non-empty lines that belong to no entry, such as fragments of a truncated entry."""
    lines = _group_log_lines(log_df).selectExpr(
        "*",
        f"posexplode(array(head, {', '.join(LIST_PREFIXES)})) AS (distance, line_text)",
    )
    is_unparsed = "logged_at IS NULL OR (distance > 0 AND axis = 'Zone')"
    unparsed_lines = lines.filter(f"line_text IS NOT NULL AND ({is_unparsed})")
    return unparsed_lines.selectExpr(
        "log_path", "line_no + distance AS line_no", "line_text"
    )


def audit_log_entries(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Find owners emailed more than once in a day, and zones emailed at the wrong address."""
    zone_addresses = lines.selectExpr(
        f"{strip('zone_code')} AS owner_code",
        f"lower({usable('zone_email')}) AS address",
        "true AS is_own",
    ).distinct()
    daily_keys = ["axis", "owner_code", "log_date"]
    sent_counts = (
        entries.selectExpr(
            "*", "date(logged_at) AS log_date", f"lower({strip('to_list')}) AS address"
        )
        .groupBy(*daily_keys, "address")
        .agg(
            *exprs(
                "count(*) AS sent",
                "min(logged_at) AS first_at",
                "max(logged_at) AS last_at",
            )
        )
    )
    joined = sent_counts.join(zone_addresses, ["owner_code", "address"], "left")
    daily_stats = joined.groupBy(*daily_keys).agg(
        *exprs(
            "sum(sent) AS messages",
            "sum(IF(axis = 'Zone' AND is_own IS NULL, sent, 0)) AS misaddressed",
            "min(first_at) AS first_at",
            "max(last_at) AS last_at",
        )
    )
    return daily_stats.filter("messages > 1 OR misaddressed > 0")
