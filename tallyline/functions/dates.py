"""Date and time parsing, independent of time zone and locale."""

import re
from collections.abc import Sequence

from tallyline.functions.sql import literal
from tallyline.functions.text import byte_at, null_to_empty

YEAR_PATTERN = r"(?!0000)\d{4}"
DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Default date formats. Sections in brackets are optional.
DATE_FORMATS = ("yyyy-MM-dd[ HH:mm:ss]", "MM/dd/yyyy")
DATE_FIELDS = ("yyyy", "MM", "dd")

_PADDING = r"\p{IsWhite_Space}*"
_ISO_DATE_FORMAT = "yyyy-MM-dd"
_FORMAT_TOKEN_PATTERNS = {
    _ISO_DATE_FORMAT: f"({DATE_PATTERN})",
    "yyyy": f"(?<year>{YEAR_PATTERN})",
    "MM": r"(?<month>\d\d)",
    "dd": r"(?<day>\d\d)",
    "HH:mm:ss": TIME_PATTERN,
    "[": "(?:",
    "]": ")?",
}


def parse_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse a string as a date using the first matching entry in `formats`.

    Surrounding whitespace is ignored. Parsing is strict: other formats and invalid dates give null.
    """
    branches = (
        [f"WHEN {_is_iso_date(text)} THEN {text}"]
        if formats[0] == DATE_FORMATS[0]
        else []
    )
    branches += (_format_when_clause(text, date_format) for date_format in formats)
    return f"try_cast(CASE {' '.join(branches)} END AS DATE)"


def _format_when_clause(text: str, date_format: str) -> str:
    """Build a ``WHEN`` clause that converts a string in `date_format` to an ISO date string."""
    tokens = re.split(
        f"({'|'.join(map(re.escape, _FORMAT_TOKEN_PATTERNS))})", date_format
    )
    body = "".join(
        _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    pattern = literal(rf"^{_PADDING}{body}{_PADDING}\z")
    if _ISO_DATE_FORMAT in tokens:
        return f"WHEN {text} RLIKE {pattern} THEN regexp_extract({text}, {pattern}, 1)"
    replacement = literal("${year}-${month}-${day}")
    return f"WHEN {text} RLIKE {pattern} THEN regexp_replace({text}, {pattern}, {replacement})"


def _is_iso_date(text: str) -> str:
    """Detect the common ISO format without a regex; the cast validates the remaining digits."""
    non_null = null_to_empty(text)
    return f"""startswith({non_null}, '20')
        AND octet_length({non_null}) = IF(endswith({non_null}, ' 00:00:00'), 19, 10)
        AND {byte_at(text, 5)} = binary('-') AND {byte_at(text, 8)} = binary('-')
        AND contains(binary('0123456789'), {byte_at(text, 10)})"""


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"
