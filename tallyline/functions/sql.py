"""Helpers for building Spark SQL expression strings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = re.sub(r"[\\']", r"\\\g<0>", text)
    # '$' could trigger variable substitution, and unusual whitespace is invisible in a query plan.
    escaped = re.sub(r"\$|[^\S ]", lambda match: f"\\u{ord(match[0]):04x}", escaped)
    return f"'{escaped}'"


def literals(texts: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, texts))


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name that may contain spaces or punctuation."""
    return "`" + name.replace("`", "``") + "`"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` returning the first true condition's label, else `otherwise` or null."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def first_non_null(value: str, order_by: str = "row_seq") -> str:
    """Build an aggregate for the first non-null `value` in a group, ordered by `order_by`."""
    return f"min_by({value}, IF({value} IS NULL, NULL, {order_by}))"


def concat_ordered(text: str, order_by: str, separator: str = "; ") -> str:
    """Build an aggregate that concatenates a group's non-null strings, ordered by `order_by`."""
    sorted_values = (
        f"sort_array(collect_list(struct({order_by}, {text} AS piece))).piece"
    )
    return f"array_join({sorted_values}, {literal(separator)})"


def exprs(*texts: str) -> list[Column]:
    """Convert SQL expression strings to Columns for ``agg``."""
    return [F.expr(text) for text in texts]


def named_exprs(**texts: str) -> dict[str, Column]:
    """Convert SQL expression strings to a name-to-Column mapping for ``withColumns``."""
    return {name: F.expr(text) for name, text in texts.items()}
