"""Conform a tracker to its schema and validate its lines."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tallyline.functions.dates import DATE_FORMATS, parse_date
from tallyline.functions.sql import case_when, named_exprs, quote_identifier
from tallyline.functions.text import is_blank, strip, parse_integer
from tallyline.schema import (
    AXES,
    CREATOR_COLUMN_MARKERS,
    DATE_COLUMNS,
    TRACKER_HEADERS,
    TRACKER_TYPES,
    Axis,
    require_columns,
)

_HEADER_TO_COLUMN = {header: column for column, header in TRACKER_HEADERS.items()}


def normalize_column_names(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename columns using `headers` or the standard mapping, keeping the leftmost duplicate."""
    names = [
        headers.get(header) or _HEADER_TO_COLUMN.get(header, header)
        for header in lines.columns
    ]
    deduplicated_names = (
        name if names.index(name) == index else "_repeat"
        for index, name in enumerate(names)
    )
    return lines.toDF(*deduplicated_names).drop("_repeat")


def conform_tracker(
    lines: DataFrame, required: Iterable[str], optional: Iterable[str] = ()
) -> DataFrame:
    """Rename and cast columns to the tracker schema, raising if required columns are missing.

    Input columns may be named by their sheet headers. Missing `optional` columns are added as
    null. Columns outside the schema are dropped, except the one that identifies a request's
    creator. String quantities become null unless they are whole numbers.
    """
    lines = normalize_column_names(lines, {})
    require_columns(lines, ["row_seq", *required], "the tracker")
    column_types = {find_creator_column(lines.columns): "string", **TRACKER_TYPES}
    source_exprs = {
        name: quote_identifier(name) for name in lines.columns if name in column_types
    }
    source_exprs |= {name: "NULL" for name in optional if name not in source_exprs}
    if ("quantity", "string") in lines.dtypes:
        source_exprs["quantity"] = parse_integer("quantity")
    cast_exprs = (
        f"CAST({source_exprs[name]} AS {column_types[name]}) AS {quote_identifier(name)}"
        for name in source_exprs
    )
    return lines.selectExpr("row_seq", *cast_exprs)


def find_creator_column(columns: Sequence[str]) -> str:
    """Return the first column that identifies a request's creator, falling back to `rep_email`."""
    matches = (
        name
        for name in columns
        if any(marker in name.lower() for marker in CREATOR_COLUMN_MARKERS)
    )
    return next(matches, "rep_email")


def with_rep_key(lines: DataFrame, by_creator: bool) -> DataFrame:
    """Add `rep_key`, the key used to count reps. All rows use the same source column."""
    source_column = find_creator_column(lines.columns) if by_creator else "rep_email"
    return lines.withColumns(named_exprs(rep_key=quote_identifier(source_column)))


def _rejection_conditions(axis: Axis) -> dict[str, str]:
    """Map the rejection reasons for an axis's extracts to SQL predicates, in priority order."""
    conditions = {"no_owner_code": is_blank(axis.code_column)}
    if axis.needs_owner_name:
        conditions[f"no_{axis.name_column}"] = f"{axis.name_column} IS NULL"
    conditions["no_area_code"] = is_blank("area_code")
    conditions["no_area_manager"] = "area_manager IS NULL"
    return conditions


def has_required_keys(axis: Axis) -> str:
    """Return a SQL predicate for whether a line has all keys required by the axis's extracts."""
    return f"NOT ({' OR '.join(_rejection_conditions(axis).values())})"


def with_stripped_keys(lines: DataFrame, axis: Axis) -> DataFrame:
    """Strip surrounding whitespace from the key columns in `axis.stripped_columns`."""
    return lines.withColumns(
        named_exprs(**{name: strip(name) for name in axis.stripped_columns})
    )


def filter_valid_lines(lines: DataFrame, axis: Axis) -> DataFrame:
    """Keep lines that have the axis's required keys, and strip whitespace from their keys."""
    return with_stripped_keys(lines.filter(has_required_keys(axis)), axis)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each rejected line in full, once per rejecting `axis`, with the first `reason`."""
    stack_args = ", ".join(
        f"'{axis.name}', {case_when(_rejection_conditions(axis))}" for axis in AXES
    )
    checked_lines = lines.selectExpr(
        f"stack({len(AXES)}, {stack_args}) AS (axis, reason)", "*"
    )
    return checked_lines.filter("reason IS NOT NULL")


def with_parsed_dates(
    lines: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse the four free-text date columns. Unparseable values become null."""
    return lines.withColumns(
        named_exprs(**{name: parse_date(name, formats) for name in DATE_COLUMNS})
    )


def line_date_checks(
    lines: DataFrame, formats: Sequence[str] = DATE_FORMATS, key: str = "row_seq"
) -> DataFrame:
    """Return each line's `key`, parsed dates, unparseable date count and out-of-order flag."""
    parsed_lines = lines.selectExpr(
        key,
        *(f"{parse_date(name, formats)} AS {name}" for name in DATE_COLUMNS),
        *(f"{name} AS {name}_text" for name in DATE_COLUMNS),
    )
    parse_failure_flags = (
        f"int({name} IS NULL AND NOT {is_blank(f'{name}_text')})"
        for name in DATE_COLUMNS
    )
    out_of_order_conditions = (
        f"{earlier} > {later}" for earlier, later in combinations(DATE_COLUMNS, 2)
    )
    return parsed_lines.selectExpr(
        key,
        *DATE_COLUMNS,
        f"{' + '.join(parse_failure_flags)} AS unreadable_dates",
        f"coalesce({' OR '.join(out_of_order_conditions)}, false) AS out_of_order",
    )
