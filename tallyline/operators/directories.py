"""Resolve canonical names, email addresses and towns for zones, areas and divisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.functions.funnel import area_label
from tallyline.functions.sql import exprs, first_non_null
from tallyline.operators.cleaning import filter_valid_lines
from tallyline.operators.facts import (
    AREA_KEYS,
    filter_facts_with_manager,
    request_facts,
)
from tallyline.schema import DIVISION, ZONE

_DIVISION_NAMES = ("affiliate", "division_name")


def count_variants(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of `columns` with its `line_count` and `first_row_seq`."""
    return lines.groupBy(*columns).agg(
        *exprs("count(*) AS line_count", "min(row_seq) AS first_row_seq")
    )


def first_non_null_by_key(
    variants: DataFrame, key: str, value_columns: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the first non-null value of each column per key, plus any extra `aggregates`.

    `variants` is the output of `count_variants`. Pre-aggregating this way keeps the pass over
    the lines a plain hash aggregation.
    """
    first_value_exprs = (
        f"{first_non_null(column, 'first_row_seq')} AS {column}"
        for column in value_columns
    )
    return variants.groupBy(key).agg(*exprs(*first_value_exprs, *aggregates))


def mode_by_key(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return each column's most frequent non-null string per key, taking the smallest on ties."""
    unpivoted_df = df.selectExpr(
        *keys, f"posexplode(array({', '.join(value_columns)})) AS (place, value)"
    )
    sort_key = "struct(-count, value)"
    mode_exprs = (
        f"min_by(value, {sort_key}) FILTER (WHERE place = {index} AND value IS NOT NULL) AS {name}"
        for index, name in enumerate(value_columns)
    )
    return (
        unpivoted_df.groupBy(*keys, "place", "value")
        .count()
        .groupBy(*keys)
        .agg(*exprs(*mode_exprs))
    )


def zone_directory(lines: DataFrame) -> DataFrame:
    """Return each zone's manager and email: the mode for summaries, first non-null for extracts."""
    value_columns = ["zone_name", "zone_email"]
    most_frequent_contacts = mode_by_key(
        request_facts(lines, value_columns), ["zone_code"], value_columns
    )
    variants = count_variants(
        filter_valid_lines(lines, ZONE), ["zone_code", *value_columns]
    )
    first_contacts = first_non_null_by_key(variants, "zone_code", value_columns)
    return most_frequent_contacts.selectExpr("'summary' AS basis", "*").unionByName(
        first_contacts.selectExpr("'detail' AS basis", "*")
    )


def area_directory(lines: DataFrame) -> DataFrame:
    """Return each area's most frequent email, first non-null HQ towns by request ID, and label."""
    hq_columns = ("area_hq", "rep_hq")
    facts = filter_facts_with_manager(
        request_facts(lines, ["area_manager", "area_email", *hq_columns])
    )
    email_stats = facts.groupBy(*AREA_KEYS, "area_email").agg(
        *exprs(
            "count(*) AS facts",
            *(
                f"min(IF({c} IS NULL, NULL, struct(request_id, {c} AS town))) AS {c}"
                for c in hq_columns
            ),
        )
    )
    areas = email_stats.groupBy(*AREA_KEYS).agg(
        *exprs(
            f"{first_non_null('area_email', 'struct(-facts, area_email)')} AS area_email",
            *(f"min({c}).town AS {c}" for c in hq_columns),
        )
    )
    return areas.selectExpr("*", f"{area_label()} AS area_label")


def division_names(lines: DataFrame) -> DataFrame:
    """Return the first non-null affiliate and name for each raw division code."""
    variants = count_variants(
        lines.filter("division_code IS NOT NULL"), ["division_code", *_DIVISION_NAMES]
    )
    return first_non_null_by_key(variants, "division_code", _DIVISION_NAMES)


def division_directory(lines: DataFrame) -> DataFrame:
    """Return each reported division's affiliate and name, flagging conflicting tracker values."""
    valid_lines = filter_valid_lines(lines, DIVISION)
    return division_directory_from_variants(
        count_variants(valid_lines, ["division_code", *_DIVISION_NAMES])
    )


def division_directory_from_variants(division_variants: DataFrame) -> DataFrame:
    """Build the division directory from `count_variants` over division code, affiliate and name."""
    divisions = first_non_null_by_key(
        division_variants,
        "division_code",
        _DIVISION_NAMES,
        "count(DISTINCT affiliate) AS affiliate_count",
        "count(DISTINCT division_name) AS name_count",
        "sum(line_count) AS line_count",
    )
    return divisions.selectExpr(
        "* EXCEPT (line_count)",
        "affiliate_count > 1 OR name_count > 1 AS has_conflict",
        "line_count",
    )
