"""Profile the tracker and its owners before a run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyline.functions.sql import exprs, literal, quote_identifier
from tallyline.operators.cleaning import filter_valid_lines
from tallyline.operators.facts import request_facts
from tallyline.operators.rankings import top_k_values
from tallyline.schema import AXES, DIVISION, ZONE

PROFILED_COLUMNS = ("rto_reason", "rep_hq", "division_code")


def tracker_profile(lines: DataFrame) -> DataFrame:
    """Count rows, requests, zones and divisions in the raw tracker and each derived dataset."""

    def profile_step(step: str, df: DataFrame) -> DataFrame:
        has_divisions = "division_code" in df.columns
        return df.selectExpr(
            f"'{step}' AS step",
            "count(*) AS row_count",
            "count(DISTINCT request_id) AS requests",
            "count(DISTINCT zone_code) AS zones",
            f"{'count(DISTINCT division_code)' if has_divisions else 'bigint(NULL)'} AS divisions",
        )

    step_profiles = [
        profile_step("raw", lines),
        profile_step("facts", request_facts(lines, ["area_manager"])),
        profile_step("zone_detail", filter_valid_lines(lines, ZONE)),
        profile_step("division_detail", filter_valid_lines(lines, DIVISION)),
    ]
    return reduce(DataFrame.unionByName, step_profiles)


def owner_overview(lines: DataFrame) -> DataFrame:
    """Count the rows, distinct (area, manager) pairs and requests in each owner's reports."""

    def select_owner_columns(basis: str, df: DataFrame, code_column: str) -> DataFrame:
        owner_exprs = (f"'{basis}' AS basis", f"{code_column} AS owner_code")
        return df.selectExpr(*owner_exprs, "area_code", "area_manager", "request_id")

    report_inputs = [
        select_owner_columns(
            "zone_summary", request_facts(lines, ["area_manager"]), "zone_code"
        ),
        select_owner_columns(
            "zone_detail", filter_valid_lines(lines, ZONE), "zone_code"
        ),
        select_owner_columns(
            "division_detail", filter_valid_lines(lines, DIVISION), "division_code"
        ),
    ]
    count_exprs = exprs(
        "count(*) AS row_count",
        "count(DISTINCT struct(area_code, area_manager)) AS area_pairs",
        "count(DISTINCT request_id) AS requests",
    )
    return (
        reduce(DataFrame.unionByName, report_inputs)
        .groupBy("basis", "owner_code")
        .agg(*count_exprs)
    )


def top_column_values(
    lines: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent raw values and the non-null count of each given column."""
    stack_args = ", ".join(
        f"{literal(name)}, string({quote_identifier(name)})" for name in columns
    )
    unpivoted = lines.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, column_value)"
    )
    return top_k_values(unpivoted, ["column_name"], "column_value", k)


def top_reasons_per_owner(lines: DataFrame, k: int = 5) -> DataFrame:
    """Find the `k` most frequent return reasons in each zone and division extract."""
    extracts = (
        filter_valid_lines(lines, axis).selectExpr(
            f"'{axis.name}' AS axis", f"{axis.code_column} AS owner_code", "rto_reason"
        )
        for axis in AXES
    )
    reasons = reduce(DataFrame.unionByName, extracts)
    return top_k_values(reasons, ["axis", "owner_code"], "rto_reason", k).drop(
        "total_lines"
    )
