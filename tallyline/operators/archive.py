"""Index archived reports by owner and run, find the latest ones and extract their figures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.naming import (
    DETAIL,
    REPORT_KINDS,
    SUMMARY,
    report_path_pattern,
)
from tallyline.functions.sql import exprs, literal, literals
from tallyline.functions.text import field, strip
from tallyline.operators import grids
from tallyline.operators.groups import SkewAwareGroups
from tallyline.schema import AXES, Axis

# Summary sheet fields that hold labels rather than numeric values.
LABEL_FIELDS = (
    "area_label",
    "area_manager",
    "affiliate",
    "division_code",
    "division_name",
)

_TIMESTAMP_PATTERN = literal(r"\D+(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d).*")
_NUMBER_PATTERN = literal(r"^-?\d{1,15}(?:\.0)?\z")


def build_report_manifest(files: DataFrame) -> DataFrame:
    """Parse each file's kind, axis, owner and run from its path.

    Files with unrecognised paths get the kind 'other'.
    """
    # Explode the single match so predicate pushdown cannot duplicate the regex in later filters.
    matches_expr = f"regexp_extract_all(file_path, {literal(report_path_pattern())}, 0)"
    kind_mapping = literals(
        text for kind in REPORT_KINDS for text in (kind.file_word, kind.name)
    )
    timestamp_expr = f"regexp_replace(run_folder || '_000000', {_TIMESTAMP_PATTERN}, '$1-$2-$3 $4:$5:$6')"
    path_segments = files.selectExpr(
        "*", f"explode_outer({matches_expr}) AS tail"
    ).selectExpr(
        "*",
        f"{field('tail', '/', 1)} AS run_folder",
        f"{field('tail', '/', 2)} AS name",
    )
    parsed_files = path_segments.selectExpr(
        "*",
        f"{field('name', '_', 1)} AS axis",
        f"decode({field('name', '_', 2)}, {kind_mapping}) AS kind",
        f"{field('name', '_', 3)} AS owner_code",
        f"try_cast({timestamp_expr} AS timestamp_ntz) AS run_at",
    )
    return parsed_files.selectExpr(
        "file_path",
        "IF(run_at IS NULL, 'other', kind) AS report_kind",
        *(
            f"IF(run_at IS NULL, NULL, {c}) AS {c}"
            for c in ("axis", "owner_code", "run_folder")
        ),
        "run_at",
        "size_bytes",
    )


def get_latest_runs(manifest: DataFrame) -> DataFrame:
    """Return the latest run for each axis and report kind (at most four rows)."""
    latest_run_aggs = exprs(
        "max_by(run_folder, run_at) AS run_folder", "max(run_at) AS run_at"
    )
    return (
        manifest.groupBy("axis", "report_kind")
        .agg(*latest_run_aggs)
        .filter("run_at IS NOT NULL")
    )


def get_latest_report_files(manifest: DataFrame) -> DataFrame:
    """Return each owner's summary and extract from the latest runs, never from older ones."""
    latest_files = manifest.join(
        F.broadcast(get_latest_runs(manifest)), "run_folder", "left_semi"
    )
    kinds = (SUMMARY.name, DETAIL.name)
    return latest_files.groupBy("axis", "owner_code").agg(
        *exprs(
            *(
                f"min(file_path) FILTER (WHERE report_kind = '{k}') AS {k}_path"
                for k in kinds
            ),
            *(f"count_if(report_kind = '{k}') AS {k}_files" for k in kinds),
        )
    )


def count_report_files(
    lines: DataFrame, latest_files: DataFrame, axes: Sequence[Axis]
) -> DataFrame:
    """Return the latest file counts for every owner in the tracker or in `latest_files`.

    `has_wrong_files` is set unless the owner is in the tracker and has exactly one summary and
    one detail file.
    """
    stack_args = ", ".join(f"'{axis.name}', {strip(axis.code_column)}" for axis in axes)
    owners = lines.selectExpr(f"stack({len(axes)}, {stack_args}) AS (axis, owner_code)")
    known_owners = (
        owners.filter("owner_code <> ''").distinct().selectExpr("*", "true AS known")
    )
    file_counts = known_owners.join(
        latest_files, ["axis", "owner_code"], "full"
    ).selectExpr(
        "axis",
        "owner_code",
        "known IS NOT NULL AS in_tracker",
        "coalesce(summary_files, 0) AS summary_files",
        "coalesce(detail_files, 0) AS detail_files",
    )
    is_valid = "in_tracker AND summary_files = 1 AND detail_files = 1"
    return file_counts.selectExpr("*", f"NOT ({is_valid}) AS has_wrong_files")


def report_file_parity(lines: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Return known owners without exactly one file of each kind, and unknown owners with files."""
    return (
        count_report_files(lines, latest_files, AXES)
        .filter("has_wrong_files")
        .drop("has_wrong_files")
    )


def run_totals(manifest: DataFrame, log_entries: DataFrame) -> DataFrame:
    """Aggregate archived files and logged messages by date and axis."""
    group_keys = ["run_date", "axis"]
    reports = manifest.filter("run_at IS NOT NULL").selectExpr(
        "*", "date(run_at) AS run_date"
    )
    count_exprs = (
        f"count_if(report_kind = '{k.name}') AS {k.name}_files" for k in REPORT_KINDS
    )
    file_stats = reports.groupBy(*group_keys).agg(
        *exprs(*count_exprs, "sum(size_bytes) AS size_bytes")
    )
    recipient_count = "coalesce(regexp_count(to_list, '[^; ][^;]*'), 0)"
    grouped_entries = log_entries.selectExpr(
        "*", "date(logged_at) AS run_date"
    ).groupBy(*group_keys)
    message_stats = grouped_entries.agg(
        *exprs(
            "count(*) AS messages",
            "count(DISTINCT owner_code) AS owners_mailed",
            f"sum({recipient_count}) AS recipients",
        )
    )
    return file_stats.join(message_stats, group_keys, "full").fillna(0)


def extract_summary_figures(
    manifest: DataFrame, cells: DataFrame, header_rules: DataFrame
) -> DataFrame:
    """Extract the numeric values of all archived summaries by run, owner, row and field."""
    summaries = manifest.filter(f"report_kind = '{SUMMARY.name}'").selectExpr(
        "file_path", "axis AS sheet_name", "owner_code", "run_at"
    )
    numeric_fields = (
        grids.map_headers_to_fields(cells, header_rules)
        .filter(f"field_name NOT IN ({literals(LABEL_FIELDS)})")
        .groupBy(*grids.SHEET_KEYS)
        .agg(*exprs("collect_list(struct(field_name, col_no)) AS fields"))
    )
    cell_text = "get(cells, int(col_no - start_col)).text"
    return (
        grids.extract_table_rows(
            cells, per_sheet=summaries.join(numeric_fields, grids.SHEET_KEYS)
        )
        .filter("data_row_no > 0")
        .selectExpr("*", "inline(fields)")
        .filter("col_no - start_col BETWEEN 0 AND size(headers) - 1")
        .selectExpr(
            "file_path",
            "row_no",
            "field_name",
            "sheet_name AS axis",
            "owner_code",
            "run_at",
            "cells[0].text AS row_label",
            "is_total",
            f"IF({cell_text} RLIKE {_NUMBER_PATTERN}, bigint(substring_index({cell_text}, '.', 1)), NULL) AS figure",
        )
    )


def find_total_mismatches(figures: DataFrame) -> DataFrame:
    """Return archived zone summary fields whose first total is not the sum of the rows above it."""
    zone_figures = figures.filter("axis = 'Zone'")
    first_total_rows = (
        zone_figures.filter("is_total")
        .groupBy("file_path")
        .agg(*exprs("min(row_no) AS total_row"))
    )
    joined_df = SkewAwareGroups(zone_figures, ["file_path"], ["row_no"]).join(
        zone_figures, first_total_rows
    )
    field_totals = joined_df.groupBy(
        "file_path", "field_name", "owner_code", "run_at"
    ).agg(
        *exprs(
            "max(figure) FILTER (WHERE row_no = total_row) AS stated_total",
            "coalesce(sum(figure) FILTER (WHERE row_no < total_row), 0) AS row_sum",
            "count_if(row_no < total_row AND figure IS NULL) AS unreadable_cells",
            "count(total_row) > 0 AS has_total",
        )
    )
    return field_totals.filter(
        "has_total AND stated_total IS DISTINCT FROM row_sum"
    ).selectExpr(
        "* EXCEPT (unreadable_cells, has_total)",
        "stated_total - row_sum AS difference",
        "unreadable_cells",
    )
