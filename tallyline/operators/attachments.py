"""Resolve and validate multi-part extract attachments.

A message must include every part and contain only its owner's rows.
"""

from pyspark.sql import DataFrame

from tallyline.functions.naming import parse_part_path
from tallyline.functions.sql import exprs, case_when, concat_ordered
from tallyline.functions.text import strip
from tallyline.operators.groups import SkewAwareGroups
from tallyline.schema import AXES

MESSAGE_KEY = ["axis", "owner_code"]

# Join key from attachment rows to tracker lines. Using a struct makes the comparison null-safe.
_RECORD_STRUCT = (
    "struct(nullif(request_id, '') AS request_id, nullif(item_code, '') AS item_code, quantity,"
    f" nullif({strip('area_code')}, '') AS area_code) AS record"
)


def attachment_parts(files: DataFrame) -> DataFrame:
    """Map each file to its candidate `attachment_path` and `part_no` pairs.

    Every file is part 1 of its own path, and is also a later part of another attachment if its
    name has a part suffix. `attachment_path` is the path of the first part.
    """
    candidate_structs = f"struct(file_path AS first_path, 1L AS part_no), {parse_part_path('file_path')}"
    parts = files.selectExpr(
        "*", f"inline(array({candidate_structs})) AS (attachment_path, part_no)"
    )
    return parts.filter("part_no IS NOT NULL")


def with_attachment_paths(owners: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Add `attachment_paths`: the `attachment_path`, then each part up to the last one listed.

    Paths of missing intermediate parts are included so that the export detects the gap.
    """
    last_part_agg = exprs("max(part_no) AS last_part")
    last_parts = (
        attachment_parts(file_listing.select("file_path"))
        .groupBy("attachment_path")
        .agg(*last_part_agg)
    )
    stem_expr = "left(attachment_path, length(attachment_path) - length('.xlsx'))"
    path_expr = (
        f"IF(part_no = 1, attachment_path, concat({stem_expr}, '_', part_no, '.xlsx'))"
    )
    return owners.join(last_parts, "attachment_path", "left").selectExpr(
        *owners.columns,
        f"transform(sequence(1, last_part), part_no -> {path_expr}) AS attachment_paths",
    )


def attachment_stats(drafts: DataFrame, contents: DataFrame) -> DataFrame:
    """Return the part count, total bytes and digests of each draft with all parts in `contents`."""
    stat_exprs = ("length(file_bytes) AS size", "sha2(file_bytes, 256) AS hex")
    parts = attachment_parts(contents.selectExpr("file_path", *stat_exprs))
    expected_attachments = drafts.selectExpr(
        *MESSAGE_KEY, "attachment_path", "size(attachment_paths) AS listed"
    )
    stats = (
        expected_attachments.join(parts, "attachment_path")
        .groupBy(*MESSAGE_KEY)
        .agg(
            *exprs(
                "count(*) AS attachments",
                "sum(size) AS attachment_bytes",
                f"{concat_ordered('hex', 'part_no', ',')} AS attachment_digests",
                "max(greatest(part_no, listed)) AS last_part",
            )
        )
    )
    return stats.filter("attachments = last_part").drop("last_part")


def find_unmatched_rows(attachment_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Return attachment rows with no matching tracker line for their `axis` and `owner_code`.

    `finding` is 'foreign' if the row matches another owner's line, and 'unknown' otherwise.
    """
    keyed_rows = attachment_rows.selectExpr(
        *MESSAGE_KEY, "file_path", "row_no", _RECORD_STRUCT
    )
    stack_args = ", ".join(f"'{axis.name}', {strip(axis.code_column)}" for axis in AXES)
    owner_records = lines.selectExpr(
        _RECORD_STRUCT, f"stack({len(AXES)}, {stack_args}) AS (axis, owner_code)"
    )
    known_records = lines.selectExpr(_RECORD_STRUCT, "true AS is_known")
    row_keys = ["file_path", "row_no"]
    unmatched_rows = SkewAwareGroups(
        keyed_rows, ["record", *MESSAGE_KEY], row_keys
    ).join(keyed_rows, owner_records.distinct(), "left_anti")
    flagged_rows = SkewAwareGroups(keyed_rows, ["record"], row_keys).join(
        unmatched_rows, known_records.distinct()
    )
    finding_expr = "IF(is_known, 'foreign', 'unknown') AS finding"
    return flagged_rows.selectExpr(*MESSAGE_KEY, *row_keys, "record.*", finding_expr)


def validate_attachments(
    owners: DataFrame, parts: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return each owner's part and row counts and a `verdict`: the first failed check, or 'ok'.

    `parts` holds each file's `part_no`, `error` and `data_rows`. `findings` holds the unmatched
    rows of those files.
    """
    part_stats = parts.groupBy(*MESSAGE_KEY).agg(
        *exprs(
            "count(*) AS parts",
            "count(error) AS unreadable_parts",
            "sum(data_rows) AS data_rows",
            "max(part_no) AS last_part",
        )
    )
    finding_counts = findings.groupBy(*MESSAGE_KEY).agg(
        *exprs(
            *(
                f"count_if(finding = '{kind}') AS {kind}_rows"
                for kind in ("foreign", "unknown")
            )
        )
    )
    failure_conditions = {
        "missing_part": "parts = 0 OR parts < last_part",
        **{
            column: f"{column} > 0"
            for column in ("unreadable_parts", "foreign_rows", "unknown_rows")
        },
        "empty": "data_rows = 0",
    }
    owner_stats = owners.join(part_stats, MESSAGE_KEY, "left").join(
        finding_counts, MESSAGE_KEY, "left"
    )
    verdict_expr = f"{case_when(failure_conditions, 'ok')} AS verdict"
    return owner_stats.fillna(0).selectExpr("* EXCEPT (last_part)", verdict_expr)
