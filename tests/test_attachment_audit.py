"""Tests for the attachment read-back audit. The corrupt files are synthetic."""

import re
import zipfile
from collections import defaultdict
from pathlib import Path

import duckdb
from pyarrow import parquet

from tallyline.jobs.attachments import run_attachment_audit
from tallyline.plans import archive_sql, audits
from tallyline.schema import AUDITED_COLUMNS, AXES, TRACKER_HEADERS
from tallyline.sources.archive import Archive
from tests.builders import make_tracker, values
from tests.spreadsheets import read_cell_texts, make_tracker_workbook

RUN_TIMESTAMP = "20260701_060000"
COUNT_COLUMNS = (
    "parts",
    "unreadable_parts",
    "data_rows",
    "foreign_rows",
    "unknown_rows",
)


def test_assigns_verdict_for_each_failure_type_and_reports_failing_rows(
    spark, tmp_path, output
):
    owned_line = {
        "request_id": "R2",
        "item_code": "",
        "area_code": " IA1",
        "quantity": None,
    }
    parts = {
        ("ZN1", ""): make_tracker_workbook({}, {}),
        ("ZN1", "_2"): make_tracker_workbook(owned_line),
        ("ZN2", ""): make_tracker_workbook({"quantity": 9}, {}),
        ("ZN3", ""): make_tracker_workbook({"request_id": "r1"}),
        ("ZN4", ""): make_tracker_workbook(),
        ("ZN5", ""): make_tracker_workbook({})[:300],
        ("ZN6", ""): b"PK",
        ("ZN6", "_3"): make_tracker_workbook({}),
    }
    run_dir = Path(tmp_path, "archive", f"Zone_Consolidated_Files_{RUN_TIMESTAMP}")
    run_dir.mkdir(parents=True)
    for (owner_code, part_suffix), content in parts.items():
        (
            run_dir
            / f"Zone_Consolidated_{owner_code}_Name_{RUN_TIMESTAMP}{part_suffix}.xlsx"
        ).write_bytes(content)
    padded_line = {
        **owned_line,
        "item_code": None,
        "area_code": "IA1\t",
        "zone_code": "ZN1 ",
    }
    tracker_df = make_tracker(spark, {}, padded_line)

    result = run_attachment_audit(
        tracker_df, Archive.from_folder(spark, str(run_dir.parent)), output
    )

    assert values(result.rows, "owner_code", *COUNT_COLUMNS, "verdict") == [
        ("ZN1", 2, 0, 3, 0, 0, "ok"),
        ("ZN2", 1, 0, 2, 1, 1, "foreign_rows"),
        ("ZN3", 1, 0, 1, 0, 1, "unknown_rows"),
        ("ZN4", 1, 0, 0, 0, 0, "empty"),
        ("ZN5", 1, 1, 0, 0, 0, "unreadable_parts"),
        ("ZN6", 2, 1, 1, 1, 0, "missing_part"),
    ]
    assert values(result.tables["findings"], "owner_code", "row_no", "finding") == [
        *(("ZN2", 2, "unknown"), ("ZN2", 3, "foreign")),
        *(("ZN3", 2, "unknown"), ("ZN6", 2, "foreign")),
    ]
    assert values(result.tables["unreadable"], "owner_code") == ["ZN5", "ZN6"]
    assert result.figures["zones_ok"] == 1 and sum(result.figures.values()) == 6


def test_zero_byte_part_is_reported_as_unreadable_not_missing(spark, tmp_path, output):
    run_dir = Path(tmp_path, "archive 1+2", f"Zone_Consolidated_Files_{RUN_TIMESTAMP}")
    run_dir.mkdir(parents=True)
    parts = {
        ("ZN1", ""): make_tracker_workbook({}),
        ("ZN1", "_2"): b"",
        ("ZN2", ""): b"",
    }
    for (owner_code, part_suffix), content in parts.items():
        (
            run_dir
            / f"Zone_Consolidated_{owner_code}_A 100%_{RUN_TIMESTAMP}{part_suffix}.xlsx"
        ).write_bytes(content)
    archive = Archive.from_folder(spark, str(run_dir.parent))

    result = run_attachment_audit(make_tracker(spark, {}), archive, output)

    assert values(result.rows, "owner_code", *COUNT_COLUMNS, "verdict") == [
        ("ZN1", 2, 1, 1, 0, 0, "unreadable_parts"),
        ("ZN2", 1, 1, 0, 0, 0, "unreadable_parts"),
    ]
    expected_sizes = sorted(
        (f"file:{path}", path.stat().st_size) for path in run_dir.iterdir()
    )
    assert values(archive.parts.dropna(), "file_path", "size_bytes") == expected_sizes


def normalize_record(request_id, item_code, quantity, area_code) -> tuple:
    parsed_quantity = (
        int(quantity) if re.fullmatch(r"-?\d{1,18}", str(quantity)) else None
    )
    return (
        request_id or None,
        item_code or None,
        parsed_quantity,
        (area_code or "").strip() or None,
    )


def read_records(content: bytes) -> list[tuple] | None:
    try:
        texts = next(iter(read_cell_texts(content).values()))
    except zipfile.BadZipFile:
        return None
    column_by_header = {
        text: col for (row, col), text in reversed(texts.items()) if row == 1
    }
    columns = [column_by_header.get(TRACKER_HEADERS[name]) for name in AUDITED_COLUMNS]
    data_rows = {row for row, _ in texts} - {1}
    return [
        normalize_record(*(texts.get((row, col)) for col in columns))
        for row in data_rows
    ]


def test_sample_data_matches_reference_implementation(spark, data_root):
    data_dir = data_root / "sf0.01"
    owners_by_record = defaultdict(set)
    for line in parquet.read_table(data_dir / "tracker_lines.parquet").to_pylist():
        owner_keys = (
            (axis.name, (line[axis.code_column] or "").strip()) for axis in AXES
        )
        owners_by_record[
            normalize_record(*(line[name] for name in AUDITED_COLUMNS))
        ].update(owner_keys)
    contents = parquet.read_table(data_dir / "report_contents.parquet").to_pylist()
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / "report_files.parquet")).create_view(
        "report_files"
    )
    latest_files = conn.sql(archive_sql.LATEST_REPORT_FILES).filter(
        "detail_path IS NOT NULL"
    )
    expected = []
    for axis, owner_code, path in latest_files.select(
        "axis, owner_code, detail_path"
    ).fetchall():
        is_part = re.compile(
            re.escape(path[:-5]) + r"(_([2-9]|[1-9]\d+))?\.xlsx"
        ).fullmatch
        parts = [
            read_records(file["file_bytes"])
            for file in contents
            if is_part(file["file_path"])
        ]
        row_owners = [
            owners_by_record.get(record) for part in parts for record in part or ()
        ]
        foreign_count = sum(
            (axis, owner_code) not in owners for owners in row_owners if owners
        )
        counts = (
            len(parts),
            parts.count(None),
            len(row_owners),
            foreign_count,
            row_owners.count(None),
        )
        expected.append((axis, owner_code, *counts))

    actual = audits.attachment_readback_audit(spark, str(data_dir))

    assert actual.columns == [
        "axis",
        "owner_code",
        "detail_path",
        *COUNT_COLUMNS,
        "verdict",
    ]
    assert values(actual, "axis", "owner_code", *COUNT_COLUMNS) == sorted(expected)
