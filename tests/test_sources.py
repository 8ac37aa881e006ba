"""Tests for reading inputs from CSV files, workbooks and text logs."""

import csv
import json
import random

import pytest

from tallyline.errors import JobError, MissingInputError
from tallyline.operators.cleaning import conform_tracker, with_rep_key
from tallyline.operators.facts import request_facts
from tallyline.schema import TRACKER_HEADERS
from tallyline.sources import paths
from tallyline.sources.archive import scan_text_logs
from tallyline.sources.tables import read_tables
from tests.builders import make_tracker, values
from tests.spreadsheets import sheet, make_tracker_workbook, make_workbook

# Synthetic strings chosen to exercise parsing edge cases.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "a\\",
        "null",
        "\\N",
        "#x",
        "010",
        "\ufeffx",
    ),
    *(
        " padded\t\xa0",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "a\0b",
        "é📦",
        'x,"y"\n' * 30_000,
    ),
    *("a\uffffb", "\uffff", "a\n\n\nb", '"\n"', "a\u2028b"),
]


@pytest.fixture(scope="module")
def small_blocks(spark):
    """Return a session that splits files into input partitions of a few lines each."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "600")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_spreadsheet_csv_exports_are_ordered_by_file_and_row(spark, tmp_path):
    header = "\ufeffAssigned Request Ids,Zone Terr Code,ABM Terr Code,ABM Name\r\n"
    (tmp_path / "b.csv").write_bytes(f"{header}R,Z,A,fourth\r\n".encode())
    (tmp_path / "a.csv").write_bytes(
        f"{header}R,Z,A,\r\nR,Z,A,second\r\nR,Z,A,other\r\n".encode()
    )
    tracker_df = conform_tracker(
        paths.open_tracker(spark, f"{tmp_path}/*.csv"), ["request_id"]
    )
    assert values(request_facts(tracker_df, ["area_manager"]), "area_manager") == [
        "second"
    ]


def test_tracker_workbook_drops_unknown_columns_and_detects_creator_column(
    spark, tmp_path
):
    headers = TRACKER_HEADERS | {"created_by": "Request created by", "sku": "Other"}
    (tmp_path / "t.xlsx").write_bytes(make_tracker_workbook({}, headers=headers))
    tracker_df = paths.open_tracker(spark, str(tmp_path / "t.xlsx"))
    assert "sku" not in tracker_df.columns
    assert values(with_rep_key(tracker_df, by_creator=True), "rep_key") == ["Clerk"]


def test_open_tracker_raises_on_corrupt_workbook(spark, tmp_path):
    (tmp_path / "t.xlsx").write_text("not a workbook")
    with pytest.raises(JobError, match="t.xlsx: BadZipFile"):
        paths.open_tracker(spark, str(tmp_path / "t.xlsx"))


def test_open_tracker_raises_on_empty_file_in_workbook_glob(spark, tmp_path):
    (tmp_path / "january.xlsx").write_bytes(make_tracker_workbook({}))
    (tmp_path / "february.xlsx").touch()
    with pytest.raises(JobError, match="february.xlsx: BadZipFile"):
        paths.open_tracker(spark, f"{tmp_path}/*.xlsx")


def test_open_routes_reads_json(spark, tmp_path):
    routes = [{"list_kind": "bcc", "addresses": ["file@example.com"]}]
    (tmp_path / "routes.json").write_text(json.dumps(routes, indent=2))
    actual = values(paths.open_routes(spark, str(tmp_path / "routes.json")))
    assert actual == [(None, "bcc", None, ["file@example.com"])]


def test_text_logs_are_numbered_by_line(spark, tmp_path):
    (tmp_path / "log.txt").write_bytes("first é\r\n\nthird".encode())
    actual = values(scan_text_logs(spark, str(tmp_path)), "line_no", "line_text")
    assert actual == [(1, "first é"), (2, ""), (3, "third")]


def test_log_line_numbers_are_preserved_across_partitions(splitting_spark, tmp_path):
    log_lines = [f"entry {i * 7919 % 1000}" for i in range(2000)]
    log_path = tmp_path / "desk 1+2 100%.txt"
    log_path.write_bytes("\r\n".join(log_lines).encode())
    splitting_spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        actual = values(scan_text_logs(splitting_spark, str(tmp_path)))
    finally:
        splitting_spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [(f"file:{log_path}", *line) for line in enumerate(log_lines, 1)]


def test_read_tables_error_lists_all_missing_tables(spark, tmp_path):
    with pytest.raises(MissingInputError, match="tracker_lines.*status_rules"):
        read_tables(spark, str(tmp_path), "tracker_lines", "status_rules")
