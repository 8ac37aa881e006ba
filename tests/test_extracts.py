"""Tests for extracts and per-owner output files."""

import csv
import logging
import os
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet
from tallyline.jobs import publishing
from tallyline.jobs.publishing import Delivery
from tallyline.plans import inputs
from tallyline.schema import ZONE
from tallyline.sinks import file_tasks
from tallyline.sinks.owner_files import start_run_folder
from tallyline.sinks.sheets import get_extract_layout
from tests.builders import RUN_AT, make_tracker, values

ZONE_FOLDER = "Zone_Consolidated_Files_20260701_060000"
DIVISION_FOLDER = "Division_Consolidated_Files_20260701_060000"


def test_workbook_capacity_matches_excel_row_limit(output):
    assert Delivery(output, RUN_AT).capacity(get_extract_layout(ZONE)) == 1_048_575
    assert (
        Delivery(output, RUN_AT, rows_per_file=10**9).capacity(get_extract_layout(ZONE))
        == 1_048_575
    )


@pytest.fixture
def blocked_first_zone(monkeypatch):
    """Create a directory at zone ZN1's output file path so that the write fails."""

    def start_blocked_run_folder(spark, output, name):
        folder = start_run_folder(spark, output, name)
        Path(
            output, name, "Zone_Consolidated_ZN1_Zoe_Lead_20260701_060000.xlsx"
        ).mkdir()
        return folder

    monkeypatch.setattr(publishing, "start_run_folder", start_blocked_run_folder)


def test_rows_pass_through_when_file_write_fails_midway(tmp_path):
    @contextmanager
    def failing_encoder(stream, first_batch):
        def write(batch):
            if batch["value"][0].as_py() == 3:
                raise OSError("disk full")

        yield write

    columns = [*file_tasks.FILE_KEY, "value"]
    batches = (
        pa.record_batch([[c], [1], [c], [n]], columns) for n, c in enumerate("aabbbbc")
    )
    written = file_tasks.write_files(
        batches, ["value"], f"file:{tmp_path}", "csv", failing_encoder
    )

    rows = pa.Table.from_batches(list(written)).to_pydict()
    entries = [
        entry and (entry["data_rows"], entry["error"]) for entry in rows["written_file"]
    ]
    assert rows["value"] == list(range(7))
    assert entries == [
        None,
        (2, None),
        None,
        None,
        None,
        (None, "OSError: disk full"),
        (1, None),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a.csv", "c.csv"]


def test_input_error_fails_entire_task(tmp_path):
    def generate_batches():
        yield pa.record_batch(
            [["Z"], [1], ["a.xlsx"], [0]], [*file_tasks.FILE_KEY, "value"]
        )
        raise ConnectionResetError

    sink_args = (f"file:{tmp_path}", "csv", file_tasks.encode_csv)
    with pytest.raises(RuntimeError):
        list(file_tasks.write_files(generate_batches(), ["value"], *sink_args))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("extension", ["xlsx", "parquet"])
def test_stored_names_prevent_path_traversal_and_collisions(extension):
    owners = [
        ("A_B", "C"),
        ("A", "B_C"),
        ("A%5FB", "C"),
        ("../../x", "y"),
        ("a\\b\0", "y"),
    ]
    owners += [
        ("Z", "é" * 300 + "1"),
        ("Z", "é" * 300 + "2"),
        ("Z\t", "y"),
        ("Z ", "y"),
        ("", "y"),
    ]

    names = [
        file_tasks.stored_name(
            f"Zone_Summary_{code}_{name}_20260701.xlsx", code, extension
        )
        for code, name in owners
    ]

    assert len(set(names)) == len(owners)
    assert all(
        len(name.encode()) < 255 and not set(name) & set("/\\\0") for name in names
    )
