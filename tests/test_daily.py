"""End-to-end CLI tests for the daily pipeline, from input workbooks to draft messages."""

import email
import email.policy
import json
from pathlib import Path

import pytest

from tallyline import cli
from tallyline.errors import JobError
from tallyline.jobs.mail import run_draft_export
from tallyline.stores.outbox import Outbox
from tests.builders import RUN_AT, make_tracker, values
from tests.spreadsheets import (
    read_cell_texts,
    make_rule_workbook,
    make_tracker_workbook,
)

VALID_LINES = [
    {},
    {"request_id": "R2", "zone_code": "ZN2", "zone_email": "two@example.com"},
]


def read_report_files(output: str) -> dict[str, bytes]:
    return {
        str(p.relative_to(output)): p.read_bytes()
        for p in Path(output).glob("Zone_*/*")
    }


def test_rerun_with_corrected_input_releases_hold(spark, tmp_path, output, capsys):
    def run_cli(command: str, *options: str) -> tuple[int, dict]:
        status = cli.main([command, "--output", output, *options])
        return status, json.loads(capsys.readouterr().out)

    tracker_path = tmp_path / "tracker.xlsx"
    rules_path = tmp_path / "rules.xlsx"
    rules_path.write_bytes(make_rule_workbook())
    run_at_args = ("--run-at", str(RUN_AT))
    daily_args = (
        "--tracker",
        str(tracker_path),
        "--rules",
        str(rules_path),
        *run_at_args,
    )
    previous_report = Path(output, "Zone_Reports_20260630", "report.xlsx")
    previous_report.parent.mkdir(parents=True)
    previous_report.write_text("an earlier run")

    tracker_path.write_bytes(
        make_tracker_workbook(*VALID_LINES, {"request_id": "R3", "zone_name": None})
    )
    status, metrics = run_cli("daily", *daily_args)
    assert (status, metrics["zones_held"], metrics["messages"]) == (
        cli.EXIT_NEEDS_ATTENTION,
        1,
        1,
    )
    with pytest.raises(JobError, match="on hold"):
        run_draft_export(spark, output, RUN_AT)

    tracker_path.write_bytes(make_tracker_workbook(*VALID_LINES))
    status, metrics = run_cli("daily", *daily_args)
    assert (status, metrics["files_written"], metrics["messages"]) == (0, 4, 2)
    assert len(read_report_files(output)) == 5 and previous_report.exists()
    outbox = Outbox(spark, output)
    drafts = values(outbox.messages(RUN_AT.date()), "owner_code", "on_hold")
    assert drafts == [("ZN1", False), ("ZN2", False)]
    assert values(outbox.log(), "owner_code") == ["ZN1", "ZN2"]

    assert (
        run_cli("export-drafts", *run_at_args, "--trial", "1")[1]["files_written"] == 1
    )
    assert run_cli("export-drafts", *run_at_args) == (
        0,
        {"files_written": 2, "files_failed": 0},
    )
    content = Path(output, "Drafts_20260701", "Zone_ZN2_2026-07-01.eml").read_bytes()
    message = email.message_from_bytes(content, policy=email.policy.default)
    (attachment,) = message.iter_attachments()
    assert (message["To"], message["Cc"]) == ("two@example.com", None)
    assert "<td>IA1 - Town</td>" in message.get_body().get_content()
    assert read_cell_texts(attachment.get_content())["Consolidated Data"][2, 1] == "R2"

    extracts_glob = f"{output}/Zone_Consolidated_Files_*/*.xlsx"
    audit = run_cli(
        "audit-extracts", "--filed", extracts_glob, "--tracker", str(tracker_path)
    )
    assert audit == (0, {"findings": 0})


def test_cli_reports_all_missing_inputs(spark, output, caplog):
    status = cli.main(
        ["daily", "--tracker", "/no/a.xlsx", "--rules", "/no/*", "--output", output]
    )
    assert status == cli.EXIT_FAILED
    assert "/no/a.xlsx, /no/*" in caplog.text and not Path(output).exists()


def test_query_writes_named_result_as_of_run_date(spark, data_root, output):
    options = [
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        output,
        "--run-at",
        "2030-01-01",
    ]
    assert cli.main(["query", "--name", "open_request_aging", *options]) == 0
    (min_oldest_days,) = values(
        spark.read.parquet(f"{output}/open_request_aging"), "min(oldest_days)"
    )
    assert min_oldest_days > 1000


def test_slice_contains_only_selected_owners(spark, data_root, output):
    data_dir = data_root / "sf0.001"
    table_args = [
        f"--tracker={data_dir}/tracker_lines.parquet",
        f"--rules={data_dir}/status_rules.parquet",
    ]
    assert cli.main(["slice", *table_args, "--output", output]) == cli.EXIT_FAILED
    assert (
        cli.main(
            ["slice", *table_args, "--output", output, "--divisions", "010", "024"]
        )
        == 0
    )
    assert set(values(spark.read.parquet(f"{output}/owner_slice"), "owner_code")) == {
        "010",
        "024",
    }
