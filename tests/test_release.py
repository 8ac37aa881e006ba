"""Attachment integrity, holds, the release gate and settings. Names and addresses are fictional."""

import email
import email.policy
import hashlib
import json
from datetime import date
from pathlib import Path

import pytest

from tallyline import cli
from tallyline.errors import JobError
from tallyline.jobs import gate, mail
from tallyline.schema import ROUTE_SCHEMA
from tallyline.settings import Settings
from tallyline.sources.paths import open_filed_lines
from tests import builders
from tests.builders import RUN_AT, make_df, make_tracker, values
from tests.spreadsheets import read_cell_texts, sheet
from tests.test_mail import make_archive

TWO_ZONES = [{}, {"request_id": "R2", "zone_code": "ZN2"}]


def read_draft(uri: str):
    content = Path(uri.removeprefix("file:")).read_bytes()
    return email.message_from_bytes(content, policy=email.policy.default)


def read_attached_request_ids(uri: str) -> list[list[str]]:
    """Return the request IDs in each attachment of a draft."""
    workbooks = (
        read_cell_texts(part.get_content())
        for part in read_draft(uri).iter_attachments()
    )
    return [
        [
            text
            for (row, column), text in workbook["Consolidated Data"].items()
            if column == 1 < row
        ]
        for workbook in workbooks
    ]


def test_drafts_prevent_header_injection_and_preserve_attachment_bytes(spark, output):
    malicious_name = " Hèart  Care\r\nBcc: spy@example.com"
    lines = make_tracker(spark, {"division_name": malicious_name})
    addresses = [
        (1, "", "010", "", "zoë@example.com"),
        (2, "", "010", "", "a@@b\nX-Spy: 1"),
    ]
    address_tables = make_df(spark, addresses, builders.RECIPIENT_SCHEMA), make_df(
        spark, [], ROUTE_SCHEMA
    )
    archive = make_archive(spark, ("Zone", "ZN1"), ("Division", "010"))
    division_path, zone_path = values(
        archive.files.filter("contains(file_path, 'Files')"), "file_path"
    )
    parts = {division_path: b"", division_path.replace(".xlsx", "_2.xlsx"): b"\xff\r\n"}
    stored_files = [*parts.items(), (zone_path.replace(".xlsx", "_2.xlsx"), b"x")]
    contents = make_df(spark, stored_files, "file_path string, file_bytes binary")

    result_df = mail.run_message_drafts(
        lines, *address_tables, archive, output, RUN_AT, contents
    ).rows

    drafted, skipped = result_df.orderBy("axis").collect()
    message = read_draft(drafted.draft_file)
    assert (skipped.outcome, skipped.attachments) == ("missing_attachment", None)
    assert len(list(Path(output).glob("Drafts_*/*"))) == 1
    assert message["Subject"] == drafted.subject.replace("\r\n", " ")
    assert (
        "Bcc" not in message
        and "X-Spy" not in message
        and "zoë@example.com" in message["To"]
    )
    assert [part.get_content() for part in message.iter_attachments()] == list(
        parts.values()
    )
    digests = (hashlib.sha256(content).hexdigest() for content in parts.values())
    assert (drafted.attachment_bytes, drafted.attachment_digests) == (
        3,
        ",".join(digests),
    )


def test_cli_applies_header_mapping_from_settings(spark, tmp_path, output):
    (tmp_path / "old.csv").write_text("Order,Qty,Requested Quantity\nR1,1,7\nR2,2,7\n")
    (tmp_path / "new.csv").write_text("Order,Qty,Requested Quantity\nR2,3,7\nR1,1,8\n")
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"headers": {"Order": "request_id", "Qty": "quantity"}})
    )
    diff_args = [
        f"--old={tmp_path}/old.csv",
        f"--new={tmp_path}/new.csv",
        "--output",
        output,
    ]
    assert cli.main([f"--settings={settings_path}", "diff-exports", *diff_args]) == 0
    changes = spark.read.parquet(f"{output}/tracker_changes")
    assert values(changes, "request_id", "changed_columns") == [("R2", "quantity")]


def test_validation_error_lists_all_invalid_settings():
    with pytest.raises(
        JobError, match="column 'id'.*stage 'lost'.*reason 'late'.*shape 'dd/MM'"
    ):
        Settings(
            {"Order": "id"}, {"Lost": "lost"}, {"slow": "late"}, date_shapes=["dd/MM"]
        )
