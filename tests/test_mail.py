"""Tests for message drafting, logging and resuming a run. All addresses and logs are synthetic."""

import logging
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tallyline.errors import MissingInputError
from tallyline.jobs import mail
from tallyline.operators.addresses import division_addresses
from tallyline.operators.messages import MessageTemplate, compose_messages
from tallyline.schema import ROUTE_SCHEMA, ZONE
from tallyline.sources.archive import Archive
from tallyline.stores.outbox import Outbox
from tests import builders
from tests.builders import RUN_AT, make_df, make_tracker, values

DAY = RUN_AT.date()
OWNER_SCHEMA = "zone_code string, zone_name string, html string"


def make_archive(spark, *owners: tuple[str, str], extracts: bool = True) -> Archive:
    """Build an archive with a summary containing the code and an optional extract per (axis, code)."""
    files, cells = [], []
    for axis, code in owners:
        summary = f"a/{axis}_Reports_20260630/{axis}_Summary_{code}_x.xlsx"
        detail = f"a/{axis}_Consolidated_Files_20260630_060000/{axis}_Consolidated_{code}_x.xlsx"
        files += [(summary, 1, RUN_AT), *([(detail, 1, RUN_AT)] if extracts else [])]
        grid = [["Area Name / Affiliate"], [f"row of {code}"]]
        cells += builders.make_sheet_cells(summary, axis, grid)
    tables = make_df(spark, files, builders.FILE_SCHEMA), make_df(
        spark, cells, builders.CELL_SCHEMA
    )
    return Archive.from_tables(*tables)


@pytest.fixture(scope="module")
def recipients(spark):
    addresses = ["b@example.com ", "0", "0.0", None, "a@example.com", "b@example.com"]
    rows = [
        (seq, "other", "010", None, address) for seq, address in enumerate(addresses)
    ]
    return make_df(
        spark, [*rows, (9, None, "020", None, " ")], builders.RECIPIENT_SCHEMA
    )


@pytest.fixture(scope="module")
def routes(spark):
    rows = [
        (1, "cc", "AF", ["y@example.com", "x@example.com"]),
        (2, "cc", "AF", ["x@example.com", None]),
        (3, "default_cc", None, ["desk@example.com"]),
        (4, "bcc", None, ["file@example.com"]),
    ]
    return make_df(spark, rows, ROUTE_SCHEMA)


def test_to_list_keeps_order_and_duplicates_and_cc_uses_tracker_affiliate(
    spark, recipients, routes
):
    lines = make_tracker(spark, {}, {"division_code": "020", "affiliate": None})
    assert values(
        division_addresses(lines, recipients, routes), "to_list", "cc_list"
    ) == [
        ("", "desk@example.com"),
        ("b@example.com; a@example.com; b@example.com", "x@example.com; y@example.com"),
    ]


def test_template_substitutes_placeholders_once_and_preserves_other_braces(spark):
    template = MessageTemplate(
        "{{zone_name}}", "p {color: red} {{ zone_name }} {{ table }}"
    )
    owner = make_df(spark, [("Z", "<{{ date }}>", "<table/>")], OWNER_SCHEMA)
    assert values(
        compose_messages(owner, ZONE, template, DAY), "subject", "html_body"
    ) == [("<{{ date }}>", "p {color: red} &lt;{{ date }}&gt; <table/>")]


def test_each_zone_gets_one_message_with_only_its_own_table(spark, output):
    lines = make_tracker(
        spark,
        {"zone_email": "0", "zone_name": "Unreachable"},
        {"zone_email": " zoe@example.com", "zone_name": "Zoe <Lead> & Co"},
        {"zone_email": "later@example.com", "area_email": "bo@example.com"},
        {"zone_code": "ZN2", "zone_name": None},
        {"zone_code": "ZN3"},
        {"zone_code": "XX4"},
    )
    archive = make_archive(spark, ("Zone", "ZN1"), ("Zone", "ZN2"), ("Zone", "XX4"))

    mail.run_zone_mail(lines, archive, output, RUN_AT)
    result = mail.run_zone_mail(lines, archive, output, RUN_AT, copy_areas=True)

    outbox = Outbox(spark, output)
    first, second = outbox.messages(DAY).orderBy("owner_code").collect()
    assert (first.to_list, first.cc_list) == (
        "zoe@example.com",
        "ada@example.com; bo@example.com",
    )
    body = "".join(ElementTree.fromstring(first.html_body).itertext())
    assert all(text in body for text in ("Zoe <Lead> & Co", "2026-07-01", "row of ZN1"))
    assert "ZN2" not in body and "row of ZN2" in second.html_body
    assert values(result.tables["skipped"]) == [("Zone", "ZN3", "no_detail_file")]
    assert result.figures == {"owners": 3, "messages": 2, "recipients": 2, "skipped": 1}
    assert values(outbox.log(), "owner_code", "logged_at", "cc_list IS NOT NULL") == [
        (code, RUN_AT, has_cc) for code in ("ZN1", "ZN2") for has_cc in (False, True)
    ]


def test_log_records_corrected_address_but_not_identical_rerun(spark, output):
    archive = make_archive(spark, ("Zone", "ZN1"))
    for address in ("old@example.com", "right@example.com", "right@example.com"):
        mail.run_zone_mail(
            make_tracker(spark, {"zone_email": address}), archive, output, RUN_AT
        )
    logged = values(Outbox(spark, output).log(), "to_list")
    assert logged == ["old@example.com", "right@example.com"]


def test_division_message_includes_all_recipients(
    spark, recipients, routes, output, caplog
):
    lines = make_tracker(
        spark, *({"division_code": code} for code in ("010", "020", "030"))
    )
    sources = (
        recipients.drop("affiliate"),
        routes,
        make_archive(spark, ("Division", "010")),
    )

    with caplog.at_level(logging.WARNING):
        result = mail.run_division_mail(lines, *sources, output, RUN_AT)

    (message,) = result.rows.collect()
    assert message.subject == "Heart Care: Request Status as of 2026-07-01"
    assert all(text in message.html_body for text in ("Heart Care", "AF", "row of 010"))
    assert values(result.tables["skipped"], "reason") == [
        "no_mapping",
        "no_valid_address",
    ]
    assert result.figures["recipients"] == 3
    assert values(Outbox(spark, output).log(), "bcc_list") == ["file@example.com"]
    assert "lacks columns: affiliate" in caplog.text


def test_job_fails_when_archive_has_no_extracts(spark, output):
    archive = make_archive(spark, ("Zone", "ZN1"), extracts=False)
    with pytest.raises(MissingInputError, match="Zone detail run"):
        mail.run_zone_mail(make_tracker(spark, {}), archive, output, RUN_AT)
    assert not Path(output).exists()


def test_resume_drafts_pending_messages_and_is_idempotent(
    spark, recipients, routes, output
):
    lines = make_tracker(
        spark, *({"zone_code": code} for code in ("ZN1", "ZN2", "ZN3"))
    )
    archive = make_archive(
        spark, *(("Zone", f"ZN{n}") for n in (1, 2, 3)), ("Division", "010")
    )
    log_lines = [
        "2026-07-01 05:00:00 - Displayed email for ZN1 (Zoe) - wrong@example.com",
        "2026-06-30 05:00:00 - Displayed email for ZN2 (Zoe) - zoe@example.com",
        "2026-07-01 05:01:00 - Displayed email for ZN3 (Zo",
    ]
    log = make_df(
        spark, [("log", *line) for line in enumerate(log_lines, 1)], builders.LOG_SCHEMA
    )

    first = mail.run_mail_resume(
        lines, recipients, routes, archive, log, output, RUN_AT
    )
    second = mail.run_mail_resume(
        lines, recipients, routes, archive, log, output, RUN_AT
    )

    assert values(first.rows, "owner_code") == ["010", "ZN2", "ZN3"]
    assert second.rows.isEmpty()
    assert values(Outbox(spark, output).messages(DAY), "owner_code") == [
        "010",
        "ZN2",
        "ZN3",
    ]
    assert values(second.tables["log"], "owner_code") == [
        "010",
        "ZN1",
        "ZN2",
        "ZN2",
        "ZN3",
    ]
