"""Tests against hand-computed results on small inputs: ties, nulls, whitespace and boundaries."""

from datetime import date, datetime

import pytest
from pyarrow import parquet

from tallyline.plans.catalog import all_plans
from tallyline.schema import TRACKER_SCHEMA, UPDATE_SCHEMA
from tests import builders
from tests.builders import DEFAULT_LINE, RULES, RUN_AT, update, values

RULE_SCHEMA = "rule_seq bigint, final_answer string, status_1 string, status_2 string"
SUMMARY_PATH = "a/Zone_Reports_{}/Zone_Summary_{}_x.xlsx"
DETAIL_PATH = "a/Zone_Consolidated_Files_{}_060000/Zone_Consolidated_{}_x.xlsx"


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a named plan on the given tracker lines and other tables."""

    def run_plan(plan_name: str, lines=(), updates=(), files=(), cells=(), log=()):
        tracker_rows = (
            {"row_seq": n, **DEFAULT_LINE, **line} for n, line in enumerate(lines, 1)
        )
        rule_rows = (
            (n, answer, *statuses) for n, (statuses, answer) in enumerate(RULES)
        )
        tables = {
            "tracker_lines": (tracker_rows, TRACKER_SCHEMA),
            "status_rules": (rule_rows, RULE_SCHEMA),
            "tracker_updates": (updates, UPDATE_SCHEMA),
            "report_files": (
                ((path, 10, RUN_AT) for path in files),
                builders.FILE_SCHEMA,
            ),
            "report_cells": (cells, builders.CELL_SCHEMA),
            "mail_log": (
                (("log", *line) for line in enumerate(log, 1)),
                builders.LOG_SCHEMA,
            ),
        }
        for table, content in tables.items():
            parquet.write_table(
                builders.make_arrow_table(*content), tmp_path / f"{table}.parquet"
            )
        return all_plans()[plan_name](spark, str(tmp_path))

    return run_plan


def make_lines(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def july(day: int) -> datetime:
    return datetime(2026, 7, day)


DIRTY_LINES = make_lines(
    "request_id zone_code division_code area_manager",
    ("R1", "ZN1", "010", "Ada"),
    ("R1", "ZN1", "010 ", "Ada"),
    ("R2", " ZN1", None, "Bo"),
    (None, "ZN1", "010", "Ada"),
    ("R3", "ZN1", "010", None),
)


def test_tracker_profile_counts_codes_in_each_step_output(result):
    assert values(result("tracker_profile", DIRTY_LINES)) == [
        ("division_detail", 3, 1, 1, 1),
        ("facts", 3, 3, 2, None),
        ("raw", 5, 3, 2, 2),
        ("zone_detail", 4, 2, 1, 2),
    ]


def test_owner_overview_counts_pairs_with_null_manager(result):
    assert values(result("owner_overview", DIRTY_LINES)) == [
        ("division_detail", "010", 3, 1, 1),
        ("zone_detail", "ZN1", 4, 2, 2),
        ("zone_summary", " ZN1", 1, 1, 1),
        ("zone_summary", "ZN1", 2, 2, 2),
    ]


def test_top_ten_values_break_ties_with_nulls_last(result):
    lines = make_lines("rep_hq", *zip([None, None, "z", "z", *"jihgfedcbA"]))
    top_df = (
        result("top_column_values", lines)
        .filter("column_name = 'rep_hq'")
        .drop("column_name")
    )
    assert values(top_df) == [
        (1, "z", 2, 12, 14),
        (2, None, 2, 12, 14),
        *((rank, rep_hq, 1, 12, 14) for rank, rep_hq in enumerate("Abcdefgh", 3)),
    ]


def test_top_five_reasons_count_only_lines_in_extract(result):
    lines = make_lines("rto_reason", *zip([None, "f", "f", "e", "d", "c", " c", "C"]))
    lines += [{"rto_reason": "dropped", "zone_name": None}] * 3
    zone_df = result("top_reasons_per_owner", lines).filter("axis = 'Zone'")
    assert values(zone_df, "rank_no", "rto_reason", "line_count", "filled_lines") == [
        (1, "f", 2, 7),
        *((rank, reason, 1, 7) for rank, reason in enumerate([" c", "C", "c", "d"], 2)),
    ]


def test_division_directory_selects_first_non_null_affiliate_and_name_independently(
    result,
):
    lines = make_lines(
        "division_code affiliate division_name area_code",
        ("010", "dropped", "dropped", " "),
        ("010", None, "Heart", "IA1"),
        (" 010", "AF", "heart", "IA1"),
        ("10.0", None, None, "IA1"),
    )
    assert values(result("division_directory", lines)) == [
        ("010", "AF", "Heart", 1, 2, True, 2),
        ("10.0", None, None, 0, 0, False, 1),
    ]


def test_selects_first_valid_contact_per_zone(result):
    contacts = [
        ("ZN1", " 0.0"),
        ("ZN1", "b"),
        ("ZN1", "a"),
        ("ZN1", "b"),
        ("ZN2", None),
    ]
    df = result(
        "zone_contacts", make_lines("zone_code zone_email", *contacts, ("zn3", "c"))
    )
    assert values(df.drop("zone_name")) == [
        (1, "ZN1", " 0.0", 1, False, False),
        (2, "ZN1", "b", 2, True, True),
        (3, "ZN1", "a", 1, True, False),
        (5, "ZN2", None, 1, False, False),
    ]


def test_selects_primary_parent_by_highest_line_count_then_lowest_code(result):
    lines = make_lines(
        "zone_code area_code rep_email",
        ("ZN2", "IA1", "Rep"),
        ("ZN1", " IA1", "0"),
        (" ", "IA2", "rep "),
        (None, "IA2", "rep"),
        ("ZN1", "IA2", "0"),
    )
    assert values(result("hierarchy_conflicts", lines)) == [
        ("area_zone", "IA1", "ZN1", 1, 2, True),
        ("area_zone", "IA1", "ZN2", 1, 2, False),
        ("rep_area", "rep", "IA1", 1, 2, False),
        ("rep_area", "rep", "IA2", 2, 2, True),
    ]


def test_duplicate_versions_distinguish_null_from_empty_string(result):
    lines = [{}, {"item_code": "P2"}, {"sku": ""}, {}, *[{"request_id": None}] * 2]
    assert values(result("duplicate_lines", lines)) == [("R1", "P1", 3, 2, 1, 4)]


def test_report_file_mismatches_use_only_latest_run(result):
    lines = make_lines(
        "zone_code division_code", (" ZN1", None), ("ZN2", " "), ("ZN3", "010")
    )
    files = [
        SUMMARY_PATH.format(20260630, code) for code in ("ZN1", "ZN2", "ZN2_b", "ZN9")
    ]
    files += [DETAIL_PATH.format(20260630, "ZN1"), DETAIL_PATH.format(20260629, "ZN3")]
    assert values(result("report_file_parity", lines, files=files)) == [
        ("Division", "010", True, 0, 0),
        ("Zone", "ZN2", True, 2, 0),
        ("Zone", "ZN3", True, 0, 0),
        ("Zone", "ZN9", False, 1, 0),
    ]


def test_overlapping_merged_ranges_resolve_to_topmost_range(result):
    grid = [
        [("own", None, 0, 0), ("tall", None, 2, 1)],
        [("wide", None, 1, 3), "hidden"],
    ]
    cells_df = result(
        "report_merged_cells", cells=builders.make_sheet_cells("f", "s", grid)
    )
    assert values(
        cells_df, "row_no", "col_no", "cell_text", "source_row", "source_col"
    ) == [
        (1, 1, "own", 1, 1),
        (1, 2, "tall", 1, 2),
        (2, 1, "wide", 2, 1),
        (2, 2, "tall", 1, 2),
        (2, 3, "wide", 2, 1),
    ]


def test_mail_logs_are_audited_and_aggregated_by_day(result):
    # Synthetic log data.
    log = [
        "2026-06-30 23:59:59.999999 - Displayed email for ZN1 (Zoe) - zoe@example.com",
        "2026-07-01 00:00:00 - Displayed email for ZN1 (Zoe) - ZOE@example.com ",
        "2026-07-01 06:00:00 - Displayed email for ZN1 (Zoe) - other@example.com",
        "2026-07-01 06:00:00 - Displayed email for Division 010 (Heart)",
        "   TO: a@example.com; b@example.com",
    ]
    assert values(result("mail_log_audit", [{}], log=log)) == [
        ("Zone", "ZN1", date(2026, 7, 1), 2, 1, july(1), RUN_AT)
    ]
    files = [SUMMARY_PATH.format(20260630, code) for code in ("ZN1", "ZN2")] + [
        "a/notes.txt"
    ]
    assert values(result("run_totals", files=files, log=log)) == [
        (date(2026, 6, 30), "Zone", 2, 0, 20, 1, 1, 1),
        (date(2026, 7, 1), "Division", 0, 0, 0, 1, 1, 2),
        (date(2026, 7, 1), "Zone", 0, 0, 0, 2, 1, 2),
    ]


def test_recipient_line_at_unexpected_offset_is_unmatched(result):
    # Synthetic log data.
    prefix = "2026-07-01 06:00:00 - Displayed email for"
    log = [
        f"{prefix} Division 010 (Heart)",
        "   TO: a",
        "   BCC: b",
        "",
        f"{prefix} ZN1 (Zo",
    ]
    assert values(result("mail_log_strays", log=log), "line_no") == [3, 5]


def test_previous_requests_is_zero_after_month_without_requests(result):
    lines = make_lines(
        "request_id request_date request_status",
        ("R1", "2026-01-31", "Return"),
        ("R1", "2026-02-01", "Return"),
        ("R2", "2026-01-01", "Delivered"),
        ("R3", "2026-02-28", "Lost"),
        ("R4", "04/01/2026", "Dispatched & In Transit"),
        ("R5", "soon", "Delivered"),
    )
    columns = (
        "requests",
        "unmapped",
        "return_rate",
        "previous_requests",
        "requests_to_date",
    )
    assert values(
        result("monthly_division_funnel", lines), "month(month_start)", *columns
    ) == [
        (1, 2, 0, 0.5, 0, 2),
        (2, 1, 1, None, 2, 3),
        (4, 1, 0, 0.0, 0, 4),
    ]


def test_quantiles_are_discrete_and_exclude_negative_durations(result):
    lines = make_lines(
        "request_id transporter dispatch_date delivery_date",
        *(
            (f"R{n}", " Fast", "2026-01-10", f"2026-01-{10 + n:02d}")
            for n in (-1, *range(1, 11))
        ),
    )
    lines += make_lines(
        "request_id transporter request_status",
        *[
            ("B1", "FAST", "Return"),
            ("B2", "slow", "Return"),
            ("B3", "idle", "On hold"),
        ],
    )
    assert values(result("transporter_scorecard", lines)) == [
        ("fast", 12, 11, 0, 1, 1 / 12, 10, 5.5, 5, 9),
        ("slow", 1, 0, 0, 1, 1.0, 0, None, None, None),
    ]
    assert values(result("lead_times", lines)) == [("010", "transit", 10, 5, 9, 10)]


def test_open_request_does_not_break_return_streak(result):
    statuses = ["Return", "Request Raised", "Return", "Delivered", "Return"]
    lines = make_lines(
        "request_id request_date request_status customer_code",
        *((f"R{n}", "2026-01-01", status, "C1") for n, status in enumerate(statuses)),
        ("R9", None, "Return", "C1"),
        *((f"S{n}", None, "Return", code) for n, code in enumerate(["0", "0", "C2"])),
    )
    assert values(result("repeat_return_customers", lines)) == [("C1", 5, 4, 3, 1, 1)]


def test_shortages_are_ranked_by_distinct_request_count(result):
    shortages = [
        ("R1", "G"),
        ("R2", " G"),
        *[("R1", "F")] * 3,
        *(("R1", item) for item in "EDCB"),
    ]
    lines = make_lines(
        "request_id item_code request_status request_date",
        *((*shortage, " OUT of stock", "2026-03-31") for shortage in shortages),
        *(("R3", item, "Delivered", "2026-03-01") for item in "AB"),
    )
    columns = ("rank_no", "item_code", "short_requests", "requests", "short_share")
    assert values(result("item_shortage_ranking", lines), *columns) == [
        (1, "G", 2, 2, 1.0),
        (2, "B", 1, 2, 0.5),
        *((rank, item, 1, 1, 1.0) for rank, item in enumerate("CDE", 3)),
    ]


def test_areas_are_linked_transitively_by_shared_requests(result):
    edges = [
        ("R1", "C"),
        ("R1", " B"),
        ("R2", "B"),
        ("R2", "A"),
        ("R3", "A"),
        ("R4", "D"),
    ]
    lines = make_lines(
        "request_id area_code", *edges, (None, "A"), (None, "D"), ("R4", " ")
    )
    assert values(result("linked_area_groups", lines)) == [
        ("A", "A", 3, 1, 3),
        ("B", "A", 3, 2, 3),
        ("C", "A", 3, 1, 3),
        ("D", "D", 1, 0, 1),
    ]


def test_reconciles_area_funnel_stage_totals_with_requests_raised(result):
    statuses = (
        "On hold",
        "Request Raised",
        "Delivered",
        "Dispatched & In Transit",
        "Return",
        "?",
    )
    # Request counts per status, then the expected (dispatched, stage total, requests raised).
    areas = {
        "A": ((0, 0, 72, 11, 4, 0), (87, 87, 87)),
        "B": ((0, 3, 27, 2, 4, 0), (33, 36, 36)),
        "C": ((123, 0, 453, 11, 24, 0), (488, 611, 611)),
        "D": ((1, 0, 19, 1, 3, 4), (23, 24, 28)),
        "E": ((47, 0, 585, 3, 26, 0), (614, 661, 661)),
        "F": ((12, 0, 722, 2, 24, 0), (748, 760, 760)),
    }
    lines = [
        {
            "area_code": area,
            "request_id": f"{area}{status}{i}",
            "request_status": status,
        }
        for area, (counts, _) in areas.items()
        for status, count in zip(statuses, counts)
        for i in range(count)
    ]
    total_exprs = (
        "dispatched",
        "cancelled + pending_at_ho + sent_to_hub",
        "requests_raised",
    )
    actual = values(result("area_funnel", lines), "area_code", *total_exprs)
    assert actual == [(area, *expected) for area, (_, expected) in areas.items()]
    assert values(result("tally_mismatches", lines), "area_code", "difference") == [
        ("D", 4)
    ]
