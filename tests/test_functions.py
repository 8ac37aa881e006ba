"""Test scalar SQL expressions against Python reference implementations."""

import html
import re
import sys
import unicodedata
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.functions import text
from tallyline.functions.dates import parse_date
from tallyline.functions.funnel import normalize_reason, status_to_stage
from tallyline.functions.naming import DETAIL, SUMMARY
from tallyline.functions.sql import literal
from tallyline.schema import DIVISION, ZONE
from tests.builders import RUN_AT, make_df

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression: str, texts: list) -> list:
    df = make_df(spark, [(value,) for value in texts], "value string")
    return [row[0] for row in df.selectExpr(expression).collect()]


@few_large_examples
@given(
    st.lists(st.text(text.WHITESPACE + "a0.~!é\x1f\u200b📦", max_size=6), min_size=200)
)
def test_strips_whitespace_and_detects_blanks_and_placeholders(spark, texts):
    texts = [*texts, "0", " 0.0\t", "00", "1"]
    stripped = [value.strip(text.WHITESPACE) for value in texts]
    expressions = ", ".join(
        f("value") for f in (text.strip, text.is_blank, text.usable)
    )

    actual = evaluate(spark, f"struct({expressions})", [*texts, None])

    expected = [(s, s == "", None if s in ("", "0", "0.0") else s) for s in stripped]
    assert actual == [*expected, (None, True, None)]


def test_whitespace_matches_unicode_white_space_property():
    spaces = {c for c in map(chr, range(sys.maxunicode)) if c.isspace()}
    assert set(text.WHITESPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_case_folding_matches_python_for_european_scripts(spark):
    code_points = [*range(0x20, 0x530), *range(0x1E00, 0x2000), *range(0xFB00, 0xFB07)]
    chars = [
        chr(code) for code in code_points if unicodedata.category(chr(code)) != "Cn"
    ]
    words = [*chars, "Straße", "ΟΔΟΣ ΟΔΟΣ", "DİYARBAKIR ırmak", "50 µg"]
    assert evaluate(spark, text.fold_case("value"), words) == [
        word.casefold() for word in words
    ]


def test_accents_are_removed(spark):
    assert evaluate(spark, text.strip_accents("value"), ["zoë søren éa"]) == [
        "zoe soren ea"
    ]


def test_markup_is_escaped(spark):
    value = """<a href="x">Tom & 'Jo' &amp;</a>"""
    assert evaluate(spark, text.escape_markup("value"), [value]) == [html.escape(value)]


def test_sql_literals_round_trip(spark):
    texts = [
        "it's",
        "a\\b\\",
        "${spark.app.name}",
        "tab\there\n",
        "\\u0041",
        "📦 100%\\_",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def reference_parse_date(value: str) -> date | None:
    formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
    }
    for pattern, date_format in formats.items():
        if re.fullmatch(pattern, value.strip(), re.ASCII):
            try:
                return datetime.strptime(value.strip(), date_format).date()
            except ValueError:
                return None
    return None


def test_parse_date_matches_python_for_single_character_typos(spark):
    originals = [
        "2024-02-29",
        "2026-10-31 00:00:00",
        "0001-01-10 23:59:50",
        "12/31/2026",
    ]
    typos = [
        original[:index] + char + original[index + num_replaced :]
        for original in originals
        for index in range(len(original) + 1)
        for char in ["", *"01369-/: T+\t\xa0२"]
        for num_replaced in (0, 1)
    ]
    assert evaluate(spark, parse_date("value"), typos) == [
        reference_parse_date(typo) for typo in typos
    ]


def test_status_to_stage_requires_exact_match(spark):
    statuses = [
        "Dispatch Pending",
        "Dispatch  Pending",
        "On hold",
        "delivered",
        "Return ",
        None,
    ]
    expected = ["pending_dispatch", "pending_dispatch", "cancelled", *["unmapped"] * 3]
    assert evaluate(spark, status_to_stage("value"), statuses) == expected


def test_normalize_reason_matches_substrings_by_priority(spark):
    reasons = [
        "Non Contactable; INCOMPLETE ADDRESS",
        "x" * 9000 + "hold delivery",
        "wet",
        None,
    ]
    expected = ["incomplete address", "hold delivery", "", None]
    assert evaluate(spark, normalize_reason("value"), reasons) == expected


def test_report_names(spark):
    owner = spark.sql(
        r"SELECT 'ZN1' AS zone_code, 'A b/c\\d' AS name, '010' AS division_code"
    )
    names = SUMMARY.file_name(ZONE, "name", RUN_AT), DETAIL.file_name(
        DIVISION, "NULL", RUN_AT
    )
    assert tuple(owner.selectExpr(*names).first()) == (
        "Zone_Summary_ZN1_A_b_c_d_20260701.xlsx",
        "Division_Consolidated_010__20260701_060000.xlsx",
    )
