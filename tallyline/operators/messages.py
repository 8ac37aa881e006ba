"""Determine which owners are eligible for an email and compose the messages."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyline.functions.sql import case_when, literal, named_exprs
from tallyline.functions.text import escape_markup
from tallyline.operators.grids import SHEET_KEYS
from tallyline.schema import Axis

MESSAGE_COLUMNS = (
    "axis",
    "owner_code",
    "owner_name",
    "to_list",
    "cc_list",
    "bcc_list",
    "sender",
    "subject",
    "summary_path",
    "attachment_path",
    "attachment_paths",
    "html_body",
)

_PLACEHOLDER = re.compile(r"\{\{\s*(\w+)\s*\}\}")


@dataclass(frozen=True)
class MessageTemplate:
    """The subject template, body template and sender of an email.

    ``{{ date }}`` is replaced with the run date and ``{{ table }}`` with the summary table. Any
    other ``{{ name }}`` is replaced with the owner's column of that name, HTML-escaped in the body.
    """

    subject: str
    body: str
    sender: str = "reports@example.com"


ZONE_TEMPLATE = MessageTemplate(
    subject="Zone Summary Report as of {{ date }}",
    body=(
        "<html><body><p>Dear {{ zone_name }},</p>"
        "<p>This is where the requests of zone {{ zone_code }} stand as of {{ date }}.</p>"
        "{{ table }}<p>The attached extract lists every line.</p></body></html>"
    ),
)
DIVISION_TEMPLATE = MessageTemplate(
    subject="{{ division_name }}: Request Status as of {{ date }}",
    body=(
        "<html><body><p>Dear team,</p>"
        "<p>This is where the requests of {{ division_name }} (division {{ division_code }},"
        " {{ affiliate }}) stand as of {{ date }}.</p>"
        "{{ table }}<p>The attached extract lists every line.</p></body></html>"
    ),
)


def check_owner_eligibility(
    owners: DataFrame, axis: Axis, latest_reports: DataFrame, tables: DataFrame
) -> DataFrame:
    """Join owners and their addresses to the latest reports; `reason` is null for eligible owners.

    `latest_reports` holds each owner's report paths, and `tables` has one row per sheet with a
    readable table. The non-key columns of `tables` are included in the result.
    """
    paths = latest_reports.filter(f"axis = '{axis.name}'").selectExpr(
        f"owner_code AS {axis.code_column}",
        "summary_path",
        "detail_path AS attachment_path",
    )
    readable = tables.filter(f"sheet_name = '{axis.name}'").selectExpr(
        "file_path AS summary_path",
        "true AS is_readable",
        f"* EXCEPT ({', '.join(SHEET_KEYS)})",
    )
    skip_conditions = {
        "no_mapping": "NOT is_mapped" if "is_mapped" in owners.columns else "false",
        "no_valid_address": "coalesce(to_list, '') = ''",
        "no_detail_file": "attachment_path IS NULL",
        "no_summary": "summary_path IS NULL",
        "unreadable_summary": "is_readable IS NULL",
    }
    joined = owners.join(
        paths.join(readable, "summary_path", "left"), axis.code_column, "left"
    )
    return joined.selectExpr(
        "* EXCEPT (is_readable)", f"{case_when(skip_conditions)} AS reason"
    )


def skipped_owners(checked_owners: DataFrame, axis: Axis) -> DataFrame:
    """Return the ineligible owners, each with the first eligibility check they failed."""
    return checked_owners.filter("reason IS NOT NULL").selectExpr(
        f"'{axis.name}' AS axis", f"{axis.code_column} AS owner_code", "reason"
    )


def compose_messages(
    owners: DataFrame, axis: Axis, template: MessageTemplate, run_date: date
) -> DataFrame:
    """Add the `MESSAGE_COLUMNS` to owners that have addresses, report paths and an `html` table."""
    cc_bcc_defaults = {
        c: "string(NULL)" for c in ("cc_list", "bcc_list") if c not in owners.columns
    }
    return owners.withColumns(
        named_exprs(
            axis=literal(axis.name),
            owner_code=axis.code_column,
            owner_name=axis.name_column,
            sender=literal(template.sender),
            subject=_render_template(template.subject, run_date, escape=False),
            html_body=_render_template(template.body, run_date, escape=True),
            **cc_bcc_defaults,
        )
    )


def _render_template(template: str, run_date: date, escape: bool) -> str:
    """Return SQL that fills in the template's placeholders, rendering nulls as empty strings."""
    builtin_exprs = {"date": literal(run_date.isoformat()), "table": "html"}
    parts = _PLACEHOLDER.split(template)
    parts[::2] = map(literal, parts[::2])
    parts[1::2] = (
        builtin_exprs.get(name, escape_markup(name) if escape else name)
        for name in parts[1::2]
    )
    return f"concat_ws('', {', '.join(parts)})"
