"""Command-line interface: one subcommand per job, plus ``query`` to run any named query.

Options are derived from each job's signature: `_INPUTS` lists parameters loaded from a path,
`_OPTIONS` the simple ones, and `_COMPOSITE_OPTIONS` those built from other options.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyline.errors import JobError
from tallyline.functions.funnel import ReasonPolicy
from tallyline.jobs import (
    daily,
    extracts,
    gate,
    learning,
    mail,
    refresh,
    summaries,
    workbooks,
)
from tallyline.jobs.accounts import run_account_matching
from tallyline.jobs.attachments import run_attachment_audit
from tallyline.jobs.corrections import run_extract_corrections
from tallyline.jobs.publishing import Delivery
from tallyline.jobs.result import JobResult, collect_metrics
from tallyline.jobs.seals import run_seal_check
from tallyline.operators.messages import ZONE_TEMPLATE, MessageTemplate
from tallyline.operators.release import DRIFT_TOLERANCE
from tallyline.plans.catalog import all_plans
from tallyline.schema import DIVISION, UPDATE_SCHEMA, UPLOAD_SCHEMA, ZONE
from tallyline.session import build_session
from tallyline.settings import DEFAULT_SETTINGS, Settings
from tallyline.sinks.owner_files import FileFormat
from tallyline.sources import paths
from tallyline.sources.archive import Archive, scan_text_logs
from tallyline.sources.tables import require_paths, stream_table
from tallyline.storage import write_table
from tallyline.streaming import updates as update_streams
from tallyline.streaming.uploads import follow_uploads

logger = logging.getLogger("tallyline")

EXIT_FAILED = 1
EXIT_NEEDS_ATTENTION = 3


def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str,
    run_at: datetime,
    settings: Settings,
) -> JobResult:
    """Run a named query on a directory of tables and write the result as Parquet."""
    plan = all_plans()[name]
    if "run_at" in inspect.signature(plan).parameters:
        plan = partial(plan, run_at=run_at)
    if (
        "settings" in inspect.signature(plan).parameters
        and settings is not DEFAULT_SETTINGS
    ):
        plan = partial(plan, settings=settings)
    result_df = write_table(plan(spark, data), output, name)
    return JobResult(result_df, collect_metrics(result_df, rows="count(*)"))


COMMANDS: dict[str, Callable[..., JobResult]] = {
    "zone-summary": summaries.run_zone_summary,
    "division-summary": summaries.run_division_summary,
    "extracts": extracts.run_extracts,
    "correct-extracts": run_extract_corrections,
    "zone-bundle": daily.run_zone_bundle,
    "daily": daily.run_daily,
    "release-check": daily.run_release_check,
    "release-gate": gate.run_release_gate,
    "check-seals": run_seal_check,
    "slice": extracts.run_slice,
    "prepare-slices": extracts.run_slice_preparation,
    "prepared-slice": extracts.run_prepared_slice,
    "quarantine": extracts.run_quarantine,
    "audit-extracts": extracts.run_extract_audit,
    "audit-attachments": run_attachment_audit,
    "zone-mail": mail.run_zone_mail,
    "division-mail": mail.run_division_mail,
    "resume-mail": mail.run_mail_resume,
    "export-drafts": mail.run_draft_export,
    "message-drafts": mail.run_message_drafts,
    "import-log": mail.run_log_import,
    "import-cells": workbooks.run_cell_import,
    "import-trackers": workbooks.run_tracker_import,
    "workbook-summary": workbooks.run_workbook_summary,
    "workbook-daily": workbooks.run_workbook_daily,
    "diff-exports": refresh.run_snapshot_diff,
    "merge-updates": refresh.run_tracker_merge,
    "refresh-funnel": refresh.run_funnel_refresh,
    "status-history": refresh.run_status_history,
    "backfill-funnel": refresh.run_funnel_backfill,
    "figure-history": refresh.run_figure_history,
    "reach": refresh.run_reach,
    "follow-statuses": update_streams.follow_request_statuses,
    "follow-funnel": update_streams.follow_area_funnel,
    "follow-board": update_streams.follow_zone_board,
    "follow-slices": update_streams.follow_owner_lines,
    "follow-dispatches": update_streams.follow_dispatches,
    "follow-counts": update_streams.follow_daily_counts,
    "follow-uploads": follow_uploads,
    "return-risk": learning.run_return_risk,
    "transit-days": learning.run_transit_days,
    "classify-reasons": learning.run_reason_classifier,
    "segment-areas": learning.run_area_segments,
    "match-accounts": run_account_matching,
    "query": run_query,
}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _build_template(
    given: argparse.Namespace, default: MessageTemplate
) -> MessageTemplate:
    body = given.body.read_text(encoding="utf-8") if given.body else default.body
    return MessageTemplate(default.subject, body, given.sender)


# Job parameter -> (CLI flag, reader function, help text).
_INPUTS: dict[str, tuple[str, Callable[[SparkSession, str], Any], str]] = {
    "lines": (
        "--tracker",
        paths.open_tracker,
        "tracker lines: Parquet, *.csv or *.xlsx",
    ),
    "old_lines": ("--old", paths.open_tracker, "the earlier export of the tracker"),
    "new_lines": ("--new", paths.open_tracker, "the later export of the tracker"),
    "rules": ("--rules", paths.open_rules, "decision table: Parquet or *.xlsx"),
    "recipients": (
        "--recipients",
        paths.open_recipients,
        "recipient map: Parquet or *.xlsx",
    ),
    "filed": (
        "--filed",
        paths.open_filed_lines,
        "delivered extracts: Parquet or *.xlsx",
    ),
    "routes": ("--routes", paths.open_routes, "copy routes: Parquet or *.json"),
    "updates": ("--updates", _read_parquet, "Parquet table of tracker updates"),
    "uploads": ("--uploads", _read_parquet, "Parquet table of uploaded workbooks"),
    "contents": (
        "--contents",
        _read_parquet,
        "Parquet table of the reports' bytes, if not in files",
    ),
    "accounts": ("--accounts", _read_parquet, "Parquet table of customer accounts"),
    "reviews": (
        "--reviews",
        _read_parquet,
        "Parquet table of opinions on pairs of accounts",
    ),
    "header_tests": ("--header-tests", _read_parquet, "Parquet table of header tests"),
    "archive": (
        "--archive",
        Archive.from_folder,
        "folder with the run folders of xlsx reports",
    ),
    "text_log": (
        "--log",
        scan_text_logs,
        "folder of text logs of earlier message runs",
    ),
    "update_stream": (
        "--updates",
        partial(stream_table, schema=UPDATE_SCHEMA),
        "folder in which Parquet files of updates arrive",
    ),
    "upload_stream": (
        "--uploads",
        partial(stream_table, schema=UPLOAD_SCHEMA),
        "folder in which Parquet files of uploads arrive",
    ),
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "output": {"required": True, "help": "folder to write into"},
    "run_at": {
        "type": datetime.fromisoformat,
        "help": "time of the run (default: now)",
    },
    "format": {
        "type": FileFormat,
        "choices": list(FileFormat),
        "default": FileFormat.XLSX,
    },
    "rows_per_file": {
        "type": int,
        "help": "start another file for an owner after so many rows",
    },
    "by": {"choices": ["zone", "division"], "default": "zone"},
    "zones": {"nargs": "+", "default": (), "metavar": "CODE"},
    "areas": {"nargs": "+", "default": (), "metavar": "CODE"},
    "divisions": {"nargs": "+", "default": (), "metavar": "CODE"},
    "policy": {
        "type": ReasonPolicy,
        "choices": list(ReasonPolicy),
        "default": ReasonPolicy.GATED,
    },
    "by_creator": {
        "action": "store_true",
        "help": "count reps by who entered the request",
    },
    "copy_areas": {"action": "store_true", "help": "copy in each zone's area managers"},
    "sender": {
        "default": ZONE_TEMPLATE.sender,
        "help": "address that messages come from",
    },
    "body": {
        "type": Path,
        "help": "HTML file with the wording of the body and {{ placeholders }}",
    },
    "tolerance": {
        "type": float,
        "default": DRIFT_TOLERANCE,
        "help": "allowed drift, as a share",
    },
    "trial": {
        "type": int,
        "metavar": "N",
        "help": "only the first N owners, to check them first",
    },
    "every": {"help": "keep running with a batch this often, such as '5 minutes'"},
    "cut_off": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day to be scored",
    },
    "name": {"choices": sorted(all_plans()), "required": True, "metavar": "NAME"},
    "data": {"required": True, "help": "folder with the input tables as NAME.parquet"},
}

# Job parameter -> (options it depends on, factory taking the parsed arguments and its default).
_COMPOSITE_OPTIONS: dict[
    str, tuple[list[str], Callable[[argparse.Namespace, Any], Any]]
] = {
    "delivery": (
        ["output", "run_at", "format", "rows_per_file"],
        lambda given, _: Delivery(
            given.output, given.run_at, given.format, given.rows_per_file
        ),
    ),
    "axis": (["by"], lambda given, _: ZONE if given.by == "zone" else DIVISION),
    "template": (["sender", "body"], _build_template),
    "templates": (
        ["sender"],
        lambda given, defaults: [
            replace(default, sender=given.sender) for default in defaults
        ],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Request-fulfilment reporting."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--settings", metavar="PATH", help="JSON file with your headers and terms"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=doc.splitlines()[0], description=doc
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _INPUTS:
                flag, _, help_text = _INPUTS[name]
                required = not isinstance(None, parameter.annotation)
                subparser.add_argument(
                    flag, dest=name, metavar="PATH", required=required, help=help_text
                )
            elif name not in ("spark", "settings"):
                for option in (
                    _COMPOSITE_OPTIONS[name][0]
                    if name in _COMPOSITE_OPTIONS
                    else [name]
                ):
                    subparser.add_argument(
                        f"--{option.replace('_', '-')}", **_OPTIONS[option]
                    )
        subparser.set_defaults(run_at=datetime.now().replace(microsecond=0))
    return parser


def run_command(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Check that all of a command's inputs exist, load them, and run its job."""
    job = COMMANDS[given.command]
    parameters = inspect.signature(job).parameters
    settings = (
        Settings.from_json(given.settings) if given.settings else DEFAULT_SETTINGS
    )
    values = {**vars(given), "spark": spark, "settings": settings}
    input_paths = {
        name: values[name] for name in parameters if name in _INPUTS and values[name]
    }
    require_paths(spark, input_paths.values())
    for name, path in input_paths.items():
        reader = _INPUTS[name][1]
        if "settings" in inspect.signature(reader).parameters:
            reader = partial(reader, settings=settings)
        values[name] = reader(spark, path)
    for name in parameters.keys() & _COMPOSITE_OPTIONS.keys():
        values[name] = _COMPOSITE_OPTIONS[name][1](given, parameters[name].default)
    return job(**{name: values[name] for name in parameters})


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its metrics as one line of JSON, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = run_command(build_session(args.master), args)
    except JobError as error:
        logger.error("%s", error)
        return EXIT_FAILED
    print(json.dumps(result.figures))
    return EXIT_NEEDS_ATTENTION if result.needs_attention else 0
