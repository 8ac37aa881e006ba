"""Tests that reports modified after being written are never attached. Tampering is simulated."""

import hashlib
from pathlib import Path

import pytest
from tallyline.errors import MissingInputError
from tallyline.jobs.mail import run_draft_export
from tallyline.jobs.seals import run_seal_check
from tests.builders import RUN_AT, make_tracker, values


def find_report(output_dir: str, pattern: str) -> Path:
    (report_path,) = Path(output_dir).glob(f"Zone_*/{pattern}")
    return report_path


def test_seal_check_raises_when_run_date_has_no_sealed_reports(spark, output):
    with pytest.raises(MissingInputError, match="sealed"):
        run_seal_check(spark, output, RUN_AT)
