"""Naming conventions for report files and run folders."""

from dataclasses import dataclass
from datetime import datetime

from tallyline.functions.dates import YEAR_PATTERN
from tallyline.functions.sql import literal
from tallyline.schema import AXES, Axis

_SEPARATORS = literal(" /\\")
_PART_NUMBER = r"_([2-9]|[1-9]\d{1,17})\.xlsx\z"


@dataclass(frozen=True)
class ReportKind:
    """The naming scheme for one kind of report."""

    name: str
    folder_word: str
    file_word: str
    stamp_format: str
    stamp_pattern: str

    def run_folder(self, axis: Axis, run_at: datetime) -> str:
        """Return the folder name for a run's reports."""
        return f"{axis.name}_{self.folder_word}_{run_at.strftime(self.stamp_format)}"

    def file_name(self, axis: Axis, owner_name: str, run_at: datetime) -> str:
        """Build SQL for an owner's report file name. `owner_name` is a nullable SQL expression."""
        return (
            f"concat('{axis.name}_{self.file_word}_', {axis.code_column}, '_', "
            f"translate(coalesce({owner_name}, ''), {_SEPARATORS}, '___'), "
            f"'_{run_at.strftime(self.stamp_format)}.xlsx')"
        )


SUMMARY = ReportKind(
    name="summary",
    folder_word="Reports",
    file_word="Summary",
    stamp_format="%Y%m%d",
    stamp_pattern=YEAR_PATTERN + r"\d{4}",
)
DETAIL = ReportKind(
    name="detail",
    folder_word="Consolidated_Files",
    file_word="Consolidated",
    stamp_format="%Y%m%d_%H%M%S",
    stamp_pattern=YEAR_PATTERN + r"\d{4}_\d{6}",
)
REPORT_KINDS = (SUMMARY, DETAIL)


def report_path_pattern() -> str:
    """Build a regex that matches the run folder and file name at the end of a report path."""
    axes = "|".join(axis.name for axis in AXES)
    kinds = "|".join(
        rf"{k.folder_word}_{k.stamp_pattern}/\1_{k.file_word}" for k in REPORT_KINDS
    )
    return rf"(?<![^/])({axes})_(?:{kinds})_[^_/]+_[^/]*\.xlsx\z"


def parse_part_path(path: str) -> str:
    """Build SQL that parses a part file path into `first_path` (the path of part 1) and `part_no`.

    Later parts append ``_2``, ``_3``, etc. to the first part's name. Otherwise `part_no` is null.
    """
    suffix = literal(_PART_NUMBER)
    return (
        f"struct(regexp_replace({path}, {suffix}, '.xlsx') AS first_path,"
        f" try_cast(regexp_extract({path}, {suffix}) AS bigint) AS part_no)"
    )


def first_part_path(path: str) -> str:
    """Build SQL that strips the part number, if any, from a timestamped extract's path."""
    suffix = literal(f"(?<=_{DETAIL.stamp_pattern}){_PART_NUMBER}")
    return f"regexp_replace({path}, {suffix}, '.xlsx')"
