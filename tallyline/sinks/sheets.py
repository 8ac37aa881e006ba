"""Sheet layouts for summary and extract files."""

from collections.abc import Mapping
from dataclasses import dataclass

from tallyline.functions.headers import summary_headers
from tallyline.operators.grids import DEFAULT_HEADER_ROWS
from tallyline.schema import Axis

MAX_SHEET_ROWS = 1_048_576


@dataclass(frozen=True)
class SheetLayout:
    """The sheet name, ordered column headers and header row of an owner's file."""

    sheet_name: str
    headers: Mapping[str, str]
    header_row: int = 1

    @property
    def capacity(self) -> int:
        """The maximum number of data rows below the header."""
        return MAX_SHEET_ROWS - self.header_row


def get_summary_layout(axis: Axis) -> SheetLayout:
    """Return the summary layout that the archive readers expect."""
    return SheetLayout(axis.name, summary_headers(axis), DEFAULT_HEADER_ROWS[axis.name])


def get_extract_layout(axis: Axis) -> SheetLayout:
    """Return the extract layout."""
    return SheetLayout("Consolidated Data", axis.extract_headers)
