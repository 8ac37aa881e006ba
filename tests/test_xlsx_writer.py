"""Round-trip tests for the xlsx writer and reader with arbitrary text and sheet sizes."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.sinks import xlsx_writer
from tallyline.sources.workbook_tasks import cell_records
from tallyline.sources.xlsx_reader import Workbook
from tests.spreadsheets import COLUMNS

TRICKY_FRAGMENTS = [
    "_x",
    "000D",
    "005F",
    "D800",
    "_",
    "\r",
    "\n",
    "\x00",
    "\uffff",
    "&",
    "]]>",
    " ",
]
texts = st.none() | st.text() | st.lists(st.sampled_from(TRICKY_FRAGMENTS)).map("".join)


def round_trip(values: list[str | None]) -> list[str | None]:
    row_numbers = range(2, len(values) + 2)
    batch = pa.record_batch(
        {"text": pa.array(values, pa.string()), "_sheet_row": row_numbers}
    )
    rows = xlsx_writer.render_rows(batch, ["text"])
    stream = pa.BufferOutputStream()
    sheet_options = {"sheet_name": "A & B", "headers": ["<"], "header_row": 1}
    with xlsx_writer.encode_xlsx(stream, rows, **sheet_options) as write:
        for offset in range(len(rows)):
            write(rows.slice(offset, 1))
    cells = cell_records(Workbook(stream.getvalue().to_pybytes()))
    text_by_cell = {
        (name, row_no, col_no): text for _, name, row_no, col_no, text, *_ in cells
    }
    assert text_by_cell["A & B", 1, 1] == "<"
    return [text_by_cell.get(("A & B", row_no, 1)) for row_no in row_numbers]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(texts, min_size=1))
def test_round_trip_preserves_arbitrary_text(values):
    assert round_trip(values) == values


def test_large_sheet_is_streamed_as_zip64(monkeypatch):
    monkeypatch.setattr(xlsx_writer, "_PLAIN_ZIP_BYTES", 2_000)
    values = [f"row {i}" for i in range(300)]
    assert round_trip(values) == values


@pytest.mark.parametrize("col_no", [1, 26, 27, 52, 53, 702])
def test_column_letters(col_no):
    assert xlsx_writer.get_column_letters(col_no) == COLUMNS[col_no - 1]


def test_column_without_markup_skips_per_value_escaping(monkeypatch):
    monkeypatch.delattr(xlsx_writer.compute, "replace_substring")
    monkeypatch.delattr(xlsx_writer.compute, "match_substring_regex")
    values = ["plain", None, "", "250 µg", "a_b\nc"]
    assert round_trip(values) == values
