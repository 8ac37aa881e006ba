"""Column-pruned sheet reads match full reads. All corruption is synthetic."""

import io
import zipfile
from datetime import date

import pyarrow as pa
import pytest

from tallyline.sinks import xlsx_writer
from tallyline.sources import xlsx_reader
from tallyline.sources.workbook_tasks import row_records
from tallyline.sources.xlsx_reader import DECODE_ERRORS, Workbook

TEXTS = ["plain", None, "", " a & <b> ", "&amp;#13;", "é\r\n\x00_x000D_"] * 10


def make_edited_workbook(old: bytes = b"", new: bytes = b"") -> bytes:
    columns = {
        "text": TEXTS,
        "day": [date(2026, 1, 31), None] * 30,
        "number": [-7, None, 0] * 20,
        "unread": [f"other {number}." for number in range(60)],
    }
    batch = pa.record_batch({**columns, "_sheet_row": range(2, 62)})
    rows = xlsx_writer.render_rows(batch, list(columns))
    stream = pa.BufferOutputStream()
    sheet_options = {"sheet_name": "Data", "headers": list(columns), "header_row": 1}
    with xlsx_writer.encode_xlsx(stream, rows, **sheet_options) as write:
        write(rows)
    source = zipfile.ZipFile(io.BytesIO(stream.getvalue()))
    edited = io.BytesIO()
    assert old in source.read("xl/worksheets/sheet1.xml")
    with zipfile.ZipFile(edited, "w") as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(old, new))
    return edited.getvalue()


def read(content: bytes, *needed: str) -> list | str:
    try:
        *rows, (_, headers, _) = row_records(Workbook(content), (), {}, 1, needed)
    except DECODE_ERRORS:
        return "damaged"
    return [
        headers,
        *sorted((row_no, [*texts, None, None][:3]) for row_no, _, texts in rows),
    ]


@pytest.mark.parametrize("chunk_bytes", [1_000, 2**20])
def test_simple_rows_skip_per_cell_parsing(monkeypatch, chunk_bytes):
    parsed_cells = set()
    cell_text = Workbook._cell_text

    def spy_cell_text(workbook, cell, style):
        parsed_cells.add(cell.get("r"))
        return cell_text(workbook, cell, style)

    monkeypatch.setattr(xlsx_reader, "_CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(Workbook, "_cell_text", spy_cell_text)
    assert [texts[0] for _, texts in read(make_edited_workbook(), "text")[1:]] == TEXTS
    assert parsed_cells == {"A1", "B1", "C1", "D1"}


@pytest.mark.parametrize("chunk_bytes", [100, 1_000, 2**20])
@pytest.mark.parametrize(
    ("old", "new", "is_damage"),
    [
        (b"", b"", False),
        (b'<row r="30">', b"<row>", False),
        (b'<row r="30">', b'<!-- </row> --><row r="99">', False),
        (b"other 30.", b"<![CDATA[</row>]]>", False),
        (b'<row r="30">', b'<row r="7">', True),
        (b'<row r="30">', b'<row r="29">', True),
        (b"other 30.", b"a & b", True),
        (b"other 30.", b"\xff", True),
        (b"other 30.", b"\x01", True),
        (b"</sheetData></worksheet>", b"", True),
    ],
)
def test_pruned_read_matches_full_read_for_irregular_or_corrupt_xml(
    monkeypatch, chunk_bytes, old, new, is_damage
):
    monkeypatch.setattr(xlsx_reader, "_CHUNK_BYTES", chunk_bytes)
    content = make_edited_workbook(old, new)
    assert read(content, "text", "day", "number") == read(content)
    assert (read(content) == "damaged") == is_damage
