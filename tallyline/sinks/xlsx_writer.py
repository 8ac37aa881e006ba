"""Write Arrow batches as a single-sheet xlsx file (ECMA-376). Runs on executors."""

import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
from pyarrow import compute

# Indexes of the cell formats in `_STYLES`.
HEADER_STYLE, BOLD_STYLE, DATE_STYLE = 1, 2, 3
DEFAULT_WIDTH = 22

_EXCEL_EPOCH_OFFSET_DAYS = 25_569
_PLAIN_ZIP_BYTES = 64 * 2**20
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# These characters are illegal in XML, so xlsx escapes them as _xHHHH_.
_ILLEGAL_XML_CHARS = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f\ufffe\uffff]"
_SAFE_BYTES = bytes(set(range(0x20, 0x80)) - set(b"&<>_"))

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

_CONTENT_TYPES = f"""<Types xmlns="{_PACKAGE_NS}/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/>
</Types>"""

_PACKAGE_RELS = f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""

_WORKBOOK_RELS = f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>
</Relationships>"""

_WORKBOOK = f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
<sheets><sheet name={{sheet_name}} sheetId="1" r:id="rId1"/></sheets>
</workbook>"""

_STYLES = f"""<styleSheet xmlns="{_MAIN_NS}">
<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>
<fonts count="2">
<font><sz val="10"/><name val="Arial"/></font>
<font><b/><sz val="10"/><name val="Arial"/></font>
</fonts>
<fills count="3">
<fill><patternFill patternType="none"/></fill>
<fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FFD3D3D3"/></patternFill></fill>
</fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="4">
<xf numFmtId="0" fontId="0" fillId="0" borderId="0"/>
<xf numFmtId="0" fontId="1" fillId="2" borderId="0" applyFont="1" applyFill="1" applyAlignment="1">
<alignment horizontal="center" vertical="center" wrapText="1"/>
</xf>
<xf numFmtId="0" fontId="1" fillId="0" borderId="0" applyFont="1"/>
<xf numFmtId="164" fontId="0" fillId="0" borderId="0" applyNumberFormat="1"/>
</cellXfs>
</styleSheet>"""


def get_column_letters(col_no: int) -> str:
    """Convert a 1-based column number to Excel column letters: A, B, ..., Z, AA."""
    quotient, remainder = divmod(col_no - 1, 26)
    return (get_column_letters(quotient) if quotient else "") + chr(
        ord("A") + remainder
    )


def render_rows(batch: pa.RecordBatch, columns: Sequence[str]) -> pa.RecordBatch:
    """Replace `columns` with a `row_xml` column, using vectorized operations.

    `_sheet_row` gives each row's position in the sheet. Rows where `is_total` is true are bold.
    """
    row_numbers = batch["_sheet_row"].cast(pa.string())
    has_totals = "is_total" in batch.schema.names
    style = (
        compute.if_else(batch["is_total"], f' s="{BOLD_STYLE}"', "")
        if has_totals
        else ""
    )
    cells = (
        _concat(
            f'<c r="{get_column_letters(col_no)}',
            row_numbers,
            '"',
            *_build_cell_parts(batch[name], style),
        )
        for col_no, name in enumerate(columns, 1)
    )
    # A null value propagates to the cell's XML, so the cell is omitted.
    xml = _concat('<row r="', row_numbers, '">', *cells, "</row>", null_handling="skip")
    return batch.drop_columns(list(columns)).append_column("row_xml", xml)


def _concat(*parts: pa.Array | str, null_handling: str = "emit_null") -> pa.Array:
    return compute.binary_join_element_wise(*parts, "", null_handling=null_handling)


def _concat_to_bytes(texts: pa.Array) -> bytes:
    """Concatenate non-null strings into UTF-8 bytes without creating a Python string for each."""
    _, offsets, content = texts.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return content[start:end].to_pybytes() if end > start else b""


def _build_cell_parts(values: pa.Array, style: pa.Array | str) -> tuple:
    if pa.types.is_date(values.type):
        serial_dates = compute.add(values.cast(pa.int32()), _EXCEL_EPOCH_OFFSET_DAYS)
        return f' s="{DATE_STYLE}"><v>', serial_dates.cast(pa.string()), "</v></c>"
    texts = values.cast(pa.string())
    if pa.types.is_integer(values.type):
        return style, "><v>", texts, "</v></c>"
    return (
        style,
        ' t="inlineStr"><is><t xml:space="preserve">',
        _escape_xml(texts),
        "</t></is></c>",
    )


def _escape_xml(texts: pa.Array) -> pa.Array:
    """Escape strings for worksheet XML so that they round-trip unchanged."""
    # Scan the raw bytes once so that most columns can skip the per-value replacements.
    content = _concat_to_bytes(texts.fill_null(""))
    special_bytes = content.translate(None, _SAFE_BYTES)
    for character, replacement in _XML_ESCAPES.items():
        if character.encode() in special_bytes:
            texts = compute.replace_substring(texts, character, replacement)
    if not (
        re.search(_ILLEGAL_XML_CHARS, special_bytes.decode())
        or b"_" in special_bytes
        and b"_x" in content
    ):
        return texts
    unsafe_chars = re.compile(f"{_ILLEGAL_XML_CHARS}|_(?=x[0-9A-Fa-f]{{4}})")
    escaped = (
        text and unsafe_chars.sub(lambda m: f"_x{ord(m[0]):04X}_", text)
        for text in texts.tolist()
    )
    return pa.array(escaped, pa.string())


@contextmanager
def encode_xlsx(
    stream: pa.NativeFile,
    first: pa.RecordBatch,
    *,
    sheet_name: str,
    headers: Sequence[str],
    header_row: int,
) -> Iterator[Callable[[pa.RecordBatch], None]]:
    """Stream rendered rows into a workbook, using the first row's column `widths` if present."""
    has_widths = "widths" in first.schema.names
    widths = (
        first["widths"][0].as_py() if has_widths else [DEFAULT_WIDTH] * len(headers)
    )
    static_parts = {
        "[Content_Types].xml": _CONTENT_TYPES,
        "_rels/.rels": _PACKAGE_RELS,
        "xl/workbook.xml": _WORKBOOK.format(sheet_name=quoteattr(sheet_name)),
        "xl/_rels/workbook.xml.rels": _WORKBOOK_RELS,
        "xl/styles.xml": _STYLES,
    }
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for name, content in static_parts.items():
            with _open_part(package, name) as write:
                write(content.encode())
        with _open_part(package, "xl/worksheets/sheet1.xml") as write:
            write(_build_sheet_header(headers, header_row, widths).encode())
            yield lambda batch: write(_concat_to_bytes(batch["row_xml"]))
            write(b"</sheetData></worksheet>")


def _build_sheet_header(
    headers: Sequence[str], header_row: int, widths: Sequence[int]
) -> str:
    columns = "".join(
        f'<col min="{col_no}" max="{col_no}" width="{width}" customWidth="1"/>'
        for col_no, width in enumerate(widths, 1)
    )
    cells = "".join(
        f'<c r="{get_column_letters(col_no)}{header_row}" s="{HEADER_STYLE}" t="inlineStr">'
        f"<is><t>{escape(header)}</t></is></c>"
        for col_no, header in enumerate(headers, 1)
    )
    return (
        f'<worksheet xmlns="{_MAIN_NS}"><cols>{columns}</cols>'
        f'<sheetData><row r="{header_row}">{cells}</row>'
    )


@contextmanager
def _open_part(
    package: zipfile.ZipFile, name: str
) -> Iterator[Callable[[bytes], None]]:
    """Stream one XML part. Only large parts use ZIP64, because older readers cannot open it."""
    buffer, zip64_stream = bytearray(_XML_DECLARATION.encode()), None
    with ExitStack() as stack:

        def write(content: bytes) -> None:
            nonlocal zip64_stream
            buffer.extend(content)
            if zip64_stream or len(buffer) >= _PLAIN_ZIP_BYTES:
                zip64_stream = zip64_stream or stack.enter_context(
                    package.open(name, "w", force_zip64=True)
                )
                zip64_stream.write(buffer)
                buffer.clear()

        yield write
        if not zip64_stream:
            stack.enter_context(package.open(name, "w")).write(buffer)
