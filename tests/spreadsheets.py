"""Test helpers to build and inspect xlsx files without the library's own reader or writer."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import product
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from tallyline.schema import TRACKER_HEADERS
from tests.builders import DEFAULT_LINE, RULES

COLUMNS = [*ascii_uppercase, *map("".join, product(ascii_uppercase, repeat=2))]

# Cell styles: 1 is a built-in date, 2 a custom date, 3 a solid fill, 4 a number with a unit.
_STYLES = """<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<fills><fill><patternFill patternType="none"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF112233"/></patternFill></fill></fills>
<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf fillId="1"/><xf numFmtId="165"/>
</cellXfs>"""
_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an xlsx file from each sheet's inner XML, numbering the parts in reverse tab order."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(s)} r:id="r{n}"/>' for n, s in enumerate(sheets)
    )
    workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": workbook_xml,
        "xl/_rels/workbook.xml.rels": build_relationships(
            *(("worksheet", path) for path in paths),
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
    }
    for path, content in zip(paths, sheets.values()):
        parts[f"xl/{path}"] = f"<worksheet {_MAIN_XMLNS}>{content}</worksheet>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, content in parts.items():
            package.writestr(name, content)
    return buffer.getvalue()


def sheet(grid: Sequence[Sequence]) -> str:
    """Build a worksheet's inner XML from a grid of strings, numbers and None values."""

    def build_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    rows = (
        f'<row r="{n}">{"".join(build_cell(f"{c}{n}", value) for c, value in zip(COLUMNS, row))}</row>'
        for n, row in enumerate(grid, 1)
    )
    return f"<sheetData>{''.join(rows)}</sheetData>"


def make_tracker_workbook(
    *lines: Mapping, headers: Mapping[str, str] = TRACKER_HEADERS
) -> bytes:
    rows = ([{**DEFAULT_LINE, **line}.get(name) for name in headers] for line in lines)
    return make_workbook({"Tracker": sheet([list(headers.values()), *rows])})


def make_rule_workbook(rules: Sequence[tuple[Sequence[str], str]] = RULES) -> bytes:
    rows = ([answer, *cells] for cells, answer in rules)
    return make_workbook(
        {"Notes": sheet([]), "Sheet2": sheet([["Final Answer"], *rows])}
    )


def read_xml_part(content: bytes, part_name: str) -> minidom.Document:
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        return minidom.parseString(
            package.read(part_name) if part_name in package.namelist() else "<none/>"
        )


def read_cell_texts(content: bytes) -> dict[str, dict[tuple[int, int], str]]:
    """Return the cell texts of each sheet in tab order, using naive DOM parsing."""

    def extract_text(node: minidom.Element, tag: str) -> str:
        raw = "".join(
            t.data
            for element in node.getElementsByTagName(tag)
            for t in element.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw)

    def find_elements(part_name: str, tag: str) -> list[minidom.Element]:
        return read_xml_part(content, f"xl/{part_name}").getElementsByTagName(tag)

    def parse_cell(cell: minidom.Element) -> str | None:
        cell_type = cell.getAttribute("t")
        value = extract_text(cell, "v")
        if cell_type in ("inlineStr", "s", "str"):
            return (
                shared_strings[int(value)]
                if cell_type == "s"
                else value + extract_text(cell, "t")
            )
        if cell_type == "e" or not value:
            return None
        if styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") in (
            "14",
            "22",
            "164",
        ):
            return str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        return value.removesuffix(".0")

    shared_strings = [
        extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet_element in find_elements("workbook.xml", "sheet"):
        texts = sheets[sheet_element.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet_element.getAttribute("r:id")], "c"):
            col_letters, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            if (cell_text := parse_cell(cell)) is not None:
                texts[int(row_no), COLUMNS.index(col_letters) + 1] = cell_text
    return sheets


def read_cell_style(content: bytes, cell_ref: str) -> tuple[bool, str | None]:
    """Return the bold flag and fill colour of a cell in a single-sheet workbook."""
    cells = read_xml_part(content, "xl/worksheets/sheet1.xml").getElementsByTagName("c")
    (cell,) = (element for element in cells if element.getAttribute("r") == cell_ref)
    styles = read_xml_part(content, "xl/styles.xml")
    formats = styles.getElementsByTagName("cellXfs")[0].getElementsByTagName("xf")
    style = formats[int(cell.getAttribute("s") or 0)]
    font = styles.getElementsByTagName("font")[int(style.getAttribute("fontId"))]
    fill = styles.getElementsByTagName("fill")[int(style.getAttribute("fillId"))]
    colours = (
        colour.getAttribute("rgb") for colour in fill.getElementsByTagName("fgColor")
    )
    return bool(font.getElementsByTagName("b")), next(colours, None)
