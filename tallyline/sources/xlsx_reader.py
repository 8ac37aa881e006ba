"""Decoding xlsx files (ECMA-376) row by row. Runs inside tasks, one file at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import chain
from string import ascii_uppercase, digits
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import unescape

# What a damaged or foreign file can raise while it is unpacked and decoded.
DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# The built-in number formats that show a date or a time.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_MAX_SHEET_ROWS = 1_048_576
_CHUNK_BYTES = 2**20
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

# Plain rows hold only inline texts and whole numbers. What these patterns match is sound XML.
_PLAIN_START_PATTERN = re.compile(
    rb'<\?xml version="1\.0" encoding="UTF-8"[^<>]*>\s*<worksheet '
)
_PLAIN_CHARS = r"[^<>&\x00-\x08\x0b-\x1f￾￿]*+"
_PLAIN_TEXT = rf"{_PLAIN_CHARS}(?:|(?:&(?:amp|lt|gt|#13);{_PLAIN_CHARS})+)"
_ROW_END = b"</row>"

Position = tuple[int, int]


class Row(NamedTuple):
    """The texts and the solid fills of one row, by column."""

    row_no: int
    texts: dict[int, str]
    fills: dict[int, str | None]


class MergedRange(NamedTuple):
    """The top left cell of a merged range, and its rows and columns."""

    start: Position
    span: tuple[int, int]


class Workbook:
    """Holds a file's styles and shared texts, but of a sheet only one chunk at a time.

    Opening and reading raise one of `DECODE_ERRORS` when they come upon damage.
    """

    def __init__(self, content: bytes):
        self._package = package = zipfile.ZipFile(io.BytesIO(content))
        self._column_number = cache(_column_number)
        main_part = self._related_parts("")["officeDocument"]
        self._parts = self._related_parts(main_part)
        self._book = ElementTree.fromstring(package.read(main_part))
        self._ns = self._book.tag.removesuffix("workbook")
        settings = self._book.iterfind("{*}workbookPr")
        from_1904 = any(found.get("date1904") in ("1", "true") for found in settings)
        self._day_zero = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
        self._shared_texts: list[str] = []
        self._date_styles: set[str] = set()
        self._style_fills: dict[str, str | None] = {}
        if "sharedStrings" in self._parts:
            items = self._elements(
                self._chunks(self._parts["sharedStrings"]), "*", "si"
            )
            self._shared_texts = [self._joined_text(item) for item in items]
        if "styles" in self._parts:
            self._read_styles(
                ElementTree.fromstring(package.read(self._parts["styles"]))
            )

    def tabs(self) -> list[tuple[str, str]]:
        """The name and the part of each sheet, in tab order."""
        tabs = []
        for tab in self._book.iterfind("{*}sheets/{*}sheet"):
            details = {key.rpartition("}")[2]: value for key, value in tab.items()}
            tabs.append((details["name"], self._parts[details["id"]]))
        if not tabs:
            raise ValueError("the file has no sheets")
        return tabs

    def _related_parts(self, part: str) -> dict[str, str]:
        """The parts that `part` refers to, under both their relationship id and their type."""
        folder, name = posixpath.split(part)
        links = self._package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        parts = {}
        for link in ElementTree.fromstring(links):
            target = posixpath.normpath(
                posixpath.join(folder, link.attrib["Target"])
            ).lstrip("/")
            parts[link.attrib["Id"]] = parts[
                posixpath.basename(link.attrib["Type"])
            ] = target
        return parts

    def _chunks(self, part: str) -> Iterator[bytes]:
        with self._package.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def _elements(
        self, chunks: Iterable[bytes], parents: str, *names: str
    ) -> Iterator[Element]:
        """The named children of the elements at the path `parents`, chunk by chunk.

        Within a chunk they come in the order of `names`. All other children are freed too.
        """
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)

        def take(finished: slice) -> list[Element]:
            taken = []
            for parent in document.findall(parents):
                taken += parent[finished]
                del parent[finished]
            return [
                child
                for name in names
                for child in taken
                if child.tag == self._ns + name
            ]

        for chunk in chunks:
            # The last child may go on in this chunk.
            yield from take(slice(-1))
            parser.feed(chunk)
        parser.close()
        yield from take(slice(None))

    def _read_styles(self, styles: Element) -> None:
        shows_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERAL_PATTERN.sub("", custom.get("formatCode", ""))
            shows_date[custom.attrib["numFmtId"]] = bool(
                re.search("[dmyhs]", code.lower())
            )
        fills = styles.findall("{*}fills/{*}fill")
        for number, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
            if shows_date.get(style.get("numFmtId", "0")):
                self._date_styles.add(str(number))
            fill = fills[int(style.get("fillId", 0))] if fills else Element("fill")
            for solid in fill.iterfind("{*}patternFill[@patternType='solid']"):
                colour = solid.find("{*}fgColor")
                self._style_fills[str(number)] = (
                    None if colour is None else colour.get("rgb")
                )

    def read_tab(
        self, part: str, ranges_first: bool = False
    ) -> Iterator[Row | MergedRange]:
        """Decode one sheet. Ranges are stored last, so to come first they may take a pass."""
        is_long = self._package.getinfo(part).file_size > _CHUNK_BYTES
        passes = (
            [["mergeCell"], ["row"]]
            if ranges_first and is_long
            else [["mergeCell", "row"]]
        )
        found = (self._elements(self._chunks(part), "*/*", *names) for names in passes)
        yield from self._items(chain.from_iterable(found))

    def read_columns(
        self, part: str, header_row: int, headers: Collection[str]
    ) -> Iterator[Row | MergedRange]:
        """Like `read_tab`, but in any order, and a row may hold only the texts under `headers`.

        Plain rows that follow the header row are checked whole by one pattern, which is several
        times faster than building their cells. From the first other row on all is parsed, as is
        any sheet with headers beyond column Z.
        """
        chunks = self._chunks(part)
        before, end, pending = next(chunks, b"").partition(_ROW_END)
        opening, row_no = before + end, header_row
        found = self._opening_headers(opening, header_row)
        columns = sorted(col_no for col_no, text in found.items() if text in headers)
        if columns and max(found) <= len(ascii_uppercase):
            plain_row = _compile_plain_row_pattern(max(found), columns)
            while True:
                before, end, pending = pending.rpartition(_ROW_END)
                text, place = (before + end).decode(), 0
                while (row := plain_row.match(text, place)) and int(
                    row[1]
                ) == row_no + 1:
                    row_no = row_no + 1
                    place = row.end()
                    cells = iter(row.groups()[1:])
                    texts = map(self._plain_text, cells, cells, cells)
                    yield Row(row_no, dict(zip(columns, texts)), {})
                pending = text[place:].encode() + pending
                if not 0 < place == len(text):
                    break
                pending += next(chunks, b"")
        # An empty row stands for those taken out, since a later one may lack its own number.
        taken = f'<row r="{row_no}"/>'.encode() if row_no > header_row else b""
        rest = chain([opening + taken + pending], chunks)
        for item in self._items(self._elements(rest, "*/*", "mergeCell", "row")):
            if isinstance(item, Row) and header_row < item.row_no < row_no:
                raise ValueError(f"bad sheet with row {item.row_no} twice")
            yield item

    def _opening_headers(self, opening: bytes, header_row: int) -> dict[int, str]:
        """The headers by column, if `opening` is an ordinary sheet up to the end of their row."""
        if not _PLAIN_START_PATTERN.match(opening):
            return {}
        try:
            sheet = ElementTree.fromstring(opening + b"</sheetData></worksheet>")
        except ElementTree.ParseError:
            return {}
        row = sheet[-1].find(f"{self._ns}row[@r='{header_row}']")
        if row is None or sheet[-1].tag != self._ns + "sheetData":
            return {}
        return self._read_row(row, header_row).texts

    def _plain_text(
        self, style: str | None, text: str | None, number: str | None
    ) -> str | None:
        if number:
            is_date = (style or "0") in self._date_styles
            return self._date_text(number) if is_date else _format_number(number)
        return text and _unescape(
            unescape(text, {"&#13;": "\r"}) if "&" in text else text
        )

    def _items(self, elements: Iterable[Element]) -> Iterator[Row | MergedRange]:
        row_no = 0
        is_seen = bytearray(_MAX_SHEET_ROWS + 1)
        for element in elements:
            if element.tag.endswith("row"):
                row_no = _parse_row_number(element.get("r", row_no + 1))
                if is_seen[row_no]:
                    raise ValueError(f"bad sheet with row {row_no} twice")
                is_seen[row_no] = True
                yield self._read_row(element, row_no)
            else:
                first, _, last = element.attrib["ref"].partition(":")
                (top, left), (bottom, right) = _position(first), _position(
                    last or first
                )
                if bottom < top or right < left:
                    raise ValueError(f"bad merged range {first}:{last}")
                yield MergedRange((top, left), (bottom - top + 1, right - left + 1))

    def _read_row(self, row: Element, row_no: int) -> Row:
        texts, fills = {}, {}
        col_no = 0
        for cell in row:
            cell_name = cell.get("r")
            style = cell.get("s", "0")
            col_no = (
                self._column_number(cell_name.rstrip(digits))
                if cell_name
                else col_no + 1
            )
            if (text := self._cell_text(cell, style)) is not None:
                texts[col_no] = text
            if style in self._style_fills:
                fills[col_no] = self._style_fills[style]
        return Row(row_no, texts, fills)

    def _cell_text(self, cell: Element, style: str) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            item = cell.find(self._ns + "is")
            return None if item is None else self._joined_text(item)
        value = cell.findtext(self._ns + "v")
        if kind == "str":
            return value and _unescape(value)
        if kind == "e" or not value:
            return None
        if kind == "s":
            return self._shared_texts[int(value)]
        if kind == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        if kind == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return (
            self._date_text(value)
            if style in self._date_styles
            else _format_number(value)
        )

    def _date_text(self, serial: str) -> str:
        try:
            moment = self._day_zero + timedelta(seconds=round(float(serial) * 86_400))
        except OverflowError:
            return _format_number(serial)
        return moment.isoformat(" ")

    def _joined_text(self, item: Element) -> str:
        """Plain or formatted text. Phonetic guides are not part of it."""
        runs = item.findall(self._ns + "r") or [item]
        return _unescape("".join([run.findtext(self._ns + "t", "") for run in runs]))


def _compile_plain_row_pattern(width: int, columns: Collection[int]) -> re.Pattern:
    """Matches a filled plain row, and gives its number and the columns' style, text and number."""

    def cell(col_no: int) -> str:
        group = "(" if col_no in columns else "(?:"
        text = (
            f' t="inlineStr"><is><t xml:space="preserve">{group}{_PLAIN_TEXT})</t></is>'
        )
        value = f'(?:| s="{group}[0-9]+)")(?:{text}|><v>{group}-?[0-9]{{1,18}})</v>)'
        return f'(?:<c r="{ascii_uppercase[col_no - 1]}[0-9]++"{value}</c>|)'

    cells = "".join(map(cell, range(1, width + 1)))
    return re.compile(f'<row r="([0-9]{{1,7}})">(?=<c ){cells}</row>')


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHAR_PATTERN.sub(lambda found: chr(int(found[1], 16)), text)


def _format_number(stored: str) -> str:
    """Whole numbers lose their fraction, so that the code 12 does not become '12.0'."""
    if float(stored).is_integer() and (exact := Decimal(stored)) == int(exact):
        return str(int(exact))
    return stored


def _position(cell_name: str) -> Position:
    """The row and column of a cell name such as 'AB12'."""
    letters = cell_name.rstrip(digits)
    return _parse_row_number(cell_name[len(letters) :]), _column_number(letters)


def _parse_row_number(given: str | int) -> int:
    if not 1 <= int(given) <= _MAX_SHEET_ROWS:
        raise ValueError(f"bad row {given!r}")
    return int(given)


def _column_number(letters: str) -> int:
    if not (letters.isalpha() and len(letters) <= 3):
        raise ValueError(f"bad column {letters!r}")
    return sum(
        (int(letter, 36) - 9) * 26**place
        for place, letter in enumerate(reversed(letters))
    )
