"""Executor-side functions that decode Arrow batches of xlsx files into cells or sheet rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa

from tallyline.sources.xlsx_reader import DECODE_ERRORS, MergedRange, Row, Workbook

_BATCH_SIZE = 5_000


def decode_files(
    files: Iterable[pa.RecordBatch],
    records_of: Callable[[Workbook], Iterator[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode each file to records that start with `file_path`, `error` and `is_cut_short`.

    Batches are emitted while a file is still being decoded. A corrupt file ends with one error
    record, where `is_cut_short` indicates whether the file had already produced records.
    """

    def iter_records() -> Iterator[tuple]:
        for batch in files:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                has_records = False
                try:
                    for record in records_of(Workbook(content.as_py() or b"")):
                        has_records = True
                        yield path, None, None, *record
                except DECODE_ERRORS as error:
                    null_fields = [None] * (len(schema) - 3)
                    yield path, f"{type(error).__name__}: {error}", has_records, *null_fields

    records = iter_records()
    while chunk := list(islice(records, _BATCH_SIZE)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def cell_records(book: Workbook) -> Iterator[tuple]:
    """Yield every cell that has text or a solid fill, or starts a merged range."""
    for sheet_no, (name, part) in enumerate(book.tabs(), 1):
        spans = {}
        for item in book.read_tab(part, ranges_first=True):
            if isinstance(item, MergedRange):
                spans[item.start] = item.span
                continue
            row_no, texts, fills = item
            for col_no in texts | fills:
                span = spans.pop((row_no, col_no), (1, 1))
                yield sheet_no, name, row_no, col_no, texts.get(col_no), fills.get(
                    col_no
                ), *span
        yield from (
            (sheet_no, name, *start, None, None, *span) for start, span in spans.items()
        )


def row_records(
    book: Workbook,
    sheet_names: Sequence[str],
    renamed: Mapping[str, str | None],
    header_row: int,
    needed: Sequence[str] = (),
) -> Iterator[tuple]:
    """Yield the non-empty rows below one sheet's header row, followed by a header record.

    The other sheets are also parsed, so headers are emitted only if the whole file is readable.
    """
    sheets, headers = book.tabs(), None
    matching_sheets = (
        sheet for name in sheet_names for sheet in sheets if sheet[0] == name
    )
    target_sheet = next(matching_sheets, None) if sheet_names else sheets[0]
    for sheet in sheets:
        if sheet is target_sheet:
            headers = []
        rows = (
            book.read_columns(sheet[1], header_row, needed)
            if needed
            else book.read_tab(sheet[1])
        )
        for row in rows:
            if sheet is target_sheet and isinstance(row, Row) and row.texts:
                if row.row_no == header_row:
                    headers = [
                        renamed.get(text, text) for text in _to_dense_row(row.texts)
                    ]
                elif row.row_no > header_row:
                    yield row.row_no, None, _to_dense_row(row.texts)
    yield None, headers, None


def _to_dense_row(row: dict[int, str]) -> list[str | None]:
    return list(map(row.get, range(1, max(row) + 1)))
