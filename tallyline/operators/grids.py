"""Extract data tables from the stored cells of formatted summary sheets."""

from pyspark.sql import DataFrame

from tallyline.functions.sql import exprs, literals
from tallyline.functions.text import strip
from tallyline.operators.groups import (
    SkewAwareGroups,
    broadcast_if_small,
    lag,
    running_sum,
    group_aggregate,
)
from tallyline.storage import materialize

SHEET_KEYS = ["file_path", "sheet_name"]

# Per sheet type: the text that identifies the first header cell, and the default header row.
ANCHORS = {"Zone": "Area Name", "Division": "Affiliate"}
DEFAULT_HEADER_ROWS = {"Zone": 7, "Division": 3}

# Search limits for the header (from the top-left corner) and the total row (below the header).
LAST_HEADER_ROW = 14
LAST_START_COL = 19
LAST_HEADER_COL = 29
TOTAL_SEARCH_ROWS = 19
DEFAULT_TOTAL_OFFSET = 6

_ROW_KEYS = [*SHEET_KEYS, "row_no"]
_ANCHOR = (
    f"decode(sheet_name, {literals(text for pair in ANCHORS.items() for text in pair)})"
)
_LAST_ROW = "row_no + greatest(row_span, 1) - 1"
_LAST_COL = "col_no + greatest(col_span, 1) - 1"

Bounds = tuple[int | str, int | str]


def _filter_summary_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(f"sheet_name IN ({literals(ANCHORS)})")


def _is_anchor(last_col: int) -> str:
    in_search_range = (
        f"row_no BETWEEN 1 AND {LAST_HEADER_ROW} AND col_no BETWEEN 1 AND {last_col}"
    )
    return f"{in_search_range} AND contains(cell_text, {_ANCHOR})"


def fill_merged_cells(
    cells: DataFrame,
    rows: Bounds = ("row_no", _LAST_ROW),
    cols: Bounds = ("col_no", _LAST_COL),
) -> DataFrame:
    """Expand cells to one row per position they span, each with the source cell's text.

    Where ranges overlap, the topmost and then leftmost takes precedence. `rows` and `cols` are
    inclusive bounds on the generated positions, given as integers or SQL expressions.
    """
    clipped = cells.selectExpr(
        *SHEET_KEYS,
        "struct(row_no, col_no, cell_text) AS source",
        f"greatest(row_no, {rows[0]}) AS top",
        f"least({_LAST_ROW}, {rows[1]}) AS bottom",
        f"greatest(col_no, {cols[0]}) AS first_col",
        f"least({_LAST_COL}, {cols[1]}) AS last_col",
    )
    exploded = (
        clipped.filter("top <= bottom AND first_col <= last_col")
        .selectExpr("*", "explode(sequence(top, bottom)) AS row_no")
        .selectExpr("*", "explode(sequence(first_col, last_col)) AS col_no")
    )
    # Overlaps are rare, so map-side aggregation would only add a second sort.
    repartitioned = exploded.repartition(*_ROW_KEYS)
    positions = repartitioned.groupBy(*_ROW_KEYS, "col_no").agg(
        *exprs("min(source) AS source")
    )
    return positions.selectExpr(
        "* EXCEPT (source)",
        "source.cell_text",
        "source.row_no AS source_row",
        "source.col_no AS source_col",
    )


def find_header_anchors(cells: DataFrame) -> DataFrame:
    """Find the header row and start column of each summary sheet's table.

    `header_row` and `start_col` are null if no anchor is within the search range. `template_row`
    searches further to the right and falls back to the default header row.
    """

    def first_anchor_expr(last_col: int) -> str:
        return f"min(IF({_is_anchor(last_col)}, 100 * row_no + col_no, NULL))"

    when_clauses = (
        f"WHEN '{name}' THEN {row_no}" for name, row_no in DEFAULT_HEADER_ROWS.items()
    )
    default_row = f"CASE sheet_name {' '.join(when_clauses)} END"
    anchor_exprs = exprs(
        f"{first_anchor_expr(LAST_START_COL)} DIV 100 AS header_row",
        f"{first_anchor_expr(LAST_START_COL)} % 100 AS start_col",
        f"coalesce({first_anchor_expr(LAST_HEADER_COL)} DIV 100, {default_row}) AS template_row",
    )
    return _filter_summary_cells(cells).groupBy(*SHEET_KEYS).agg(*anchor_exprs)


def report_anchors(cells: DataFrame) -> DataFrame:
    """Return the result of `find_header_anchors` with `total_row` added for division sheets."""
    first_column = fill_merged_cells(
        cells.filter("sheet_name = 'Division'"),
        rows=(1, LAST_HEADER_ROW + TOTAL_SEARCH_ROWS),
        cols=(1, 1),
    )
    total_labels = first_column.filter("contains(cell_text, 'Total')").groupBy(
        *SHEET_KEYS
    )
    totals = total_labels.agg(*exprs("collect_list(row_no) AS marked_rows"))
    candidate_rows = (
        f"filter(marked_rows, r -> r - template_row BETWEEN 1 AND {TOTAL_SEARCH_ROWS})"
    )
    total_row = (
        f"coalesce(array_min({candidate_rows}), template_row + {DEFAULT_TOTAL_OFFSET})"
    )
    anchors = find_header_anchors(cells).join(totals, SHEET_KEYS, "left")
    return anchors.selectExpr(
        "* EXCEPT (marked_rows)",
        f"IF(sheet_name = 'Division', {total_row}, NULL) AS total_row",
    )


def map_headers_to_fields(cells: DataFrame, header_rules: DataFrame) -> DataFrame:
    """Find the sheet column that holds each summary field.

    Each header maps to the field of its first matching rule. If several headers map to the same
    field, the rightmost is used.
    """
    header_region = cells.filter(
        f"row_no <= {LAST_HEADER_ROW} AND col_no <= {LAST_HEADER_COL}"
    )
    header_row = fill_merged_cells(
        header_region.join(find_header_anchors(header_region), SHEET_KEYS, "left"),
        rows=("template_row", "template_row"),
        cols=(1, LAST_HEADER_COL),
    )
    headers = header_row.selectExpr(
        *_ROW_KEYS, "col_no", f"{strip('cell_text')} AS header_text"
    )
    matches = headers.join(broadcast_if_small(header_rules), "sheet_name").filter(
        """header_text <> ''
        AND (equal_to IS NULL OR header_text = equal_to)
        AND (has_text IS NULL OR contains(header_text, has_text))
        AND (also_has IS NULL OR contains(header_text, also_has))
        AND (lacks_text IS NULL OR NOT contains(header_text, lacks_text))"""
    )
    first_matches = matches.groupBy(*_ROW_KEYS, "col_no", "header_text").agg(
        *exprs(
            "min(test_seq) AS test_seq", "min_by(field_name, test_seq) AS field_name"
        )
    )
    rightmost = first_matches.groupBy(*_ROW_KEYS, "field_name").agg(
        *exprs("max(struct(col_no, header_text, test_seq)) AS header")
    )
    return rightmost.selectExpr(*SHEET_KEYS, "field_name", "header.*")


def extract_table_rows(
    cells: DataFrame, per_sheet: DataFrame | None = None
) -> DataFrame:
    """Extract the rows of each sheet's table, with `data_row_no` 0 for the header row.

    Each row includes its `cells` and the table's `header_row`, `start_col` and `headers`. A single
    blank row is skipped; two consecutive blank rows end the table, which excludes footnotes.
    If given, `per_sheet` is inner-joined to filter the sheets and add its columns.
    """
    sheet_groups = SkewAwareGroups(cells, SHEET_KEYS, ["row_no"])
    # Without skewed sheets, one shuffle by sheet serves both the row aggregation and the windows.
    rows = _group_cells_by_row(
        cells if sheet_groups.has_hot_keys else cells.repartition(*SHEET_KEYS)
    )
    if per_sheet is not None:
        rows = sheet_groups.join(rows, per_sheet, "inner")
    if sheet_groups.has_hot_keys:
        # Each of the three window passes below reads a skewed sheet's rows twice.
        rows = materialize(rows)
    table_cells_expr = (
        "transform(headers, (header, place) -> by_col[start_col + place])"
    )
    non_blank_rows = (
        sheet_groups.with_columns(rows, layout=group_aggregate("min", "own_layout"))
        .selectExpr("* EXCEPT (own_layout, layout)", "layout.*")
        .selectExpr("* EXCEPT (by_col)", f"{table_cells_expr} AS cells")
        .filter("row_no >= header_row AND array_max(cells.text) <> ''")
    )
    numbered = sheet_groups.with_columns(
        sheet_groups.with_columns(non_blank_rows, row_above=lag("row_no")),
        data_row_no=running_sum("int(row_no > header_row)"),
        gaps=running_sum("int(row_no - coalesce(row_above, row_no) > 2)"),
    )
    has_total_label = "exists(slice(cells.text, 1, 2), text -> lower(text) <=> 'total')"
    return numbered.filter("gaps = 0").selectExpr(
        "* EXCEPT (row_above, gaps)",
        f"data_row_no > 0 AND {has_total_label} AS is_total",
    )


def _group_cells_by_row(cells: DataFrame) -> DataFrame:
    """Aggregate to one row per sheet row, collecting its trimmed cells in the `by_col` map.

    A row with an anchor in the search range also gets `own_layout`, a candidate table layout
    covering the columns from the anchor up to the first empty header.
    """
    cell_struct = f"struct({strip('cell_text')} AS text, fill_argb, row_span, col_span)"
    rows = (
        _filter_summary_cells(cells)
        .groupBy(*_ROW_KEYS)
        .agg(
            *exprs(
                f"map_from_entries(collect_set(struct(col_no, {cell_struct}))) AS by_col",
                f"min(col_no) FILTER (WHERE {_is_anchor(LAST_START_COL)}) AS start_col",
            )
        )
    )
    texts_from_anchor = "transform(sequence(0, size(by_col)), n -> coalesce(by_col[start_col + n].text, ''))"
    headers = f"slice({texts_from_anchor}, 1, int(array_position({texts_from_anchor}, '')) - 1)"
    layout = f"struct(row_no AS header_row, start_col, {headers} AS headers)"
    return rows.selectExpr(
        "* EXCEPT (start_col)", f"IF(start_col IS NULL, NULL, {layout}) AS own_layout"
    )


def extract_table_cells(cells: DataFrame) -> DataFrame:
    """Return each sheet's table in long format, with one row per data cell."""
    rows = extract_table_rows(cells).filter("data_row_no > 0")
    return rows.selectExpr(
        "*", "posexplode(cells.text) AS (place, cell_text)"
    ).selectExpr(
        *SHEET_KEYS,
        "row_no",
        "start_col + place AS col_no",
        "data_row_no",
        "headers[place] AS header_text",
        "cell_text",
        "is_total",
    )


def merged_ranges_by_row(cells: DataFrame) -> DataFrame:
    """Collect the merged `ranges` that overlap each sheet row, clipped to the sheet's last row."""
    summary_cells = _filter_summary_cells(cells)
    last_rows = summary_cells.groupBy(*SHEET_KEYS).agg(
        *exprs("max(row_no) AS sheet_end")
    )
    merged_cells = summary_cells.filter("row_span > 1 OR col_span > 1").join(
        last_rows, SHEET_KEYS
    )
    exploded = merged_cells.selectExpr(
        *SHEET_KEYS,
        f"struct(row_no AS top, col_no AS first_col, {_LAST_COL} AS last_col) AS range",
        f"explode(sequence(row_no, least({_LAST_ROW}, sheet_end))) AS row_no",
    )
    return exploded.groupBy(*_ROW_KEYS).agg(*exprs("collect_list(range) AS ranges"))
