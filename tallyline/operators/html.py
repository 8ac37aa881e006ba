"""Render summaries as HTML tables for message bodies. All text is escaped."""

import html

from pyspark.sql import DataFrame

from tallyline.functions.headers import summary_headers
from tallyline.functions.sql import exprs, concat_ordered, literal, named_exprs
from tallyline.functions.text import escape_markup, strip
from tallyline.operators import grids
from tallyline.schema import ZONE

_TABLE_OPEN_TAG = '<table border="1" cellpadding="6" style="border-collapse:collapse;text-align:center">'
_TABLE_HEAD = literal(_TABLE_OPEN_TAG + "<thead><tr>%s</tr></thead><tbody>")
_TABLE_ROWS = concat_ordered("row_html", "row_no", separator="")
_TABLE_CLOSE_TAGS = literal("</tbody></table>")
_TOTAL_STYLE = literal(' style="font-weight:bold;background-color:#E6E6E6"')
_HEADER_STYLE = literal(' style="background-color:#')


def render_sheet_tables(cells: DataFrame) -> DataFrame:
    """Render each sheet's table as `html`, with header colours, merged cells and bold totals."""
    rows = grids.extract_table_rows(cells).join(
        grids.merged_ranges_by_row(cells), [*grids.SHEET_KEYS, "row_no"], "left"
    )
    fill_style = (
        f"""concat({_HEADER_STYLE}, {escape_markup("right(cell.fill_argb, 6)")}, '"')"""
    )
    header_cell = _render_cell(
        "th", "cell.text", f"IF(startswith(cell.fill_argb, 'FF'), {fill_style}, '')"
    )
    span_attrs = (
        _render_span_attribute("rowspan", "cell.row_span"),
        _render_span_attribute("colspan", "cell.col_span"),
    )
    is_hidden_by_merge = """exists(ranges, r -> r.top >= header_row
        AND start_col + place BETWEEN r.first_col AND r.last_col
        AND NOT (r.top = row_no AND r.first_col = start_col + place))"""
    data_cell = f"IF({is_hidden_by_merge}, NULL, {_render_cell('td', 'cell.text', *span_attrs)})"
    cells_html = f"transform(cells, (cell, place) -> IF(data_row_no = 0, {header_cell}, {data_cell}))"
    header_html = f"format_string({_TABLE_HEAD}, array_join(shown, ''))"
    row_html = f"IF(data_row_no = 0, {header_html}, {_render_row('shown')})"
    rendered = rows.selectExpr("*", f"array_compact({cells_html}) AS shown").selectExpr(
        "*",
        "IF(data_row_no = 0, 0, size(shown)) AS data_cells",
        f"{row_html} AS row_html",
    )
    sheet_rows = rendered.withColumns(named_exprs(column_count="size(headers)"))
    return sheet_rows.groupBy(*grids.SHEET_KEYS, "column_count").agg(
        *exprs(
            "int(max(data_row_no)) AS row_count",
            "int(count_if(is_total)) AS total_rows",
            "int(sum(data_cells)) AS cell_count",
            f"concat({_TABLE_ROWS}, {_TABLE_CLOSE_TAGS}) AS html",
        )
    )


def render_zone_tables(summary: DataFrame) -> DataFrame:
    """Render each zone's rows as `html` directly from `summary`, without intermediate files."""
    headers = summary_headers(ZONE)
    cell_texts = f"array({', '.join(f'string({name})' for name in headers)})"
    cells_html = f"transform({cell_texts}, text -> {_render_cell('td', strip('text'))})"
    header_html = literal(
        "".join(f"<th>{html.escape(header)}</th>" for header in headers.values())
    )
    rows = summary.selectExpr(
        "zone_code", "row_no", f"{_render_row(cells_html)} AS row_html"
    )
    table_html = f"concat(format_string({_TABLE_HEAD}, {header_html}), {_TABLE_ROWS}, {_TABLE_CLOSE_TAGS}) AS html"
    return rows.groupBy("zone_code").agg(*exprs(table_html))


def _render_cell(tag: str, text: str, *attributes: str) -> str:
    open_tag = ", ".join((f"'<{tag}'", *attributes, "'>'"))
    return f"concat({open_tag}, coalesce({escape_markup(text)}, '-'), '</{tag}>')"


def _render_row(cells: str) -> str:
    return f"concat('<tr', IF(is_total, {_TOTAL_STYLE}, ''), '>', array_join({cells}, ''), '</tr>')"


def _render_span_attribute(attribute: str, span: str) -> str:
    return f"""IF({span} > 1, concat(' {attribute}="', {span}, '"'), '')"""
