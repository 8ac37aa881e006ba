"""Tests for extracting tables from formatted sheets and rendering them as HTML."""

from xml.etree import ElementTree

from tallyline.operators import grids, html
from tallyline.plans import archive as plans
from tests.builders import CELL_SCHEMA, make_df, make_sheet_cells, values


def test_one_blank_row_is_skipped_and_two_end_the_table(spark):
    grid = [
        ["Title"],
        [None, " Area Name", "RTO", " ", "Side note"],
        [None, "first", "1", None, "beside"],
        [None, " ", None, None, "only beside"],
        [None, None, "TOTAL "],
        [],
        [],
        [None, "footnote"],
    ]
    cells = grids.extract_table_cells(
        make_df(spark, make_sheet_cells("f", "Zone", grid), CELL_SCHEMA)
    )
    assert values(cells, "data_row_no", "header_text", "cell_text", "is_total") == [
        (1, "Area Name", "first", False),
        (1, "RTO", "1", False),
        (2, "Area Name", None, True),
        (2, "RTO", "TOTAL", True),
    ]


def test_html_preserves_colours_merged_cells_and_totals_and_escapes_text(spark):
    grid = [
        [("band reaching into the table", None, 3, 1)],
        [("Area Name <1>", "FFC9DAEE", 1, 1), ("A & B", "00FFFFFF", 1, 1), "C"],
        ["<script>", ("merged", None, 2, 2)],
        ["50%s", "hidden"],
        ["Total", None, "3"],
    ]
    header_only_cells = make_sheet_cells("empty", "Division", [["Affiliate"]])
    cells = make_df(
        spark, make_sheet_cells("full", "Zone", grid) + header_only_cells, CELL_SCHEMA
    )

    rendered = values(html.render_sheet_tables(cells), "file_path", "html")

    empty_table, table = (ElementTree.fromstring(markup) for _, markup in rendered)
    assert [(th.text, th.get("style")) for th in table.iter("th")] == [
        ("Area Name <1>", "background-color:#C9DAEE"),
        ("A & B", None),
        ("C", None),
    ]
    rows = table.findall("tbody/tr")
    texts = [[td.text for td in row] for row in rows]
    assert texts == [["<script>", "merged"], ["50%s"], ["Total", "-", "3"]]
    assert rows[0][1].attrib == {"rowspan": "2", "colspan": "2"}
    total_style = "font-weight:bold;background-color:#E6E6E6"
    assert [row.get("style") for row in rows] == [None, None, total_style]
    assert len(empty_table.findall(".//th")) == 1 and not empty_table.findall(".//td")


def test_sample_sheets_render_well_formed_html_matching_reported_counts(
    spark, data_root
):
    for sheet in plans.report_html(spark, str(data_root / "sf0.01")).collect():
        table = ElementTree.fromstring(sheet.html)
        xpaths = (".//th", "tbody/tr", ".//tr[@style]", ".//td")
        element_counts = [len(table.findall(xpath)) for xpath in xpaths]
        assert element_counts == [
            sheet.column_count,
            sheet.row_count,
            sheet.total_rows,
            sheet.cell_count,
        ]
