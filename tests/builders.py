"""Builders for small test tables. All names, codes and addresses in the tests are synthetic."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.operators.rules import DecisionTable
from tallyline.schema import TRACKER_SCHEMA, UPDATE_SCHEMA, UPLOAD_SCHEMA

RUN_AT = datetime(2026, 7, 1, 6)

CELL_SCHEMA = (
    "file_path string, sheet_name string, row_no bigint, col_no bigint, cell_text string,"
    " fill_argb string, row_span int, col_span int"
)
FILE_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
LOG_SCHEMA = "log_path string, line_no bigint, line_text string"
RECIPIENT_SCHEMA = (
    "entry_seq bigint, affiliate string, division_code string, division_name string,"
    " email string, team string"
)

DEFAULT_LINE = {
    "request_id": "R1",
    "customer_code": "C1",
    "item_code": "P1",
    "quantity": 1,
    "division_code": "010",
    "affiliate": "AF",
    "division_name": "Heart Care",
    "request_status": "Delivered",
    "created_by": "Clerk",
    "rep_hq": "Town",
    "area_manager": "Ada",
    "area_code": "IA1",
    "zone_name": "Zoe Lead",
    "zone_code": "ZN1",
    "zone_email": "zoe@example.com",
    "area_email": "ada@example.com",
    "rep_email": "rep@example.com",
}

RULES = [
    (["Delivered"], "Delivered"),
    (["Return"], "Return"),
    (["On hold"], "On hold"),
    (["Request Raised"], "Request Raised"),
    (["Dispatched & In Transit"], "Dispatched & In Transit"),
    (["Return", "Delivered"], "Return"),
]


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from mappings or positional rows. Missing fields are null."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_tracker(spark: SparkSession, *lines: Mapping) -> DataFrame:
    """Build tracker lines in the given order, with each mapping overriding `DEFAULT_LINE`."""
    rows = (
        {"row_seq": seq, **DEFAULT_LINE, **line} for seq, line in enumerate(lines, 1)
    )
    return make_df(spark, rows, TRACKER_SCHEMA)


def update(update_id: int, day: int, row_seq: int, **values) -> dict:
    """Build an update record for `day` in July 2026, with `values` overriding the defaults."""
    defaults = {} if values.get("removed") else DEFAULT_LINE
    metadata = {
        "update_id": update_id,
        "changed_at": datetime(2026, 7, day),
        "removed": False,
    }
    return {**metadata, "row_seq": row_seq, **defaults, **values}


def updates(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, UPDATE_SCHEMA)


def make_uploads(
    spark: SparkSession, *files: tuple[str, str | None, bytes]
) -> DataFrame:
    """Build uploads from (path, kind, content) tuples, dated one day apart in the given order."""
    rows = (
        (path, kind, datetime(2026, 6, day), content)
        for day, (path, kind, content) in enumerate(files, 1)
    )
    return make_df(spark, rows, UPLOAD_SCHEMA)


def make_decision_table(
    spark: SparkSession, rules: Sequence[tuple[Sequence[str | None], str | None]]
) -> DecisionTable:
    """Build a decision table from (status cells, answer) pairs in sheet order."""
    num_statuses = max((len(cells) for cells, _ in rules), default=1)
    columns = ", ".join(
        f"status_{index} string" for index in range(1, num_statuses + 1)
    )
    rows = ((seq, answer, *cells) for seq, (cells, answer) in enumerate(rules, 1))
    schema = f"rule_seq bigint, final_answer string, {columns}"
    return DecisionTable.from_rules(make_df(spark, rows, schema))


def make_sheet_cells(
    path: str, sheet: str, grid: Sequence[Sequence], start_row: int = 1
) -> list[tuple]:
    """Flatten a grid of strings or (text, fill, row span, column span) tuples into cell records."""
    return [
        (
            path,
            sheet,
            row_no,
            col_no,
            *(cell if isinstance(cell, tuple) else (cell, None, 1, 1)),
        )
        for row_no, row in enumerate(grid, start_row)
        for col_no, cell in enumerate(row, 1)
        if cell is not None
    ]


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows sorted nulls first, as tuples or as scalars if one column is requested."""
    records = [
        tuple(row) for row in (rows.selectExpr(*columns) if columns else rows).collect()
    ]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(columns) == 1 else records


def to_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with floats rounded, for order-independent comparison."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )
