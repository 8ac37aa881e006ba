"""The tracker schema and its two reporting axes, zone and division."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyline.errors import MissingColumnsError

# Tracker columns in table order, mapped to their headers in workbooks and CSV exports.
TRACKER_HEADERS = {
    "request_id": "Assigned Request Ids",
    "customer_alt_code": "Doctor: SAP Customer Code(New)",
    "customer_code": "Doctor: Customer Code",
    "customer_name": "Doctor: Account Name",
    "item_code": "Item Code",
    "sku": "SKU",
    "quantity": "Requested Quantity",
    "division_code": "TBM Division",
    "affiliate": "AFFILIATE",
    "division_name": "DIV_NAME",
    "request_date": "Date",
    "request_month": "Month",
    "invoice_no": "Invoice #",
    "invoice_date": "Invoice Date",
    "dispatch_date": "Dispatch Date",
    "delivery_date": "Delivery Date",
    "docket_no": "Docket Number",
    "transporter": "Transporter Name",
    "request_status": "Request Status",
    "rto_reason": "Rto Reason",
    "created_by": "Input Sample Request: Created By",
    "rep_hq": "TBM HQ",
    "area_manager": "ABM Name",
    "area_code": "ABM Terr Code",
    "zone_name": "Zone Name",
    "zone_code": "Zone Terr Code",
    "zone_email": "Zone EMAIL_ID",
    "area_email": "ABM EMAIL_ID",
    "rep_email": "TBM EMAIL_ID",
    "area_hq": "ABM HQ",
}
TRACKER_COLUMNS = tuple(TRACKER_HEADERS)
TRACKER_TYPES = {
    name: "bigint" if name == "quantity" else "string" for name in TRACKER_COLUMNS
}
FINAL_STATUS_HEADER = "Final Status"

# The header of the answer column in a rule workbook.
ANSWER_HEADER = "Final Answer"

# Milestone dates of a tracker line, in expected chronological order.
DATE_COLUMNS = ("request_date", "invoice_date", "dispatch_date", "delivery_date")

# Columns used to reconcile delivered extract rows against the tracker.
AUDITED_COLUMNS = ("request_id", "item_code", "quantity", "area_code")

# Substrings that identify the request creator column by its lower-cased name.
CREATOR_COLUMN_MARKERS = ("created by", "created_by")

REQUIRED_FOR_SUMMARY = (
    "request_id",
    "customer_code",
    "request_status",
    "rto_reason",
    "rep_hq",
    "area_manager",
    "area_code",
    "zone_name",
    "zone_code",
    "zone_email",
    "area_email",
    "rep_email",
)
REQUIRED_FOR_DIVISION_SUMMARY = (
    "request_id",
    "customer_code",
    "division_code",
    "affiliate",
    "division_name",
    "request_status",
    "rto_reason",
    "area_manager",
    "area_code",
    "rep_email",
)
REQUIRED_FOR_EXTRACT = TRACKER_COLUMNS[: TRACKER_COLUMNS.index("zone_code") + 1]

TRACKER_SCHEMA = "row_seq bigint, " + ", ".join(map(" ".join, TRACKER_TYPES.items()))
UPDATE_SCHEMA = (
    f"update_id bigint, changed_at timestamp_ntz, removed boolean, {TRACKER_SCHEMA}"
)
ROUTE_SCHEMA = (
    "route_seq bigint, list_kind string, affiliate string, addresses array<string>"
)
UPLOAD_SCHEMA = (
    "file_path string, file_kind string, uploaded_at timestamp_ntz, file_bytes binary"
)


@dataclass(frozen=True)
class Axis:
    """A reporting dimension that partitions the tracker by the owners who receive reports."""

    name: str
    code_column: str
    name_column: str
    stripped_columns: tuple[str, ...]
    needs_owner_name: bool
    last_extract_column: str

    @property
    def extract_headers(self) -> dict[str, str]:
        """Extract columns in output order, mapped to their headers."""
        columns = list(
            TRACKER_COLUMNS[: TRACKER_COLUMNS.index(self.last_extract_column) + 1]
        )
        columns.insert(columns.index("request_status") + 1, "final_status")
        return {
            name: TRACKER_HEADERS.get(name, FINAL_STATUS_HEADER) for name in columns
        }


ZONE = Axis(
    name="Zone",
    code_column="zone_code",
    name_column="zone_name",
    stripped_columns=("zone_code", "zone_name"),
    needs_owner_name=True,
    last_extract_column="area_code",
)
DIVISION = Axis(
    name="Division",
    code_column="division_code",
    name_column="division_name",
    stripped_columns=("division_code", "area_code"),
    needs_owner_name=False,
    last_extract_column="zone_code",
)
AXES = (ZONE, DIVISION)


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` if `df` is missing any required column."""
    missing = set(required) - set(df.columns)
    if missing:
        raise MissingColumnsError(table_name, missing)
