"""Group related customer codes and area codes using connected components."""

from pyspark.sql import DataFrame

from tallyline.functions.text import is_blank, is_usable, strip, usable
from tallyline.operators.components import linked_groups


def customer_identity_groups(lines: DataFrame) -> DataFrame:
    """Assign one identity to all customer codes transitively linked by shared alternate codes."""
    memberships = lines.filter(is_usable("customer_code")).selectExpr(
        f"{strip('customer_code')} AS member", f"{usable('customer_alt_code')} AS link"
    )
    return linked_groups(memberships).selectExpr(
        "member AS customer_code",
        "group_code AS identity_code",
        "group_size",
        "group_links AS alt_codes",
    )


def linked_area_groups(lines: DataFrame) -> DataFrame:
    """Group areas linked by shared requests, as their summaries must be reconciled together."""
    valid_lines = lines.filter(
        f"request_id IS NOT NULL AND NOT {is_blank('area_code')}"
    )
    memberships = valid_lines.selectExpr(
        f"{strip('area_code')} AS member", "request_id AS link"
    )
    return linked_groups(memberships).selectExpr(
        "member AS area_code",
        "group_code",
        "group_size",
        "shared_links AS shared_requests",
        "group_links AS group_requests",
    )
