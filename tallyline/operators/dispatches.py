"""Track dispatched lines through status updates until they are delivered or returned."""

from pyspark.sql import Column, DataFrame

from tallyline.functions.funnel import normalize_status
from tallyline.functions.sql import exprs, literal, literals
from tallyline.operators.groups import SkewAwareGroups

# Normalised line statuses that start and end a shipment, and the deadline for closing it.
DISPATCHED = "dispatched & in transit"
TERMINAL_STATUSES = ("delivered", "return")
DEADLINE = "dispatched_at + INTERVAL 168 HOURS"

_EVENT_ORDER = "struct(changed_at, update_id)"


def status_events(updates: DataFrame) -> DataFrame:
    """Convert updates to deduplicated status events. Removals have a null `status`."""
    status_expr = f"IF(removed, NULL, {normalize_status()}) AS status"
    return updates.selectExpr(
        "update_id", "row_seq", "changed_at", "request_id", status_expr
    ).distinct()


def dispatch_outcomes(events: DataFrame, now: Column) -> DataFrame:
    """Return each line's first dispatch and its outcome within the deadline.

    A line with no terminal event in that window is 'overdue' if `now` is past the deadline, and
    'waiting' otherwise.
    """
    dispatches_by_line = events.filter(f"status = {literal(DISPATCHED)}").groupBy(
        "row_seq"
    )
    first_dispatches = dispatches_by_line.agg(
        *exprs(
            f"min_by(request_id, {_EVENT_ORDER}) AS request_id",
            "min(changed_at) AS dispatched_at",
        )
    )
    terminal_events = events.filter(f"status IN ({literals(TERMINAL_STATUSES)})")
    closed_shipments = (
        SkewAwareGroups(terminal_events, ["row_seq"], ["update_id"])
        .join(terminal_events, first_dispatches.drop("request_id"), "inner")
        .filter(f"changed_at BETWEEN dispatched_at AND {DEADLINE}")
        .groupBy("row_seq")
        .agg(
            *exprs(
                "min(changed_at) AS closed_at",
                f"min_by(status, {_EVENT_ORDER}) AS closed_as",
            )
        )
    )
    outcome_expr = (
        f"coalesce(closed_as, IF(now > {DEADLINE}, 'overdue', 'waiting')) AS outcome"
    )
    shipments = first_dispatches.join(closed_shipments, "row_seq", "left").withColumn(
        "now", now
    )
    return shipments.selectExpr("* EXCEPT (closed_as, now)", outcome_expr)
