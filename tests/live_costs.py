"""Measure the shuffle cost of a batch that updates a few rows in every bucket of a live table."""

from tests.builders import make_tracker, update, updates
from tests.task_metrics import make_no_broadcast_session, measure_shuffle

LINES, EDITS = 8_000, 50


def measure_incremental_update(spark, table_cls, rules, table_dir: str):
    """Set `EDITS` requests to "Return" and return the table's result and shuffled row count."""
    session = make_no_broadcast_session(spark)
    lines = [{"request_id": f"R{n}", "zone_code": f"ZN{n // 4}"} for n in range(LINES)]
    updated_indices = range(0, LINES, LINES // EDITS)
    changes = (
        update(n, 1, n + 1, **lines[n], request_status="Return")
        for n in updated_indices
    )
    live_table = table_cls(session, table_dir, rules)
    batch_df = updates(session, *changes)
    live_table.start(make_tracker(session, *lines))
    shuffle_metrics = measure_shuffle(spark, lambda: live_table.apply(batch_df))
    return live_table.result.read(), shuffle_metrics.rows
