"""Streaming ingestion of uploaded workbooks."""

from pyspark.sql import DataFrame

from tallyline.jobs.result import JobResult
from tallyline.stores.uploads import UploadStore
from tallyline.streaming.batches import run_batches


def follow_uploads(
    upload_stream: DataFrame, output: str, every: str | None = None
) -> JobResult:
    """Load each uploaded tracker workbook exactly once. The result's rows are the full ledger."""
    store = UploadStore(upload_stream.sparkSession, output)
    run_batches(upload_stream, store.load_new, f"{output}/upload_stream", every)
    tables = {"lines": store.lines(), "quarantine": store.quarantine()}
    return JobResult(store.ledger(), tables=tables)
