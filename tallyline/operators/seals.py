"""Verify report files against the checksums recorded when they were written."""

from pyspark.sql import DataFrame

from tallyline.functions.sql import case_when

# Identify a report by run folder and file name, which stay the same when an archive is moved.
REPORT_PATH_EXPR = "substring_index(file_path, '/', -2) AS report"

INTEGRITY_FAILURE_CONDITIONS = {
    "missing": "found IS NULL",
    "unlisted": "seal IS NULL",
    "altered": "found <> seal",
}


def verify_checksums(expected_checksums: DataFrame, files: DataFrame) -> DataFrame:
    """Return every expected or existing `report` with its owner and integrity `state`.

    The state is 'intact', 'missing', 'unlisted' or 'altered'. Files are hashed before the join,
    so only names and checksums are shuffled.
    """
    actual_checksums = files.selectExpr(
        REPORT_PATH_EXPR, "sha2(file_bytes, 256) AS found"
    )
    return expected_checksums.join(actual_checksums, "report", "full").selectExpr(
        "report",
        "owner_code",
        f"{case_when(INTEGRITY_FAILURE_CONDITIONS, 'intact')} AS state",
    )
