"""Shuffle cost and parallelism of range-partitioning large owners into files."""

from tallyline.operators import file_ranges
from tallyline.operators.file_ranges import FILE_NUMBER, FileRangePartitioner
from tallyline.operators.groups import with_bucket_index
from tallyline.storage import materialize
from tests.builders import make_df, values
from tests.task_metrics import measure_shuffle

ROWS, CAPACITY = 40_000, 10_000


def make_single_large_owner(spark):
    df = spark.range(ROWS, numPartitions=4).selectExpr("'010' AS owner", "id")
    return materialize(df), make_df(
        spark, [("010", ROWS)], "owner string, line_count long"
    )


def test_boundary_search_sorts_only_nearby_rows(spark):
    df, sizes = make_single_large_owner(spark)
    shuffle = measure_shuffle(
        spark, lambda: FileRangePartitioner(df, sizes, "owner", ["id"], CAPACITY)
    )

    has_expected_position = f"row_no = id + 1 AND {FILE_NUMBER} = id DIV {CAPACITY} + 1"
    assert (
        shuffle.result.arrange(df, sizes).filter(has_expected_position).count() == ROWS
    )
    assert shuffle.rows < ROWS / 4


def test_sort_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(file_ranges, "_ROWS_PER_TASK", ROWS // 20)
    df, sizes = make_single_large_owner(spark)
    partitioned = FileRangePartitioner(df, sizes, "owner", ["id"], 1_000).arrange(
        df, sizes
    )
    assert partitioned.rdd.getNumPartitions() == 20


def test_bucket_index_counts_boundaries_at_or_before_position(spark):
    df = spark.range(8).selectExpr("id", "nullif(id, 7) AS position")
    bucketed = with_bucket_index(df, "passed", "position", "array(1L, 3L, 3L, 5L)", 4)
    assert [bucket for _, bucket in values(bucketed, "id", "passed")] == [
        0,
        1,
        1,
        3,
        3,
        4,
        4,
        0,
    ]
