"""Pair each document with the next one by id, avoiding a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.columns import nested_literal, text_or_empty, deterministic_uniform
from tallyline.session import shuffle_partitions

_RANGES_PER_TASK = 16


def partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Partition `doc_id` and `text` by id range, copying each range's last row into the next.

    Copies are flagged with `is_lent`. Range boundaries are sampled ids, and their number scales
    with the shuffle partition count rather than the data size.
    """
    num_partitions = shuffle_partitions(docs.sparkSession)
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    row_count, max_id = docs.agg(F.count("*"), F.max(key)).first()
    sampled_ids = docs.filter(
        deterministic_uniform(0, key) * row_count < _RANGES_PER_TASK * num_partitions
    ).select(key)
    boundary_ids = sorted(
        {max_id or 0, *(doc_id for (doc_id,) in sampled_ids.distinct().collect())}
    )
    upper_bounds = nested_literal(boundary_ids, "array<bigint>")
    search_steps = F.lit(
        [2**power for power in reversed(range(len(boundary_ids).bit_length()))]
    )
    range_index = F.aggregate(
        search_steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(upper_bounds, low + step - 1) < key, low + step
        ).otherwise(low),
    )
    primary_range = F.col("own_range")
    target_ranges = F.array(
        primary_range,
        F.when(
            upper_bounds[primary_range] == key, (primary_range + 1) % len(boundary_ids)
        ),
    )
    exploded = docs.withColumns(
        {"own_range": range_index, "text": text_or_empty("text")}
    ).select("doc_id", "text", F.posexplode(target_ranges).alias("loan", "id_range"))
    docs_with_overlap = exploded.filter("id_range IS NOT NULL").selectExpr(
        "* EXCEPT (loan)", "loan = 1 AS is_lent"
    )
    return docs_with_overlap.repartition(num_partitions, "id_range")


def next_doc_value(column: str) -> Column:
    """Return `column` from the next document in descending id order.

    Valid for rows from `partition_by_id_range` where `is_lent` is false. The last document wraps
    around to the first. Null ids sort last, and ties are broken by a hash of the text.
    """
    ascending_window = Window.partitionBy("id_range").orderBy(
        F.desc("is_lent"), "doc_id", F.xxhash64("text")
    )
    return F.lag(column).over(ascending_window)
