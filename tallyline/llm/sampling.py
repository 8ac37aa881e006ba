"""Bounded, deterministic samples for model training. Inference always runs on every row."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import bind, deterministic_uniform
from tallyline.llm.tasks.byte_texts import ByteTexts
from tallyline.operators.groups import join_lookup
from tallyline.storage import materialize


def balanced_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `id`, with an equal quota for each `label`.

    A label with fewer rows than its quota keeps them all, and null labels are excluded.
    `weight` is the number of input rows that each sampled row represents.
    """
    labelled = df.filter("label IS NOT NULL")
    counts = materialize(labelled.groupBy("label").count())
    quota = max_rows / max(counts.count(), 1)
    weights = counts.select(
        "label", F.greatest(F.col("count") / quota, F.lit(1.0)).alias("weight")
    )
    priority = deterministic_uniform(seed, "id") * F.col("weight")
    weighted = join_lookup(labelled, weights, "label", ["id"])
    return weighted.filter(priority < 1).orderBy(priority, *df.columns).limit(max_rows)


def sample_training_spans(
    df: DataFrame, num_spans: int, width: int
) -> tuple[pa.Table, ByteTexts]:
    """Return a sample's non-text columns and an equal number of `width`-byte spans per row.

    Spark samples the `num_spans` training spans from anywhere in each `text`, so the amount of
    data collected to the driver does not depend on text length.
    """
    seeded = materialize(df.withColumn("seed", F.xxhash64("text")))
    span_ids = F.sequence(
        F.lit(1), F.lit(math.ceil(num_spans / max(seeded.count(), 1)))
    )

    def extract_spans(data: Column) -> Column:
        num_offsets = F.greatest(F.length(data) - width + 1, F.lit(1))
        starts = F.transform(
            span_ids, lambda i: F.pmod(F.hash("seed", i), num_offsets) + 1
        )
        return F.transform(starts, lambda start: F.substring(data, start, width))

    with_spans = seeded.withColumn(
        "text", bind(F.col("text").cast("binary"), extract_spans)
    )
    table = with_spans.toArrow().sort_by(
        [("seed", "ascending"), ("label", "ascending")]
    )
    return table.drop_columns("text"), ByteTexts(
        table["text"].combine_chunks().flatten()
    )
