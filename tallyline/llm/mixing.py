"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import deterministic_uniform
from tallyline.operators.groups import SkewAwareGroups, join_lookup, row_number
from tallyline.storage import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def explicit_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including null, get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source") == name, weight) for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group_df = sources.withColumn("everything", F.lit(0))
        groups = SkewAwareGroups(
            single_group_df, ["everything"], ["source IS NULL", "source"]
        )
        numbered_df = groups.with_columns(single_group_df, place=row_number())
        weight_index = (F.col("place") - 1) % len(weights)
        return numbered_df.select(
            *sources.columns, F.lit(list(weights))[weight_index].alias("weight")
        )

    return add_weights


def compute_sampling_rates(
    docs: DataFrame,
    token_count: Column,
    weighting: Weighting,
    budget_fraction: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Compute `source_size` in tokens, `weight`, `target` size and sampling `rate` per `source`.

    A budget of `budget_fraction` of all tokens is allocated by weight. Each target is capped at
    `max_rate` times the source size, and the excess is redistributed to the other sources by
    weight; if all are capped, the mix falls short of the budget. Null is treated as a regular
    source, and null token counts as 0. A source with no tokens or no positive weight gets a target
    and rate of 0.
    """
    counts_df = docs.select(F.col("source").cast("string"), token_count.alias("tokens"))
    sizes_df = counts_df.groupBy("source").agg(
        F.expr("coalesce(sum(tokens), 0) AS source_size")
    )
    weighted_df = weighting(materialize(sizes_df))
    sources = materialize(
        weighted_df.withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    )
    target = F.least(
        max_rate * F.col("source_size"),
        _tokens_per_weight(sources, budget_fraction, max_rate) * F.col("weight"),
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns(
        {"target": target, "rate": F.least(rate, F.lit(max_rate))}
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Sampling uses a hash of `seed`, `source` and `doc_id`, so it is deterministic, and rows with the
    same source and id (including nulls) get the same random value. Copies keep all columns,
    including the id. Sources missing from `rates` are dropped. The text is never inspected, and
    empty input produces empty output.
    """
    rand = deterministic_uniform(seed, "source", "doc_id")
    keyed_df = docs.select(
        _null_safe_source_key(), rand.alias("draw"), F.struct("*").alias("row")
    )
    joined_df = join_lookup(
        keyed_df,
        rates.select(_null_safe_source_key(), "rate"),
        "source_key",
        ["draw"],
        "inner",
    )
    num_copies_expr = "int(floor(rate)) + int(draw < rate - floor(rate))"
    return joined_df.selectExpr(
        "row", f"explode(array_repeat(0, {num_copies_expr}))"
    ).select("row.*")


def mix_report(
    docs: DataFrame, token_count: Column, weighting: Weighting, seed: int = 0
) -> DataFrame:
    """Report `doc_id`, `size`, `source_size`, `target`, `taken` and `rate` for each input row.

    `taken` is the number of tokens that `mix` samples from the row. Rows with duplicate or null
    ids are reported separately. Other columns are ignored.
    """
    size = F.coalesce(token_count.cast("long"), F.lit(0)).alias("size")
    # Materialize the row ids so they stay stable if a downstream task is retried.
    row_no = F.monotonically_increasing_id().alias("row_no")
    doc_sizes = materialize(docs.select("doc_id", "source", size, row_no))
    rates = compute_sampling_rates(doc_sizes, F.col("size"), weighting)
    sampled_tokens = (
        mix(doc_sizes, rates, seed).groupBy("row_no").agg(F.sum("size").alias("taken"))
    )
    source_stats = rates.select(
        _null_safe_source_key(), "source_size", "target", "rate"
    )
    joined_df = join_lookup(
        doc_sizes.select("*", _null_safe_source_key()),
        source_stats,
        "source_key",
        ["row_no"],
    )
    return joined_df.join(sampled_tokens, "row_no", "left").selectExpr(
        "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken", "rate"
    )


def _tokens_per_weight(
    sources: DataFrame, budget_fraction: float, max_rate: float
) -> float:
    """Compute tokens per unit of weight by water-filling until no more sources hit their cap."""
    capacity = max_rate * F.col("source_size")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= tokens_per_weight * F.col("weight")
        total_tokens, capped_tokens, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = (
            budget_fraction * total_tokens - capped_tokens
        ) / uncapped_weight
        prev_num_capped = num_capped


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to build a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")
