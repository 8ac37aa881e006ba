"""Top-k rows, most frequent values and percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyline.functions.sql import exprs


def top_k_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `rank_column`.

    Spark pushes the rank limit down and keeps only `k` rows per group in each task before the
    shuffle, so hot keys do not become a bottleneck.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}").filter(
        f"{rank_column} <= {k}"
    )


def top_k_values(df: DataFrame, keys: Sequence[str], column: str, k: int) -> DataFrame:
    """Return the `k` most frequent values of a column per group, counting null as a value.

    Each row also includes the group's non-null and total line counts.
    """
    value_counts = df.groupBy(*keys, column).agg(*exprs("count(*) AS line_count"))
    group_totals = value_counts.groupBy(*keys).agg(
        *exprs(
            f"sum(IF({column} IS NULL, 0, line_count)) AS filled_lines",
            "sum(line_count) AS total_lines",
        )
    )
    top_values = top_k_rows(
        value_counts, keys, ["line_count DESC", f"{column} NULLS LAST"], k
    )
    return top_values.join(group_totals, list(keys)).selectExpr(
        *keys, "rank_no", column, "line_count", "filled_lines", "total_lines"
    )


def duration_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    days_column: str,
    percents: Mapping[str, int],
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the non-null duration count (`timed`), `mean_days` and named percentiles per group.

    Percentiles use the nearest-rank method. Whole-day durations have low cardinality, so a
    histogram gives exact results while staying as compact as a sketch. `counts` maps extra output
    columns to conditions counted in the same pass, including rows with a null duration.
    """
    counts = {"timed": f"{days_column} IS NOT NULL", **(counts or {})}
    histogram = df.groupBy(*keys, days_column).agg(
        *exprs(
            *(f"count_if({condition}) AS {name}" for name, condition in counts.items())
        )
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(timed) OVER ({partition_by} ORDER BY {days_column}) AS reached",
        f"sum(timed) OVER ({partition_by}) AS total",
    )
    percentile_exprs = (
        f"min({days_column}) FILTER (WHERE 100 * reached >= {percent} * total) AS {name}"
        for name, percent in percents.items()
    )
    return cumulative.groupBy(*keys).agg(
        *exprs(
            *(f"sum({name}) AS {name}" for name in counts),
            f"try_divide(sum({days_column} * timed), sum(timed)) AS mean_days",
            *percentile_exprs,
        )
    )
