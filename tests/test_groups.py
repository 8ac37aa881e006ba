"""Skew handling spreads hot keys across partitions without changing results."""

import pytest

from tallyline.operators import groups
from tallyline.operators.groups import SkewAwareGroups, broadcast_if_small
from tests.builders import to_multiset

ROW_COUNT = 90_000
ORDER_COLUMNS = ["label", "id"]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast and partition coalescing off to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def rows(session):
    return session.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS key",
        r"""IF(id % 7 = 0, NULL, concat('é"\'\\$', '{x}', hash(id) % 500)) AS label""",
    )


def max_partition_share(df) -> float:
    sizes = (
        df.selectExpr("spark_partition_id() AS task", "*")
        .toArrow()["task"]
        .value_counts()
    )
    return max(sizes.field("counts").to_pylist()) / ROW_COUNT


def test_skew_aware_windows_match_native_windows_and_are_balanced(rows):
    window = "PARTITION BY key ORDER BY label, id"
    native = rows.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window})) AS place",
        f"sum(id) OVER ({window}) AS running",
        f"lag(label) OVER ({window}) AS before",
        f"lead(label) OVER ({window}) AS after",
        "max(label) OVER (PARTITION BY key) AS greatest",
    )

    skew_aware = SkewAwareGroups(rows, ["key"], ORDER_COLUMNS).with_columns(
        rows,
        place=groups.row_number(),
        running=groups.running_sum("id"),
        before=groups.lag("label"),
        after=groups.lead("label"),
        greatest=groups.group_aggregate("max", "label"),
    )

    assert to_multiset(skew_aware.toArrow()) == to_multiset(native.toArrow())
    assert max_partition_share(native) > 1 / 3
    assert max_partition_share(skew_aware) < 0.15


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup = rows.groupBy("key").count().filter("key <> '5'")
    salted = SkewAwareGroups(rows, ["key"], ORDER_COLUMNS).join(rows, lookup, how)
    assert to_multiset(salted.toArrow()) == to_multiset(
        rows.join(lookup, "key", how).toArrow()
    )


@pytest.mark.parametrize("key", ["key", "nullif(key, 'hot')"])
def test_salted_join_is_balanced_even_if_hot_key_is_null(rows, key):
    keyed = rows.selectExpr("id", f"{key} AS key")
    joined = SkewAwareGroups(keyed, ["key"], ["id"]).join(
        keyed, rows.groupBy("key").count()
    )
    assert max_partition_share(joined) < 0.15


def test_range_boundary_parsing_is_constant_folded(rows, capsys):
    SkewAwareGroups(rows, ["key"], ORDER_COLUMNS).with_columns(
        rows, place=groups.row_number()
    ).explain()
    plan = capsys.readouterr().out
    assert "_slice" in plan and "from_json" not in plan


def test_unrepresentative_sample_does_not_change_results(rows):
    biased_sample = rows.selectExpr("id", "'7' AS key", "'zzz' AS label")
    subset = rows.filter("id < 9000")
    expected = SkewAwareGroups(subset, ["key"], ORDER_COLUMNS).with_columns(
        subset, place=groups.row_number()
    )
    actual = SkewAwareGroups(biased_sample, ["key"], ORDER_COLUMNS).with_columns(
        subset, place=groups.row_number()
    )
    assert to_multiset(actual.toArrow()) == to_multiset(expected.toArrow())


def test_only_small_tables_get_broadcast_hint(session):
    df = session.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df
