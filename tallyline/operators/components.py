"""Connected components for grouping entities that are transitively linked."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.sql import exprs
from tallyline.operators import union_find
from tallyline.operators.groups import SkewAwareGroups, group_aggregate
from tallyline.storage import materialize
from tallyline.workers import register_modules_by_value


def connected_components(
    edges: DataFrame, batch_size: int = 250_000, seed: int = 0
) -> DataFrame:
    """Label every `node` with the `leader` that represents its connected component.

    `edges` holds non-null (`node`, `other`) pairs. Each task reduces its edges, `batch_size` at a
    time, to star graphs around randomly ranked roots. A node in several stars connects their
    roots, and these edges form a smaller graph that is solved recursively until it fits in one
    batch. The number of passes is logarithmic in the component size, and each pass is
    materialised to shared storage.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    # Rebalancing co-locates a node's edges but splits high-degree nodes across several tasks.
    stars = materialize(
        _reduce_to_stars(
            bidirectional_edges.hint("rebalance", "node"), batch_size, seed
        )
    )
    min_rank_root = F.min(F.struct(F.xxhash64(F.lit(seed), "root"), "root"))["root"]
    leaders = materialize(stars.groupBy("node").agg(min_rank_root.alias("leader")))
    root_edges = stars.join(leaders, "node").filter("root <> leader")
    contracted_edges = materialize(
        root_edges.selectExpr("root AS node", "leader AS other").distinct()
    )
    edge_count = contracted_edges.count()
    if edge_count == 0:
        return leaders
    if edge_count <= batch_size:
        root_leaders = _reduce_to_stars(contracted_edges.coalesce(1), batch_size, seed)
    else:
        root_leaders = connected_components(contracted_edges, batch_size, seed + 1)
    joined_df = SkewAwareGroups(leaders, ["leader"], ["node"]).join(
        leaders, root_leaders.toDF("leader", "top")
    )
    return joined_df.selectExpr("node", "coalesce(top, leader) AS leader")


def _reduce_to_stars(edges: DataFrame, batch_size: int, seed: int) -> DataFrame:
    register_modules_by_value(union_find)
    node_type = edges.schema["node"].dataType.simpleString()
    ranked_edges = edges.selectExpr(
        "*",
        f"xxhash64({seed}, node) AS node_rank",
        f"xxhash64({seed}, other) AS other_rank",
    )
    build_stars = partial(union_find.stars, max_edges=batch_size)
    return ranked_edges.mapInArrow(build_stars, f"node {node_type}, root {node_type}")


def linked_groups(memberships: DataFrame) -> DataFrame:
    """Group members that share a `link`, directly or transitively.

    Null links create no edges. Returns one row per `member` with its `group_code` (the smallest
    member), `group_size`, `group_links` and `shared_links` (how many of its links are shared).
    """
    distinct_memberships = memberships.selectExpr("member", "link").distinct()
    by_link = distinct_memberships.filter("link IS NOT NULL").groupBy("link")
    # Connect each member to the link's smallest member to avoid generating all pairwise edges.
    anchors = by_link.agg(*exprs("min(member) AS anchor", "count(*) > 1 AS is_shared"))
    member_anchors = SkewAwareGroups(memberships, ["link"], ["member"]).join(
        distinct_memberships, anchors
    )
    link_counts = materialize(
        member_anchors.groupBy("member", "anchor").agg(
            *exprs(
                "count_if(is_shared) AS shared_links",
                "count_if(member = anchor) AS own_links",
            )
        )
    )
    edges = link_counts.filter("member <> anchor").selectExpr(
        "member AS node", "anchor AS other"
    )
    leaders = connected_components(edges).withColumnRenamed("node", "member")
    members = (
        link_counts.groupBy("member")
        .agg(*exprs("sum(shared_links) AS shared_links", "sum(own_links) AS own_links"))
        .join(leaders, "member", "left")
        .selectExpr("* EXCEPT (leader)", "coalesce(leader, member) AS leader")
    )
    grouped_members = SkewAwareGroups(leaders, ["leader"], ["member"]).with_columns(
        members,
        group_code=group_aggregate("min", "member"),
        group_size=group_aggregate("sum", "1L"),
        group_links=group_aggregate("sum", "own_links"),
    )
    return grouped_members.selectExpr(
        "member", "group_code", "group_size", "group_links", "shared_links"
    )
