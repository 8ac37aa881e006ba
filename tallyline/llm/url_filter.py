"""URL filtering with alias resolution, so a blocked page cannot pass under another URL."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import urls
from tallyline.operators.components import connected_components
from tallyline.operators.groups import SkewAwareGroups, join_lookup
from tallyline.storage import materialize

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Rules written like ``example.com/de/`` as a table of `host`, `path` and `action`."""
    rules = [
        {"host": host, "path": slash + rest, "action": action}
        for action, raw_rules in ((BLOCK, block), (ALLOW, allow))
        for host, slash, rest in (rule.partition("/") for rule in raw_rules)
    ]
    schema = pa.schema(dict.fromkeys(("host", "path", "action"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rules, schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule`, `verdict` and `alias_rule` for each page.

    A rule matches URLs on its host or any subdomain by path prefix. The longest matching `rule`
    applies, and allow rules win ties.

    A URL with no matching rule inherits the verdict of its aliases: all URLs reachable, in either
    direction, through canonical links and meta refresh redirects in `html`, the crawler's
    `redirects` (`url`, `target`), and `urls.normalize_url`. Aliases need not appear in `pages`.
    The URL is blocked if a rule blocks an alias and no rule explicitly allows one; `alias_rule`
    names the deciding rule. All other URLs are allowed, including null and malformed ones, whose
    host and path are empty.

    Duplicate rows are preserved. Other columns are ignored, as are rules and links containing
    nulls. Pages are scanned in full regardless of length, and empty input gives empty output.
    """
    url = F.col("url")
    links = pages.select(
        url, F.explode(urls.extract_target_urls(url, F.col("html"))).alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = materialize(links.filter((urls.host(url) != "") & (url != F.col("target"))))
    seen_urls = pages.select("url").union(
        links.selectExpr("explode(array(url, target))")
    )
    normalized = materialize(
        seen_urls.dropna().distinct().withColumn("target", urls.normalize_url(url))
    )

    edges = links.union(normalized.filter("url <> target")).toDF("node", "other")
    components = connected_components(edges).withColumnRenamed("node", "url")
    all_urls = (
        normalized.selectExpr("explode(array(url, target)) AS url").dropna().distinct()
    )
    annotated_urls = materialize(
        all_urls.join(match_longest_rules(all_urls, rules), "url", "left")
        .join(components, "url", "left")
        .withColumn("leader", F.coalesce("leader", "url"))
    )
    # 'allow' sorts before 'block', which gives it precedence among aliases.
    component_rules = (
        annotated_urls.filter("rule IS NOT NULL")
        .groupBy("leader")
        .agg(F.min(F.struct("action", "rule")).alias("shared"))
    )
    url_rules = SkewAwareGroups(annotated_urls, ["leader"], ["url"]).join(
        annotated_urls, component_rules
    )
    page_urls = pages.select("page_id", "url")
    return (
        SkewAwareGroups(page_urls, ["url"], ["page_id"])
        .join(page_urls, url_rules)
        .select(
            "page_id",
            "url",
            urls.host(url).alias("host"),
            urls.path(url).alias("path"),
            "rule",
            F.coalesce("action", "shared.action", F.lit(ALLOW)).alias("verdict"),
            F.when(F.isnull("rule"), F.col("shared.rule")).alias("alias_rule"),
        )
    )


def match_longest_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `action` per `url`, omitting unmatched URLs."""
    valid_rules = rules.filter(F.col("action").isin(ALLOW, BLOCK)).selectExpr(
        "lower(host) AS domain",
        "path AS prefix",
        "lower(host) || path AS rule",
        "action",
    )
    max_depth = valid_rules.selectExpr(
        r"coalesce(max(size(split(domain, '\\.'))), 1)"
    ).first()[0]
    suffixes_sql = ", ".join(
        f"substring_index(host, '.', -{depth + 1})" for depth in range(max_depth)
    )
    url = F.col("url")
    url_domains = df.withColumns(
        {"host": urls.host(url), "path": urls.path(url)}
    ).selectExpr(
        "url", "path", f"explode(array_distinct(array({suffixes_sql}))) AS domain"
    )
    domain_matches = join_lookup(url_domains, valid_rules, "domain", ["url"], "inner")
    matches = domain_matches.filter("startswith(path, prefix)")
    best_rule = F.expr("min(struct(-length(rule), action, rule)) AS best")
    return (
        matches.groupBy("url").agg(best_rule).select("url", "best.rule", "best.action")
    )
