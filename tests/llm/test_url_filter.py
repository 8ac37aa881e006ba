"""Tests for URL filter rules and their propagation to aliases. All URLs are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyline.llm import queries, url_filter, urls
from tallyline.operators.components import connected_components
from tests.builders import make_df, values
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_canonical_link(target: str) -> str:
    return f'<link href="{target}" REL="canonical">'


def run_url_filter(spark, pages, redirects=(), **rules):
    rules = rules or {"block": queries.BLOCKED_URLS, "allow": queries.ALLOWED_URLS}
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    return url_filter.apply_url_rules(
        with_conflicting_columns(pages_df, "rule", "host", "leader", "target"),
        url_filter.build_rule_table(spark, **rules),
        make_df(spark, redirects, "url string, target string"),
    ).orderBy("page_id")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://A.Example.NET/en/x?a=/#b": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://É.example.com/de/1": (
            "É.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://a.com/?to=http://b.net/": ("a.com", "/", None, "allow"),
        "http://a.net?q": ("a.net", "", None, "block"),
        "http://me@a.net.:80/x": ("me@a.net.:80", "/x", None, "block"),
        "a.net/no-scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, [(url,) for url in expected]).select(
        "host", "path", "rule", "verdict"
    )
    assert actual.collect() == list(expected.values())


def test_block_propagates_to_all_aliases_unless_one_is_explicitly_allowed(any_spark):
    meta_refresh = "<META http-equiv=Refresh content=\"0; URL='https://hop.org/1'\">"
    long_page = "<p>text</p>" * 50_000 + make_canonical_link("//a.com/refresh")
    ignored_links = f"<!-- {make_canonical_link('http://x.net/')} --><script>{make_canonical_link('http://x.net/')}</script>"
    expected = [
        (("http://a.com/refresh", meta_refresh), ("block", "net/")),
        (("https://b.com/long", long_page), ("block", "net/")),
        (("http://www.b.com/long?utm_source=x#top", None), ("block", "net/")),
        (
            ("http://c.net/", make_canonical_link("http://c.com/target")),
            ("block", None),
        ),
        *[(("http://c.com/target", ""), ("block", "net/"))] * 9,
        (("http://d.org/fr/", make_canonical_link("http://d.net/")), ("allow", None)),
        (("http://d.net/", None), ("block", None)),
        (("http://d.com/", make_canonical_link("http://d.net/")), ("allow", "org/fr/")),
        (
            ("http://e.com/", ignored_links + '<link rel="icon" href="http://x.net/">'),
            ("allow", None),
        ),
        ((None, make_canonical_link("http://x.net/")), ("allow", None)),
    ]
    redirect_chain = [
        ("https://hop.org/1", "https://hop.org/2"),
        ("https://hop.org/2", "http://end.net/"),
    ]
    edge_case_redirects = [
        ("https://hop.org/2", "https://hop.org/1"),
        (None, "http://x.net/"),
        ("http://e.com/",),
    ]

    actual = run_url_filter(
        any_spark, [page for page, _ in expected], redirect_chain + edge_case_redirects
    )

    assert actual.select("verdict", "alias_rule").collect() == [
        verdict for _, verdict in expected
    ]


def test_ties_resolve_to_allow_and_empty_inputs_are_handled(spark):
    pages = [("http://a.com/x", None)]
    assert values(
        run_url_filter(spark, pages, block=["a.com/"], allow=["A.com/"]), "verdict"
    ) == ["allow"]
    assert values(run_url_filter(spark, pages, block=[]), "rule", "verdict") == [
        (None, "allow")
    ]
    assert run_url_filter(spark, []).collect() == []


@pytest.mark.parametrize(
    ("link", "expected"),
    [
        ("ftp://other/x", "ftp://other/x"),
        ("//other/x", "http://other/x"),
        ("/x", "http://site/x"),
        ("./x", "http://site/a/b/x"),
        ("../x", "http://site/a/x"),
        ("../../../x", "http://site/x"),
        ("?page=2", "http://site/a/b/c?page=2"),
        ("mailto:someone", None),
    ],
)
def test_links_are_resolved_against_base_url(spark, link, expected):
    resolved = urls.resolve(F.lit("http://site/a/b/c?q"), F.lit(link))
    assert spark.range(1).select(resolved).first()[0] == expected


def test_connected_components_converge_on_long_chain_star_and_pairs(crowded_spark):
    nodes = random.Random(3).sample(range(-(10**9), 10**9), 1500)
    chain = nodes[:800]
    star = nodes[800:1400]
    remaining = nodes[1400:]
    pairs = list(zip(remaining[::2], remaining[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]

    components_df = connected_components(
        make_df(crowded_spark, edges, "node long, other long"), 40
    )

    nodes_by_component = defaultdict(list)
    for node, component_id in values(components_df):
        nodes_by_component[component_id].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def reference_rule_match(url: str) -> tuple[str, str, str | None]:
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    matching_rules = [
        rule
        for rule in (*queries.BLOCKED_URLS, *queries.ALLOWED_URLS)
        if f".{host.lower()}".endswith("." + rule.partition("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host.lower(), path, max(matching_rules, key=len, default=None)


def test_sample_page_verdicts_match_reference_implementation(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    actual = queries.page_verdicts(spark, str(data_root / "sf0.01")).collect()
    assert sorted(
        (page.page_id, page.host, page.path, page.rule) for page in actual
    ) == [
        (page_id, *reference_rule_match(url or ""))
        for page_id, url in values(pages_df, "page_id", "url")
    ]
    assert all(
        (page.verdict == "block") == (page.rule in queries.BLOCKED_URLS)
        for page in actual
    )
