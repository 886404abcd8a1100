"""Tests for URL filter rules, URL aliases and the connected components used to group them."""

import random
import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, scratch
from riskloom.llm.components import connected_components
from riskloom.llm.url_filter import extract_declared_targets, filter_urls, resolve_url
from riskloom.operators.frames import create_local_df
from tests.llm.support import collect_sorted, sample, connected_component_ids
from tests.support import data_dir

RULE_SCHEMA = "host string, path string, action string"


def reference_filter_url(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (h + p, action)
        for h, p, action in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def run_url_filter(spark, pages, rules, redirects=None):
    pages = create_local_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    redirects = redirects and create_local_df(
        spark, redirects, "source string, target string"
    )
    return collect_sorted(
        filter_urls(pages, create_local_df(spark, rules, RULE_SCHEMA), redirects),
        "page_id",
    )


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "https://org",
            "https://org/",
            "http://EXAMPLE.Org/es/x?y#z",
        ),
        *(
            "https://notexample.org/es/",
            "https://a.b.example.org/en/12",
            "https://example.org/ES/",
            "ftp://É.com/de/",
        ),
        *(
            "https://x.com?/de/",
            "https://x.com:80/fr/",
            "x://y.com/de/://z.org/",
            "https://x.net/a\nb",
            "https://xcom/de/",
        ),
        *(
            "https://" + "a." * 20_000 + "com/de/",
            "https://x.com/de/",
            "https://x.com/de/",
        ),
    ]
    rows = run_url_filter(spark, [(url, None) for url in urls], queries.URL_RULES)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        reference_filter_url(url, queries.URL_RULES) for url in urls
    ]


def test_url_verdicts_query_matches_reference_without_python_udfs(spark):
    result_df = queries.url_verdicts(spark, data_dir("sf0.01"))
    expected = {
        page["page_id"]: reference_filter_url(page["url"], queries.URL_RULES)
        for page in sample("pages", "sf0.01")
    }
    assert {row.page_id: row[1:5] for row in result_df.collect()} == expected
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.MAX_BROADCAST_BYTES])
def test_block_rules_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rules = [
        *(
            ("bad.test", "/", "block"),
            ("good.test", "/", "allow"),
            ("www.shop.test", None, "block"),
        ),
        *(
            ("tie.test", "/", "block"),
            ("TIE.test", "/", "allow"),
            (None, "/", "block"),
            ("free.test", "/", None),
        ),
    ]
    redirects = [
        ("http://short.test/1", "https://hop.test/unfetched"),
        ("https://hop.test/unfetched", "https://bad.test/page"),
        ("https://both.test/", "https://bad.test/other"),
        ("https://good.test/x", "https://both.test/"),
        *((None, "https://bad.test/"), ("https://free.test/", None)),
    ]
    expected = {
        ("https://SHORT.test/1#top", None): ("block", "bad.test/"),
        ("https://mirror.test/a", "<LINK href='//short.test/1' rel=canonical>"): (
            "block",
            "bad.test/",
        ),
        (
            "https://mirror.test/b/c",
            '<meta http-equiv="refresh" content="0; URL=../a">',
        ): ("block", "bad.test/"),
        (
            "https://quoted.test/",
            '<!-- <link rel="canonical" href="https://bad.test/"> -->',
        ): ("allow", None),
        ("https://both.test/", None): ("allow", None),
        ("https://good.test/x", None): ("allow", None),
        ("https://bad.test/other", None): ("block", None),
        ("https://www.shop.test/item/", None): ("block", None),
        ("https://m.shop.test/item?utm_source=feed", None): ("block", "www.shop.test"),
        ("https://m.shop.test/item?page=2", None): ("allow", None),
        ("https://tie.test/", None): ("allow", None),
        ("https://free.test/", None): ("allow", None),
        (None, '<link rel="canonical" href="https://bad.test/">'): ("allow", None),
    }
    rows = run_url_filter(spark, list(expected), rules, redirects)
    assert {
        (row.url, row.html): (row.verdict, row.blocked_through) for row in rows
    } == expected


def test_resolves_relative_urls_against_page_url(spark):
    expected = {
        "d": "https://h.test/a/b/d",
        "./d?x=1&amp;y=2": "https://h.test/a/b/d?x=1&y=2",
        "../d": "https://h.test/a/d",
        "../../../d": "https://h.test/d",
        "/d": "https://h.test/d",
        "?q": "https://h.test/a/b/c?q",
        "#top": None,
        "mailto:nobody": None,
    }
    pages = create_local_df(
        spark,
        [(f'<link rel="canonical" href="{href}"/>',) for href in expected],
        "html string",
    )
    target = resolve_url(
        F.lit("https://h.test/a/b/c?z"), extract_declared_targets(F.col("html"))[0]
    )
    assert [resolved_url for (resolved_url,) in pages.select(target).collect()] == list(
        expected.values()
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (5, 5),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    with scratch.ScratchDir(spark, "test") as scratch_dir:
        actual = connected_components(
            create_local_df(spark, [*edges, (None, 1)], "a long, b long"), scratch_dir
        ).frame.collect()
    roots = connected_component_ids(range(1000), edges)
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
