"""Tests for URL rule matching and block propagation to aliases. All URLs and pages are synthetic."""

import random
import re

import pytest

from firnflow.llm import queries, url_filter
from firnflow.scale import workspace
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_clashing_columns

BLOCKED_URL = "https://bad.net/es/page"


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def make_canonical_link_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


@pytest.fixture(scope="module")
def rules(spark):
    return url_filter.build_rule_table(spark, queries.URL_RULES)


def reference_decision(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule, verdict)
        for verdict, rule in queries.URL_RULES
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, "allow")),
    )


def test_longest_matching_rule_takes_precedence(spark, rules):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "://com/",
            "http://example.com",
            "http://example.com?x=/en/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/a?b#c",
            "http://a.www.example.com/en/",
            "http://wwww.example.com/en/",
        ),
        *(
            "http://example.com/EN/",
            "http://notexample.com/en/",
            "http://example.com:80/en/",
            "http://É.net/fr/\n",
        ),
        *(
            "x?to=http://a.net/es/b://c",
            "http://a.net/es",
            "http://a.net./es/",
            "http://" + "a." * 20_000 + "net/fr/",
        ),
    ]
    rows = [
        *((n, url, None) for n, url in enumerate(urls)),
        *[(None, BLOCKED_URL, "")] * 2,
        (1, BLOCKED_URL, "<" * 100_000),
    ]
    verdicts_df = url_filter.filter_urls(pages(spark, rows), rules)
    assert_same_rows(
        verdicts_df,
        [(page_id, *reference_decision(url), None) for page_id, url, _ in rows],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, workspace.BROADCAST_BYTES])
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, rules, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", broadcast_bytes)
    alias_chain = [
        (
            n,
            f"https://hop.org/{n}",
            make_canonical_link_html(n + 1 if n < 11 else BLOCKED_URL),
        )
        for n in range(12)
    ]
    cases = {
        (20, "https://shop.com/a", make_canonical_link_html("https://hop.org/3#top")): (
            "allow",
            None,
        ),
        (21, "https://behind.org/", make_canonical_link_html("https://shop.com/a")): (
            "block",
            BLOCKED_URL,
        ),
        (
            22,
            "https://moved.org/",
            "<META content='0; URL=//hop.org/0' http-equiv=Refresh>",
        ): ("block", BLOCKED_URL),
        (23, "http://www.hop.org/5/?utm_source=feed", None): ("block", BLOCKED_URL),
        (24, "https://hop.org/5?page=2", None): ("allow", None),
        (25, "https://target.org/", None): ("block", "https://example.com/en/old"),
        (26, "https://loop.org/a", make_canonical_link_html("b")): ("allow", None),
        (27, "https://loop.org/b", make_canonical_link_html("a")): ("allow", None),
        (
            28,
            "https://quiet.org/",
            f"<!-- {make_canonical_link_html(BLOCKED_URL)} --><script>'{make_canonical_link_html(BLOCKED_URL)}'",
        ): ("allow", None),
        (29, "https://other.net/fr/", make_canonical_link_html("https://shop.com/b")): (
            "block",
            None,
        ),
        (30, None, make_canonical_link_html(BLOCKED_URL)): ("allow", None),
    } | dict.fromkeys(alias_chain, ("block", BLOCKED_URL))
    redirect_rows = [
        ("https://example.com/en/old", "https://TARGET.org/"),
        (None, BLOCKED_URL),
        (BLOCKED_URL, None),
    ]
    redirects_df = spark.createDataFrame(redirect_rows, "source string, target string")
    verdicts_df = url_filter.filter_urls(pages(spark, list(cases)), rules, redirects_df)
    assert_same_rows(
        verdicts_df.select("page_id", "verdict", "blocked_via"),
        [(row[0], *expected) for row, expected in cases.items()],
    )


def test_block_propagation_matches_connected_components_of_random_graph(spark, rules):
    rng = random.Random(0)
    urls = [
        f"https://{rng.choices(['a.org', 'a.com', 'a.net/es'], [16, 3, 1])[0]}/{n}"
        for n in range(300)
    ]
    links = {url: rng.choice(urls) for url in rng.sample(urls, 200)}
    roots = brute_force.connected_components(urls, links.items())
    blocked_roots = {roots[url] for url in urls if "net" in url}
    rows = [
        (n, url, make_canonical_link_html(links[url]) if url in links else None)
        for n, url in enumerate(urls)
    ]
    expected = [
        (n, "block" if roots[url] in blocked_roots and "com" not in url else "allow")
        for n, url in enumerate(urls)
    ]
    assert_same_rows(
        url_filter.filter_urls(pages(spark, rows), rules).select("page_id", "verdict"),
        expected,
    )


def test_quoted_attribute_values_are_not_parsed_as_markup(spark):
    extra_attributes = [
        'title="a > b"',
        "title='see href=/wrong'",
        "title=it's",
        f'data-x="{"y" * 200_000}"',
        "z " * 100_000,
    ]
    rows = [
        (1, "https://a.org/", f'<link {attribute} rel="canonical" href="/right">')
        for attribute in extra_attributes
    ]
    assert_same_rows(
        url_filter.extract_alias_links(pages(spark, rows)).select("target"),
        [("https://a.org/right",)] * 5,
    )


def test_relative_links_are_resolved(spark):
    targets = {
        "/x": "https://a.org/x",
        "x?p=1&amp;q=2": "https://a.org/b/c/x?p=1&q=2",
        "../x": "https://a.org/b/x",
        "./x/../../../../y": "https://a.org/y",
        "..": "https://a.org/b/",
        "?z": "https://a.org/b/c/d?z",
        "#z": "https://a.org/b/c/d?e",
        "//B.org": "https://b.org",
        "mailto:nobody": None,
    }
    links_df = url_filter.extract_alias_links(
        pages(
            spark,
            [
                (1, "https://a.org/b/c/d?e", make_canonical_link_html(t))
                for t in targets
            ],
        )
    )
    assert_same_rows(
        links_df.select("target"), [(target,) for target in targets.values()]
    )


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rule_rows = [
        ("A.org", None, "block"),
        ("a.org", "/x", "block"),
        ("a.org", "/x", "allow"),
        (None, "/", "block"),
    ]
    rules_df = spark.createDataFrame(
        [*rule_rows, ("b.org", "/", None)], "host string, path string, verdict string"
    )
    page_rows = [
        (1, "http://a.org", None),
        (2, "http://a.org/xy", None),
        (3, "http://b.org/", None),
    ]
    verdicts_df = url_filter.filter_urls(pages(spark, page_rows), rules_df).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        verdicts_df,
        [(1, "a.org", "block"), (2, "a.org/x", "allow"), (3, None, "allow")],
    )


def test_handles_empty_pages_or_rules(spark, rules):
    assert url_filter.filter_urls(pages(spark, []), rules).isEmpty()
    assert (
        url_filter.filter_urls(pages(spark, [(1, BLOCKED_URL, None)]), rules.limit(0))
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_match_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    urls = collect_rows(
        spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    )
    assert_same_rows(
        queries.url_verdicts(spark, data_dir),
        [(n, *reference_decision(url), None) for n, url in urls],
    )
