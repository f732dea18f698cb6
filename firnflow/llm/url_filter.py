"""URL filtering with allow and block rules, propagating blocks to every alias of a blocked URL.

Redirects and canonical links indicate that two URLs serve the same page. Alias groups are the connected components
of the link graph, regardless of chain length or link direction. Implemented entirely with the DataFrame API.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.llm.components import find_component_roots
from firnflow.llm.documents import ascii_lower
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_rows,
    checkpoint_with_metrics,
)

ALLOW, BLOCK = "allow", "block"

# Capture groups: scheme (everything before the first "://"), host, path and query.
_URL_PATTERN = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)([^#]*)"
_QUOTED_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"|'[^']*+')"""
# Match comments and scripts too, so that tags inside them are skipped.
_TAG_PATTERN = rf"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\b(?:{_QUOTED_VALUE_PATTERN}|[^>])*+)"
_MIRROR_PREFIX_PATTERN = r"\A(?:www|m)\."
_INDEX_PAGE_PATTERN = r"/(?:index\.html?)?\z"
_TRACKING_PARAMETER_PATTERN = r"[?&](?:utm_\w*|fbclid|gclid)=[^&]*"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rows of ``host``, ``path`` and ``verdict`` from pairs such as ``("block", "example.com/en/")``."""
    rows = [
        (host, slash + path, verdict)
        for verdict, rule in rules
        for host, slash, path in [rule.partition("/")]
    ]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    link_variants: bool = True,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_via`` for each row of ``pages``.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence, and allow wins
    ties. A direct match always applies, so an explicit allow is never overridden by an alias. An unmatched page is
    blocked if a rule blocks any of its aliases, crawled or not; ``blocked_via`` is the first such alias in sort order.
    All other pages are allowed, including those whose URL is null or has no ``://``, which get an empty host and path.
    Null and duplicate ids are passed through. Empty input returns no rows, and extra columns are ignored regardless
    of their names.

    Args:
        pages: ``page_id``, ``url`` and ``html``. The HTML is scanned for canonical links and meta refresh redirects.
        rules: ``host``, ``path`` and ``verdict``. A null path matches all paths. Rules without a host or verdict
            are ignored.
        redirects: Additional links as ``source`` and ``target`` URLs, such as a crawler's HTTP redirect log.
        link_variants: Also link URLs that differ only in scheme, ``www.`` or ``m.`` prefix, trailing slash or index
            page, and tracking parameters, as if they declared the same canonical URL.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(
            redirects.select(
                _normalize_url(F.col("source")),
                _resolve_url(F.col("source"), F.col("target")),
            )
        )
    links = checkpoint_rows(links.dropna().distinct())
    url = F.col("url")
    page_urls = pages.select(
        "page_id", _extract_host(url), _extract_url_part(url, 3), _normalize_url(url)
    ).toDF("page_id", "host", "path", "address")
    addresses = page_urls.select("address").union(
        links.select(F.explode(F.array("source", "target")))
    )
    addresses = checkpoint_rows(addresses.dropna().distinct())
    if link_variants:
        links = links.union(
            addresses.select("address", _url_variant_key(F.col("address")))
        )

    nodes = addresses.join(
        find_component_roots(links).toDF("address", "root"), "address", "left"
    )
    nodes = nodes.join(_match_rules(addresses, rules), "address", "left")
    nodes = checkpoint_rows(nodes.withColumn("root", F.coalesce("root", "address")))
    blocked_roots = (
        nodes.filter(F.col("verdict") == BLOCK)
        .groupBy("root")
        .agg(F.min("address").alias("blocked_via"))
    )
    url_verdicts = nodes.join(prepare_lookup(blocked_roots), "root", "left").select(
        "address",
        "rule",
        "verdict",
        F.when(F.col("rule").isNull(), F.col("blocked_via")).alias("blocked_via"),
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("blocked_via").isNull(), ALLOW).otherwise(BLOCK)
    )
    return page_urls.join(
        prepare_lookup(url_verdicts.dropna("all", subset=["rule", "blocked_via"])),
        "address",
        "left",
    ).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_via")


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and ``target`` URL of each canonical link and meta refresh redirect in ``html``."""
    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_TAG_PATTERN), 1)).alias("tag"),
    )
    refresh_target = F.regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    target = F.when(
        _extract_attribute("rel").rlike(r"(?i)(?:\A|\s)canonical(?:\s|\z)"),
        _extract_attribute("href"),
    )
    target = target.when(
        F.lower(_extract_attribute("http-equiv")) == "refresh", refresh_target
    )
    targets = tags.select(
        "url", F.replace(F.trim(target), F.lit("&amp;"), F.lit("&")).alias("target")
    )
    return targets.filter(F.col("target") != "").select(
        _normalize_url(F.col("url")).alias("source"),
        _resolve_url(F.col("url"), F.col("target")).alias("target"),
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each address that has a match.

    Each address is expanded into its host suffixes, with its path truncated to each path length in that host's
    rules. This makes both joins equi-joins and avoids a cross product of a host's addresses and rules.
    """
    rules = rules.select(
        ascii_lower(F.col("host")).alias("host"), "path", "verdict"
    ).fillna("", "path")
    rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).distinct()
    rules, metrics = checkpoint_with_metrics(
        rules, labels=F.max(F.size(F.split("host", r"\.")))
    )
    path_lengths = prepare_lookup(
        rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths"))
    )

    address = F.col("address")
    candidates = addresses.select(
        "address",
        _extract_host(address).alias("host"),
        _extract_url_part(address, 3).alias("path"),
    )
    host_suffixes = (
        F.substring_index("host", ".", -n)
        for n in range(1, (metrics["labels"] or 1) + 1)
    )
    candidates = candidates.withColumn(
        "host", F.explode(F.array_distinct(F.array(*host_suffixes)))
    ).join(path_lengths, "host")
    candidates = candidates.withColumn(
        "path", F.explode(F.transform("lengths", lambda length: F.left("path", length)))
    )
    rule = F.concat("host", "path")
    best_match = F.min(
        F.struct((-F.length(rule)).alias("order"), "verdict", rule.alias("rule"))
    ).alias("best")
    matches = candidates.join(prepare_lookup(rules), ["host", "path"])
    return (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.verdict")
    )


def _extract_attribute(name: str) -> Column:
    prefix_pattern = rf"(?:(?!\s{name}\s*=)(?:{_QUOTED_VALUE_PATTERN}|.))*+"
    value = F.regexp_extract(
        "tag", rf"""(?is)\A{prefix_pattern}\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1
    )
    return F.regexp_replace(value, r"""\A['"]""", "")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _extract_host(url: Column) -> Column:
    return ascii_lower(_extract_url_part(url, 2))


def _extract_origin(url: Column) -> Column:
    return F.when(
        url.contains("://"),
        F.concat(
            ascii_lower(_extract_url_part(url, 1)), F.lit("://"), _extract_host(url)
        ),
    )


def _normalize_url(url: Column) -> Column:
    """Strip the fragment and lowercase the scheme and host. Return null if the URL has no ``://``."""
    return F.concat(
        _extract_origin(url), _extract_url_part(url, 3), _extract_url_part(url, 4)
    )


def _url_variant_key(address: Column) -> Column:
    path = F.regexp_replace(_extract_url_part(address, 3), _INDEX_PAGE_PATTERN, "")
    query = F.regexp_replace(
        F.regexp_replace(
            _extract_url_part(address, 4), _TRACKING_PARAMETER_PATTERN, ""
        ),
        r"\A&",
        "?",
    )
    return F.concat(
        F.lit("//"),
        F.regexp_replace(_extract_host(address), _MIRROR_PREFIX_PATTERN, ""),
        path,
        query,
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve an absolute or relative link against a base URL."""
    path = _extract_url_part(base, 3)
    absolute_url = (
        F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"),
            F.concat(_extract_url_part(base, 1), F.lit(":"), target),
        )
        .when(target.startswith("/"), F.concat(_extract_origin(base), target))
        .when(target.startswith("?"), F.concat(_extract_origin(base), path, target))
        .when(target.startswith("#") | (target == ""), base)
        .otherwise(
            F.concat(
                _extract_origin(base),
                F.regexp_extract(path, r"(?s)\A(.*)/", 1),
                F.lit("/"),
                target,
            )
        )
    )
    return F.transform(F.array(absolute_url), _remove_dot_segments)[0]


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", path)
            .when(segment == "/..", F.regexp_extract(path, r"(?s)\A(.*)/", 1))
            .otherwise(F.concat(path, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(_extract_url_part(url, 3), r"(/\.\.?)\z", "$1/"),
        F.lit("/[^/]*"),
        0,
    )
    return F.concat(
        _extract_origin(url),
        F.aggregate(segments, F.lit(""), apply_segment),
        _extract_url_part(url, 4),
    )
