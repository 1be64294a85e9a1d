"""Rule-based URL filtering that propagates blocks through redirects and canonical links.

Rules specify a host and a path prefix. A page can bypass them under another URL, so URLs linked by
redirects or canonical links are grouped into connected components of aliases, and one blocked URL
blocks its whole component. An explicit allow takes precedence: an allowed URL is never blocked and
never propagates a block, so a blocked site cannot affect it or its aliases by pointing at it.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from curbcast.llm.batches import Batches
from curbcast.llm.components import connected_components
from curbcast.llm.staging import Store, scratch, stored
from curbcast.llm.texts import lower_ascii, sanitise_text
from curbcast.session import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM = r"^(utm_\w+|gclid|fbclid)="
# URL variants that sites commonly redirect between: host prefixes and directory index pages.
_HOST_VARIANT = r"(?i)^(\w+://)(?:www|m|mobile)\.(?=[^/?#]*\.)"
_INDEX_PAGE = r"^(\w+://[^?#]*?)/(?:index\.(?:html?|php))?(?=[?#]|\z)"
# Also match comments and scripts, so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)
_EDGES_SCHEMA = pa.schema({"source": pa.string(), "target": pa.string()})


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return lower_ascii(regexp_extract(sanitise_text(url), _URL_PARTS, 1))


def extract_path(url: Column | str) -> Column:
    return regexp_extract(sanitise_text(url), _URL_PARTS, 2)


def normalise_url(url: Column | str) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment; return null if no host."""
    host = nullif(regexp_replace(extract_host(url), r":(80|443)\z", ""), lit(""))
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    query_params = split(regexp_extract(sanitise_text(url), _URL_PARTS, 3), "&")
    query = array_join(
        F.filter(query_params, lambda param: ~param.rlike(_TRACKING_PARAM)), "&"
    )
    return concat(host, path, lit("?"), query)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    assume_customary: bool = True,
) -> DataFrame:
    """Classify each row of ``page_id``, ``url`` and ``html`` as allowed or blocked.

    ``rules`` has ``host``, ``path`` and ``action``. Aliases come from the pages' HTML and from
    ``redirects`` (e.g. a crawler log), which has ``source`` and ``target``. Aliases need not appear
    in ``pages``. If ``assume_customary`` is set, those from :func:`infer_redirects` are included.

    Returns ``page_id``, ``host``, ``path``, the deciding ``rule`` or null, the ``verdict``, and
    ``blocked_by``: the smallest blocked alias of a page that matches no rule. Pages with neither a
    rule nor a blocked alias are allowed. A null or malformed URL has an empty host and path and no
    aliases. Duplicate rows are kept, other columns are ignored, and empty input gives empty output.
    """
    edges = extract_declared_aliases(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    with scratch(pages.sparkSession) as store:
        edges = store(edges)
        urls = pages.select("url").union(
            edges.select(explode(array("source", "target")))
        )
        urls = store(urls.distinct())
        if assume_customary:
            edges = edges.union(infer_redirects(urls))
        rule_matches = stored(match_rules(urls, rules))
        blocked_nodes = stored(_propagate_blocked_urls(rule_matches, edges, store))

    classified = pages.select("page_id", "url", normalise_url("url").alias("node"))
    classified = classified.join(rule_matches, "url", "left").join(
        blocked_nodes, "node", "left"
    )
    inherited_verdict = when(col("blocked_by").isNull(), ALLOW).otherwise(BLOCK)
    return classified.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        coalesce("action", inherited_verdict).alias("verdict"),
        when(col("rule").isNull(), col("blocked_by")).alias("blocked_by"),
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``action`` for each URL that matches a rule.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path, which
    may be null. The longest rule takes precedence, with ties resolved in favour of allow. Rules
    with no host or an unknown action are ignored.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        lower_ascii(col("host")).alias("domain"),
        sanitise_text("path").alias("prefix"),
        "action",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    matches = (
        urls.select(
            "url", extract_host("url").alias("host"), extract_path("url").alias("path")
        )
        .withColumn("domain", explode(array_distinct(domains)))
        .join(broadcast_if_small(rules), "domain")
        .filter(startswith("path", "prefix"))
        .withColumn("rule", concat("domain", "prefix"))
    )
    best_match = F.min(struct(-length("rule"), "action", "rule")).alias("best")
    return (
        matches.groupBy("url").agg(best_match).select("url", "best.rule", "best.action")
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` for each canonical link and meta refresh in the HTML."""
    tags = regexp_extract_all(sanitise_text("html"), lit(_HEAD_TAGS))
    tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    page_tags = pages.select(
        sanitise_text("url").alias("url"), explode(tags).alias("tag")
    )
    return page_tags.mapInArrow(_resolve_tags, "source string, target string")


def infer_redirects(urls: DataFrame) -> DataFrame:
    """Map each ``url`` to its form without ``www.``, ``m.``, a trailing slash or ``index.html``.

    Crawls rarely record these redirects, but a rule for one variant should apply to the others.
    """
    canonical_url = regexp_replace(
        regexp_replace("url", _HOST_VARIANT, "$1"), _INDEX_PAGE, "$1"
    )
    return (
        urls.select("url", canonical_url)
        .toDF("source", "target")
        .filter("source != target")
    )


def _propagate_blocked_urls(
    rule_matches: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Return each ``node`` whose component contains a blocked URL, with the smallest such URL."""
    node_verdicts = rule_matches.groupBy(normalise_url("url").alias("node")).agg(
        bool_or(col("action") == ALLOW).alias("allowed"), F.min("url").alias("url")
    )
    node_verdicts = store(node_verdicts)
    allowed = node_verdicts.filter("allowed").select("node")
    links = edges.select(
        normalise_url("source").alias("node"), normalise_url("target").alias("other")
    )
    links = links.join(allowed, "node", "anti").join(
        allowed.toDF("other"), "other", "anti"
    )
    components = connected_components(links)

    blocked = node_verdicts.filter("NOT allowed").join(components, "node", "left")
    blocked = blocked.groupBy(coalesce("component", "node").alias("component"))
    blocked = store(blocked.agg(F.min("url").alias("blocked_by")))
    return (
        components.join(blocked, "component")
        .select("node", "blocked_by")
        .union(blocked)
    )


def _resolve_tags(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for url, tag in zip(batch["url"].to_pylist(), batch["tag"].to_pylist()):
            if link := _extract_link(tag).strip():
                # Skip links that cannot be parsed.
                with suppress(ValueError):
                    edges.append({"source": url, "target": urljoin(url, link)})
        yield pa.RecordBatch.from_pylist(edges, _EDGES_SCHEMA)


def _extract_link(tag: str) -> str:
    attrs = {
        name.lower(): unescape(value.strip("'\""))
        for name, value in _ATTRIBUTE.findall(tag)
    }
    if "canonical" in attrs.get("rel", "").lower().split():
        return attrs.get("href", "")
    if attrs.get("http-equiv", "").lower() == "refresh":
        target_match = _REFRESH_TARGET.match(attrs.get("content", ""))
        return target_match[1] if target_match else ""
    return ""
