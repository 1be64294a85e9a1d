"""Tests for URL rule matching and block propagation to aliases. All URLs are synthetic."""

import pytest

from curbcast.llm import jobs
from curbcast.llm.sql import MATCHING_URL_RULES_SQL
from curbcast.llm.url_filter import extract_declared_aliases, classify_urls
from tests.llm.support import assert_matches_corpus_sql, table
from tests.support import assert_same_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"
RULE_SCHEMA = "host string, path string, action string"


@pytest.fixture
def rules(spark):
    extra_rules = [
        ("Tie.org", None, "block"),
        ("tie.org", "", "allow"),
        (None, "/", "block"),
    ]
    return table(
        spark, [*jobs.URL_RULES, *extra_rules, ("org", "/", None)], RULE_SCHEMA
    )


def canonical(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_sample_page_rules_match_sql(spark, sample_data):
    verdicts_df = jobs.url_verdicts(spark, sample_data)
    rule_matches_df = verdicts_df.drop("verdict", "blocked_by")
    assert_matches_corpus_sql(rule_matches_df, sample_data, MATCHING_URL_RULES_SQL)
    actions = {(host + path, action) for host, path, action in jobs.URL_RULES}
    assert set(rows(verdicts_df, "rule", "verdict")) <= actions | {(None, "allow")}


def test_longest_match_takes_precedence_and_malformed_urls_match_no_rule(spark, rules):
    cases = [
        (
            "http://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "s://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://net/fr/a://b\n", "net", "/fr/a://b\n", "net/fr/", "block"),
        ("http://É.net/FR/", "É.net", "/FR/", None, "allow"),
        ("http://tie.org/", "tie.org", "/", "tie.org", "allow"),
        (
            "http://" + "a." * 20_000 + "net/es/",
            "a." * 20_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    verdicts_df = classify_urls(
        table(spark, [(None, case[0], None) for case in cases], PAGE_SCHEMA), rules
    )
    assert_same_rows(
        rows(verdicts_df, "host", "path", "rule", "verdict"), [c[1:] for c in cases]
    )


def test_block_propagates_to_aliases_and_stops_at_explicit_allow(spark, rules):
    blocked_url = "http://bad.net/es/1"
    allowed_url = "http://good.com/"
    pages = [
        (0, blocked_url, canonical("//mirror.org/a") + canonical(allowed_url)),
        (1, "https://MIRROR.org:443/a?utm_source=x#top", None),
        (2, "http://mirror.org/b/c", "<META HTTP-EQUIV=Refresh CONTENT='0; URL=../a'>"),
        (3, "http://short.org/1", ""),
        (4, allowed_url, canonical(blocked_url)),
        (5, "http://fan.org/", canonical(allowed_url)),
        (6, "http://mirror.org/a?page=2", ""),
        (7, "http://door.org/", canonical("http://uncrawled.net/fr/")),
    ]
    hops = [
        (f"http://short.org/{n}", f"http://short.org/{n + 1}") for n in range(1, 30)
    ]
    hops += [
        ("http://short.org/30", "http://mirror.org/b/c"),
        (None, blocked_url),
        ("?", blocked_url),
    ]
    redirects_df = table(spark, hops, "source string, target string")
    verdicts_df = classify_urls(table(spark, pages, PAGE_SCHEMA), rules, redirects_df)
    assert sorted(rows(verdicts_df, "page_id", "verdict", "blocked_by")) == [
        (0, "block", None),
        *((n, "block", blocked_url) for n in (1, 2, 3)),
        *((n, "allow", None) for n in (4, 5, 6)),
        (7, "block", "http://uncrawled.net/fr/"),
    ]


@pytest.mark.parametrize(
    ("assume_customary", "blocked"), [(True, [0, 1, 2]), (False, [0])]
)
def test_block_applies_to_common_url_variants_when_enabled(
    spark, assume_customary, blocked
):
    urls = [
        "www.a.org/x/",
        "m.a.org/x/index.html",
        "a.org/x",
        "mobile.a.org/x",
        "blog.a.org/x/",
    ]
    pages_df = table(
        spark, [(n, f"http://{url}", "") for n, url in enumerate(urls)], PAGE_SCHEMA
    )
    rules_df = table(
        spark,
        [("www.a.org", "/x/", "block"), ("mobile.a.org", "/", "allow")],
        RULE_SCHEMA,
    )
    verdicts_df = classify_urls(pages_df, rules_df, assume_customary=assume_customary)
    assert sorted(rows(verdicts_df.filter("verdict = 'block'"), "page_id")) == [
        (n,) for n in blocked
    ]


def test_alias_extraction_ignores_comments_scripts_and_invalid_tags(spark):
    inert_tags = f"<!-- {canonical('/a')} --><script>'{canonical('/b')}'</script>"
    invalid_tags = (
        canonical("http://[")
        + '<link rel="icon" href="canonical.png">'
        + "<link " * 9000
    )
    html = (
        inert_tags
        + invalid_tags
        + "<link href=/c?x=1&amp;y=2 rel='alternate canonical'>"
        + "<!--" * 9000
    )
    edges_df = extract_declared_aliases(
        table(spark, [(0, "http://a.org/", html)], PAGE_SCHEMA)
    )
    assert rows(edges_df) == [("http://a.org/", "http://a.org/c?x=1&y=2")]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        rows(
            classify_urls(table(spark, [], PAGE_SCHEMA), table(spark, [], RULE_SCHEMA))
        )
        == []
    )
