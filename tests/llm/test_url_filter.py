"""Tests for URL rules and aliases. All pages and URLs are synthetic."""

from tests.comparing import assert_rows_equal, assert_same_result
from tests.llm.corpora import make_df, plan_of, run_sql, with_conflicting_columns
from tickloom.llm.queries import URL_RULES, url_verdicts
from tickloom.llm.statements import URL_RULES_SQL
from tickloom.llm.url_filter import UrlRule, extract_declared_links, classify_urls


def make_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def make_pages_df(spark, rows):
    return make_df(
        spark, "pages", [(page_id, *row) for page_id, row in enumerate(rows)]
    )


def test_rules_match_reference_sql(spark, corpus_dir):
    verdicts_df = url_verdicts(spark, corpus_dir).selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_result(verdicts_df, run_sql(corpus_dir, URL_RULES_SQL))


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        ("http://x.net/es/1", None, "block", None),
        (
            "http://a.org/1",
            make_canonical_html("https://x.net/es/1/"),
            "block",
            "net/es/",
        ),
        ("https://A.org:443/1?utm_source=feed#top", None, "block", "net/es/"),
        (
            "http://b.com/",
            '<meta http-equiv="refresh" content="0;url=//a.org/1">',
            "allow",
            None,
        ),
        ("http://c.org/", make_canonical_html("http://b.com/"), "block", "net/es/"),
        ("http://short.org/z", None, "block", "net/es/"),
        (
            "http://d.org/",
            make_canonical_html("http://uncrawled.net/fr/"),
            "block",
            "net/fr/",
        ),
        ("http://a.org/1?page=2", None, "allow", None),
        ("http://e.org/1", make_canonical_html("/2"), "allow", None),
        ("http://e.org/2", make_canonical_html("/1"), "allow", None),
        (None, make_canonical_html("http://x.net/es/1"), "allow", None),
        ("no scheme", make_canonical_html("http://e.org/1"), "allow", None),
    ]
    hops = [
        ("http://short.org/z", "http://hop.org"),
        ("http://hop.org", "http://c.org"),
    ]
    redirects_df = spark.createDataFrame(
        [*hops, (None, None)], "url string, target string"
    )
    verdicts_df = classify_urls(make_pages_df(spark, cases), URL_RULES, redirects_df)
    assert_rows_equal(
        verdicts_df.select("url", "html", "verdict", "inherited_rule"), cases
    )


def test_extracts_absolute_links_from_html_variants(spark):
    expected_by_html = {
        "<LINK HREF='/a?x=1&amp;y=2' REL=Canonical>": "http://h.org/a?x=1&y=2",
        "<link\nrel='alternate canonical'\nhref=b>": "http://h.org/one/two/b",
        make_canonical_html("./../c"): "http://h.org/one/c",
        make_canonical_html("../../../../d"): "http://h.org/d",
        make_canonical_html("?p=2"): "http://h.org/one/two/page?p=2",
        """<meta content="5; URL='https://e.org/'" http-equiv=Refresh>""": "https://e.org/",
        f"<!-- {make_canonical_html('/no')} --><script>'{make_canonical_html('/no')}'</script>": None,
        '<link rel="stylesheet" href="canonical.css"><meta http-equiv="refresh" content="9">': None,
        "<link " * 50_000: None,
    }
    pages = make_pages_df(
        spark, [("http://h.org/one/two/page?q", html) for html in expected_by_html]
    )
    actual = [row.target for row in extract_declared_links(pages).collect()]
    assert sorted(actual) == sorted(filter(None, expected_by_html.values()))


def test_allow_wins_rule_length_tie_and_other_columns_are_preserved(spark):
    pages = with_conflicting_columns(make_pages_df(spark, [("http://a.org/x", None)]))
    verdicts_df = classify_urls(
        pages, [UrlRule("block", "a.org"), UrlRule("allow", "org", "/x")]
    )
    expected = {"host": "a.org", "path": "/x", "rule": "org/x", "verdict": "allow"}
    assert verdicts_df.first().asDict() == pages.first().asDict() | expected | {
        "inherited_rule": None
    }
    assert not any(
        node in plan_of(verdicts_df) for node in ("Python", "Pandas", "MapInArrow")
    )
