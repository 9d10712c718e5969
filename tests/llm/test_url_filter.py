"""Tests for URL rule matching and block propagation through page aliases. All URLs are synthetic."""

import pytest

from creaseline.llm import url_filter
from creaseline.llm.queries import URL_RULES
from creaseline.llm.tables import SCHEMAS
from creaseline.session import create_sibling_session, create_local_frame
from tests.llm.support import assert_native_plan, with_clashing_columns
from tests.support import NO_BROADCASTS, collect_sorted


def make_pages(spark, pages):
    return with_clashing_columns(
        create_local_frame(
            spark,
            [(page_id, *page) for page_id, page in enumerate(pages)],
            SCHEMAS["pages"],
        )
    )


def make_canonical_html(target_url: str) -> str:
    return f'<html><head><link rel="canonical" href="{target_url}"></head></html>'


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_longest_matching_rule_takes_precedence(spark, settings):
    spark = create_sibling_session(spark, settings)
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15#top",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "a\n://É.com/de/\nhttp://org/",
            "É.com",
            "/de/\nhttp://org/",
            "com/de/",
            "block",
        ),
        ("http://tie.test/a", "tie.test", "/a", "tie.test/", "allow"),
        (
            "http://" + "a." * 20_000 + "com/de/",
            "a." * 20_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("block", "tie.test/"),
        ("allow", "TIE.test/"),
        ("block", ""),
        ("maybe", "org/"),
        (None, "org/es"),
    ]
    rules = url_filter.build_rule_table(spark, [*URL_RULES, *edge_case_rules])
    pages = make_pages(spark, [(url, None) for url, *_ in cases])
    result_df = url_filter.apply_url_rules(
        pages.union(pages), rules, usual_redirects=False
    )
    expected = [
        (page_id, *case[1:], None, None)
        for page_id, case in enumerate(cases)
        for _ in range(2)
    ]
    assert collect_sorted(result_df) == expected
    assert_native_plan(result_df)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "https://example.org/es/casino"
    pages = {
        "http://mirror.test/a/b": (make_canonical_html(blocked_url), "block"),
        "http://mirror.test/a/c/d": (make_canonical_html("../b#part"), "block"),
        "http://mirror.test/x?p=1&q=2": ("<LINK href=/a/b REL=canonical>", "block"),
        "http://mirror.test/x": (make_canonical_html("?p=1&amp;q=2"), "block"),
        "http://hop.test": (
            "x" * 10**6
            + """<meta content="0; URL='//mirror.test/x'" http-equiv=Refresh>""",
            "block",
        ),
        "http://short.test/0": ("", "block"),
        "http://news.org/story": (make_canonical_html(blocked_url), "allow"),
        "http://quoted.test/": (
            f"<!-- {make_canonical_html(blocked_url)} --><script>'{make_canonical_html(blocked_url)}'</script>",
            "allow",
        ),
        "http://styled.test/": (
            f'<link rel="stylesheet" href="{blocked_url}">',
            "allow",
        ),
        "http://loop.test/1": (make_canonical_html("2"), "allow"),
        "http://loop.test/2": (make_canonical_html("./1"), "allow"),
        None: (make_canonical_html(blocked_url), "allow"),
    }
    redirect_chain = [(f"http://short.test/{i}", f"/{i + 1}") for i in range(30)]
    redirects = [
        *redirect_chain,
        ("https://short.test/30", "http://HOP.test/"),
        (None, blocked_url),
        ("http://styled.test/", None),
    ]
    result_df = url_filter.apply_url_rules(
        make_pages(spark, [(url, html) for url, (html, _) in pages.items()]),
        url_filter.build_rule_table(spark, URL_RULES),
        create_local_frame(spark, redirects, "url string, target string"),
    )
    rows = result_df.orderBy("page_id").collect()
    assert [row.verdict for row in rows] == [verdict for _, verdict in pages.values()]
    assert [row.alias_rule for row in rows[5:8]] == ["example.org/es/", None, None]
    assert rows[9].alias_group == rows[10].alias_group == "loop.test/1"


def test_default_port_userinfo_and_mirror_subdomain_do_not_bypass_block(spark):
    expected_verdicts = {
        "http://example.com:80/de/": "block",
        "http://me:pw@example.com./de/": "block",
        "http://www.shop.test/offers/index.html?utm_source=x&id=1": "block",
        "http://m.shop.test/offers/?id=1&gclid=y": "block",
        "http://m.shop.test/offers/?id=2": "allow",
        "http://example.com:8080/de/": "allow",
    }
    rules = url_filter.build_rule_table(
        spark, [*URL_RULES, ("block", "www.shop.test/")]
    )
    result_df = url_filter.apply_url_rules(
        make_pages(spark, [(url, "") for url in expected_verdicts]), rules
    )
    assert [row.verdict for row in result_df.orderBy("page_id").collect()] == list(
        expected_verdicts.values()
    )


def test_handles_empty_page_and_rule_tables(spark):
    assert (
        url_filter.apply_url_rules(
            make_pages(spark, []), url_filter.build_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    no_rules_df = url_filter.apply_url_rules(
        make_pages(spark, [("http://a.test/", "")]),
        url_filter.build_rule_table(spark, []),
    )
    assert no_rules_df.first().verdict == "allow"
