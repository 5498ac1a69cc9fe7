import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import create_documents_df, records
from wardledger.llm.jobs import SITE_RULES
from wardledger.llm.url_filters import (
    ALLOW,
    BLOCK,
    BLOCKLIST_PATTERNS,
    PatternRule,
    RuleIndex,
    SiteRule,
    build_rule_index,
    apply_url_rules,
)

LONG_PATH = "/" + "a/" * 100_000
# Each case is a URL followed by its expected host, path, site rule and verdict.
CASES = [
    ("https://a.com/x?q#f", "a.com", "/x", "com/", ALLOW),
    (
        "http://Blog.EXAMPLE.com/en/1",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://my-example.com/en/", "my-example.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://net/fr/\nx", "net", "/fr/\nx", "net/fr/", BLOCK),
    ("http://É.net/es", "É.net", "/es", None, ALLOW),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
    ("http://a.com?to=http://b.net/es/", "a.com", "", None, ALLOW),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, ALLOW),
    ("http://big-casino.example.org/", "big-casino.example.org", "/", None, BLOCK),
    ("http://big-casino.example.com/", "big-casino.example.com", "/", "com/", ALLOW),
    ("http://occasinos.org/roads/#casino", "occasinos.org", "/roads/", None, ALLOW),
    ("http://a.org/LOGIN?next=1", "a.org", "/LOGIN", None, BLOCK),
    ("http://a.org" + LONG_PATH, "a.org", LONG_PATH, None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def create_pages_df(spark, urls):
    return create_documents_df(spark, [(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )


def test_url_rules_return_expected_host_path_and_verdict(spark):
    pages_df = create_pages_df(spark, [url for url, *_ in CASES]).withColumns(
        {"rule": lit(1), "host": lit(2)}
    )
    actual = records(
        apply_url_rules(
            pages_df, build_rule_index([*SITE_RULES, *BLOCKLIST_PATTERNS], pages_df)
        )
    )
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in actual
    ] == CASES


@pytest.mark.parametrize(
    ("pattern", "fitting", "other"),
    [
        ("||ads.x^", "m.ads.x/1", "roads.x/1"),
        ("||ads^", "ads-1.x", "x/ads/"),
        ("/img/*/banner^", "x/img/1/2/banner?s", "x/img/1/banners"),
        (".exe|", "x/a.exe/b.EXE", "x/a.exe.html"),
    ],
)
def test_pattern_anchors_wildcards_and_separators(pattern, fitting, other):
    regex = PatternRule(BLOCK, pattern).expression
    assert regex.search(fitting) and not regex.search(other)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            PatternRule, st.sampled_from([ALLOW, BLOCK]), st.text("aB./^*|", max_size=5)
        )
        | st.builds(
            SiteRule,
            st.just(BLOCK),
            st.text("aB.", max_size=3),
            st.text("aB/", max_size=3),
        )
    ),
    st.lists(st.text("abB./?", max_size=8), min_size=10),
)
def test_index_lookup_matches_linear_scan(rules, urls):
    index = RuleIndex(rules, {})
    for url in urls:
        assert index.deciding_rule(url) == next(
            (r for r in index.rules if r.expression.search(url)), None
        )


def test_candidate_rules_are_indexed_by_rare_tokens(spark):
    rules = [
        *(SiteRule(BLOCK, f"s{i}.example.com") for i in range(1_000)),
        PatternRule(BLOCK, "/everywhere/x/"),
    ]
    index = build_rule_index(
        rules, create_pages_df(spark, ["http://s7.example.com/everywhere/"])
    )
    assert index.candidates("s7.example.com/everywhere/") == [rules[7]]


def test_ties_resolve_to_block_and_empty_inputs_are_handled(spark):
    assert (
        RuleIndex([SiteRule(ALLOW, "x"), SiteRule(BLOCK, "x")], {})
        .deciding_rule("x/")
        .verdict
        == BLOCK
    )
    empty_df = create_pages_df(spark, [])
    single_page_df = create_pages_df(spark, ["http://x/"])
    assert (
        records(apply_url_rules(empty_df, build_rule_index(SITE_RULES, empty_df))) == []
    )
    assert (
        records(
            apply_url_rules(
                single_page_df, build_rule_index([], single_page_df), default=BLOCK
            )
        )[0]["verdict"]
        == BLOCK
    )
