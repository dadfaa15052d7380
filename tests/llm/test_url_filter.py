import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulith.llm import queries, sql, url_filter
from tabulith.llm.url_filter import VERDICTS, Rule, RuleTrie, apply_url_rules
from tests.comparing import assert_matches_sql, assert_rows, get_query_plan

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.just("") | st.text("ab./", max_size=4).map("/{}".format)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.builds(Rule, st.sampled_from(VERDICTS), HOSTS, PATHS), max_size=40),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleTrie(rules).longest_match(host, path) == max(
        matches, key=lambda rule: rule.precedence, default=None
    )


def test_url_rules_produce_expected_verdicts(frame):
    # Synthetic URLs.
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/#top": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "block"),
        "http://É.example.com/adsense": (
            "É.example.com",
            "/adsense",
            "example.com/ads",
            "block",
        ),
        "http://example.com": ("example.com", "", "example.com", "allow"),
        "example.net/en/": ("", "", None, "block"),
        None: ("", "", None, "block"),
        "x://"
        + "a." * 50_000
        + "net"
        + "/b" * 50_000: ("a." * 50_000 + "net", "/b" * 50_000, "net/", "block"),
    }
    rule_lines = ["block net/", "allow example.net/en/", "allow EXAMPLE.com"]
    rule_lines += ["block example.com/ads", "allow example.com/ads"]
    pages_df = frame(
        "url string, host int, path int, rule int, verdict int",
        *[(url, 0, 0, 0, 0) for url in cases] * 2,
    )
    result_df = apply_url_rules(pages_df, map(Rule.parse, rule_lines), default="block")
    assert_rows(result_df, [(url, *expected) for url, expected in cases.items()] * 2)
    assert (
        "Exchange" not in get_query_plan(result_df)
        and apply_url_rules(frame("url string"), []).isEmpty()
    )


def test_rejects_invalid_and_oversized_rules(monkeypatch):
    with pytest.raises(ValueError, match="A rule needs"):
        RuleTrie([Rule.parse("maybe example.com/")])
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARS", 10)
    with pytest.raises(ValueError, match="too large"):
        RuleTrie([Rule.parse("block example.com/")])


def test_query_matches_reference_sql(spark, corpus_data):
    assert_matches_sql(
        queries.url_verdicts(spark, corpus_data), sql.URL_VERDICTS, corpus_data
    )
