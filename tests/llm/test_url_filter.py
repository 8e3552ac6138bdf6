"""Tests for the glob automaton (checked against regular expressions) and URL verdicts. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwatt.llm import queries
from fleetwatt.llm.crosschecks import URL_VERDICTS_SQL
from fleetwatt.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    GlobAutomaton,
    classify_urls,
    site_rule,
    wildcard_rule,
)
from tests.llm.samples import pages
from tests.support import assert_matches_sql, assert_rows, get_sample_data_dir


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abé#*?", max_size=6), max_size=60),
    st.lists(st.text("abé漢#", max_size=7), max_size=20),
)
def test_automaton_finds_first_matching_glob(globs, strings):
    patterns = [glob.replace("*", "[^#]*").replace("?", "[^#]") for glob in globs]
    expected = [
        next((n for n, p in enumerate(patterns) if re.fullmatch(p, string)), -1)
        for string in strings
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(strings, pa.string())).tolist()
        == expected
    )


def test_glob_can_span_multiple_machine_words():
    automaton = GlobAutomaton(["x" * 62, "ab" * 70 + "*" + "c" * 70])
    strings = [
        "ab" * 70 + "abc" * 9 + "c" * 70,
        "ab" * 70 + "c" * 69,
        "x" * 62,
        "x" * 63,
    ]
    assert automaton.first_match(pa.array(strings)).tolist() == [1, -1, 0, -1]


def test_site_and_wildcard_rules_classify_edge_case_urls(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
            None,
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK, None),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK, None),
        ("http://net/", "net", "/", "net/", BLOCK, None),
        ("http://a.net?x=/", "a.net", "", None, ALLOW, None),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW, None),
        ("http://planet/a.net/", "planet", "/a.net/", None, ALLOW, None),
        (
            "x://É.com/to/http://a.net/#top",
            "É.com",
            "/to/http://a.net/",
            None,
            ALLOW,
            None,
        ),
        (
            "http://casino.example.org/fr/1",
            "casino.example.org",
            "/fr/1",
            "org/fr/",
            ALLOW,
            None,
        ),
        (
            "http://free-bets.example.com",
            "free-bets.example.com",
            "",
            None,
            BLOCK,
            "host word bets",
        ),
        (
            "http://alphabets.example.com/casino.x",
            "alphabets.example.com",
            "/casino.x",
            None,
            ALLOW,
            None,
        ),
        (
            "http://a.com/" + "a\n" * 9000 + ".exe",
            "a.com",
            "/" + "a\n" * 9000 + ".exe",
            None,
            BLOCK,
            "* *.exe",
        ),
        ("example.net/en/", "", "", None, ALLOW, None),
        ("", "", "", None, ALLOW, None),
        (None, "", "", None, ALLOW, None),
        (None, "", "", None, ALLOW, None),
    ]
    pages_df = pages(spark, [(None, url, None) for url, *_ in cases])
    assert_rows(
        classify_urls(pages_df, (*BLOCKLIST_RULES, *queries.SITE_RULES)),
        [(None, *case[1:]) for case in cases],
    )


def test_handles_tied_rules_literal_asterisks_and_empty_rule_list(spark):
    pages_df = pages(spark, [(1, "http://a.com/*x", ""), (2, "http://a.com/yx", "")])
    rules = [
        site_rule(ALLOW, "a.com", "/*"),
        site_rule(BLOCK, "a.com", "/*"),
        wildcard_rule(ALLOW, "?.com", "/y?"),
    ]
    assert_rows(
        classify_urls(pages_df, rules, default=BLOCK).select("page_id", "verdict"),
        [(1, BLOCK), (2, ALLOW)],
    )
    assert_rows(
        classify_urls(pages_df, [], default=BLOCK).select("verdict"), [(BLOCK,)] * 2
    )
    assert classify_urls(pages(spark, []), rules).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, [site_rule("maybe", "a.com")])


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.1")
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), URL_VERDICTS_SQL, data_dir
    )
