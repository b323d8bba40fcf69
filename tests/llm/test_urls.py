"""Tests for URL filtering."""

import pytest

from daybook.llm import queries, urls
from tests.llm.support import get_physical_plan, with_conflicting_columns, words
from tests.support import get_dataset_dir, frame, rows

EXAMPLES_SCHEMA = {"url": "string", "blocked": "boolean"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string"}


def judge(spark, input_urls, rules, *columns):
    pages_df = with_conflicting_columns(
        frame(spark, enumerate(input_urls), PAGES_SCHEMA)
    )
    return [
        row[1:]
        for row in rows(
            urls.classify_urls(pages_df, queries.SITE_RULES, rules), "page_id", *columns
        )
    ]


@pytest.fixture(scope="module")
def rules(spark):
    """Mine block rules from synthetic labelled URLs.

    "free" and "prizes" are blocked only in combination. Most "mirror" URLs are blocked, but only because they
    also contain "casino". "scam" falls below the minimum support.
    """
    url_templates = {
        "free.{}.org/prizes/1": (40, True),
        "free.{}.org/books/1": (40, False),
        "shop.{}.org/prizes/1": (40, False),
        "casino.mirror.{}.org/": (60, True),
        "casino.{}.org/": (20, True),
        "mirror.{}.org/": (4, False),
        "scam.{}.org/": (5, True),
    }
    examples = [
        (f"https://{template.format(n)}", blocked)
        for template, (count, blocked) in url_templates.items()
        for n in range(count)
    ]
    examples += [
        (None, True),
        ("https://unlabelled.org/", None),
        *[("https://scam.1.org/", True)] * 50,
    ]
    return urls.mine_block_rules(
        with_conflicting_columns(frame(spark, examples, EXAMPLES_SCHEMA))
    )


def test_prunes_low_confidence_low_support_and_redundant_rules(rules):
    assert rows(rules) == [
        (["host:casino"], 1, 80 / 209),
        (["host:free", "path:prizes"], 1, 40 / 209),
    ]


def test_mined_rules_require_all_tokens_and_site_rules_take_precedence(spark, rules):
    expected = {
        "http://new.FREE.info/big/prizes?x": ("block", "host:free & path:prizes"),
        "http://free.info/books": ("allow", None),
        "http://prizes.info/free": ("allow", None),
        "http://free-casino.info/prizes": ("block", "host:casino"),
        "http://casino.com/": ("allow", "host:casino"),
        "http://casino.org/" + "/".join(words(20_000, 1)): ("block", "host:casino"),
    }
    assert judge(spark, expected, rules, "verdict", "mined_rule") == list(
        expected.values()
    )


def test_parses_host_and_path_and_applies_longest_matching_site_rule(spark, rules):
    expected = {
        "https://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", "block"),
        "ftp://ÄB.net:21/fr/": ("Äb.net:21", "/fr/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judge(spark, expected, rules, "host", "path", "rule", "verdict") == list(
        expected.values()
    )


def test_preserves_duplicate_rows_and_uses_no_python_udf(spark, rules):
    classified_df = urls.classify_urls(
        frame(spark, [(None, "http://casino.org/")] * 2, PAGES_SCHEMA), (), rules
    )
    assert rows(classified_df, "page_id", "verdict") == [(None, "block")] * 2
    assert "Python" not in get_physical_plan(
        classified_df
    ) and "Arrow" not in get_physical_plan(classified_df)


def test_frequent_url_with_many_tokens_does_not_cause_rule_explosion(spark):
    path = "/".join(sorted(set(words(60, 1))))
    examples = [(f"http://a.org/{path}/{n}", True) for n in range(30)] + [
        (f"http://a.org/{n}", False) for n in range(30)
    ]
    assert urls.mine_block_rules(frame(spark, examples, EXAMPLES_SCHEMA)).count() == 1


def test_handles_empty_inputs(spark, rules):
    empty_rules_df = urls.mine_block_rules(frame(spark, [], EXAMPLES_SCHEMA))
    assert judge(
        spark, ["http://casino.org/", "http://a.net/fr/"], empty_rules_df, "verdict"
    ) == [("allow",), ("block",)]
    assert judge(spark, [], rules) == []


def test_query_classifies_every_page(spark):
    verdicts = rows(
        queries.url_verdicts(spark, get_dataset_dir("sf0.01")), "page_id", "verdict"
    )
    assert [page_id for page_id, _ in verdicts] == list(range(250))
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
