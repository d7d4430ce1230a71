"""Tests for the range join between URLs and filter rules."""

import random
import re
from collections import Counter

from macroloom.llm import queries
from macroloom.llm.url_filter import apply_url_rules
from tests.llm.inputs import (
    read_sample_rows,
    table,
    count_values,
    with_conflicting_columns,
)

COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def brute_force(page_id, url, rules):
    schemeless_url = (url or "").partition("://")[2]
    host = re.split("[/?#]", schemeless_url)[0]
    path, host = (
        re.split("[?#]", schemeless_url[len(host) :])[0],
        host.encode().lower().decode(),
    )
    matching_rules = [
        (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return page_id, host, path, rule, verdict


def count_url_verdicts(spark, pages, rules):
    pages = with_conflicting_columns(
        table(spark, pages, "page_id long, url string"), "host", "key", "verdict"
    )
    return count_values(
        apply_url_rules(
            pages, table(spark, rules, "host string, path string, verdict string")
        ),
        *COLUMNS,
    )


def test_edge_case_urls_match_brute_force(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://NET/",
        "http://example.net",
        "http://example.net?/en/",
    ]
    urls += [
        "x://É.Example.NET/en/a#b",
        "http://notexample.net/en/",
        "http://example.net:80/",
        "http://a.net/EN/\n",
    ]
    urls += [
        "http://example.net.org/fr/?u=http://a.net/",
        "http://example-a.net/en/",
        "http://a.net/" + "p" * 100_000,
    ]
    pages = [*enumerate(urls), (4, urls[4]), (None, urls[7])]
    assert count_url_verdicts(spark, pages, queries.URL_RULES) == Counter(
        brute_force(*page, queries.URL_RULES) for page in pages
    )


def test_nested_and_tied_rules_apply_to_all_ranges_of_skewed_host(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "a-b", "ab"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/y"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    pages = [
        (n, f"https://{generate_host() if n % 3 == 0 else 'b.a.ab'}{generate_path()}")
        for n in range(1500)
    ]
    assert count_url_verdicts(spark, pages, rules) == Counter(
        brute_force(*page, rules) for page in pages
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = [(1, "http://a.org")]
    rules = [
        (None, "/", "allow"),
        ("a.org", "", None),
        ("", "", "allow"),
        ("ORG", None, "block"),
    ]
    assert count_url_verdicts(spark, pages, rules) == Counter(
        [(1, "a.org", "", "org", "block")]
    )
    assert count_url_verdicts(spark, pages, []) == Counter(
        [(1, "a.org", "", None, "allow")]
    )
    assert not count_url_verdicts(spark, [], rules)


def test_sample_matches_brute_force(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url")
    expected = Counter(brute_force(*page, queries.URL_RULES) for page in pages)
    assert count_values(queries.url_verdicts(spark, sample_dir), "*") == expected
