from __future__ import annotations

import random
import re

import pytest

from changelake.llm import queries
from changelake.llm.url_filter import apply_url_rules
from tests.llm.support import pages, read_parquet_rows, table
from tests.support.compare import collect_sorted_values


def create_rules_df(spark, rules):
    return table(spark, rules, "host string, path string, verdict string")


def compute_expected_verdict(page_id, url, rules, default="allow"):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def collect_verdicts(df):
    return collect_sorted_values(df, "page_id", "host", "path", "rule", "verdict")


@pytest.mark.parametrize("range_rules", [3, 1000])
def test_deeply_nested_rules_match_brute_force(spark, range_rules):
    rng = random.Random(range_rules)

    def random_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "\U0010ffff"], k=rng.randint(1, 4))
        )

    def random_path():
        return "/" + "".join(rng.choices("x/é", k=rng.randrange(5)))

    rules = [
        (
            random_host(),
            random_path()[: rng.randrange(5)],
            rng.choice(["allow", "block"]),
        )
        for _ in range(250)
    ]
    rows = [
        (
            page_id,
            f"http://{random_host() if page_id % 3 else 'a.a'}{random_path()}?q=/",
        )
        for page_id in range(900)
    ]
    result_df = apply_url_rules(
        pages(spark, rows), create_rules_df(spark, rules), "block", range_rules
    )
    assert collect_verdicts(result_df) == [
        compute_expected_verdict(*row, rules, "block") for row in rows
    ]


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://example.net",
        "http://example.net?/en/",
    ]
    urls += ["http://xexample.net/en/", "http://example.net.com/en/"]
    urls += [
        "HTTP://WWW.Example.NET/en/x#y",
        "http://example.net/EN/",
        "http://É.org/fr/\n",
        "http://a.net:80/",
    ]
    urls += [
        "x?y=http://a.org/fr/http://b.net/",
        "http://net/",
        "http://" + "a." * 50_000 + "net/" + "b" * 500_000,
    ]
    rows = [*enumerate(urls), (None, "http://a.net/")]
    result_df = apply_url_rules(
        pages(spark, rows + rows[:3]), create_rules_df(spark, queries.URL_RULES)
    )
    assert collect_verdicts(result_df) == [
        compute_expected_verdict(*row, queries.URL_RULES) for row in rows
    ]


def test_edge_case_rules_and_empty_tables(spark):
    rules = [
        ("A.com", None, "allow"),
        ("a.com", "", "block"),
        (None, "/", "block"),
        ("b.com", "/", None),
    ]
    pages_df = pages(spark, [(1, "http://a.com"), (2, "http://b.com/")])
    result_df = apply_url_rules(pages_df, create_rules_df(spark, rules))
    assert collect_sorted_values(result_df, "rule", "verdict") == [
        ("a.com", "block"),
        (None, "allow"),
    ]
    assert collect_sorted_values(
        apply_url_rules(pages_df, create_rules_df(spark, [])), "verdict"
    ) == ["allow", "allow"]
    assert apply_url_rules(pages(spark, []), create_rules_df(spark, rules)).isEmpty()


def test_sample_page_verdicts_match_brute_force(spark, data_dirs):
    page_rows = read_parquet_rows(data_dirs["large"], "pages")
    expected = sorted(
        compute_expected_verdict(page["page_id"], page["url"], queries.URL_RULES)
        for page in page_rows
    )
    assert collect_verdicts(queries.url_verdicts(spark, data_dirs["large"])) == expected
