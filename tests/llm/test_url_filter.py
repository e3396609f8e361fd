"""Test URL rules, and check trust propagation against a dense matrix reference. All hosts and links are synthetic."""

import numpy as np
import pytest

from pestle.llm.link_graph import propagate_trust
from pestle.llm.reports import URL_RULES
from pestle.llm.url_filter import classify_urls, infer_seed_hosts
from tests.llm.support import (
    assert_other_columns_unchanged,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "host string, trusted boolean"


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    expected = {
        "https://Blog.Example.COM/en/a?x=/#top": (
            "blog.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://É.net/fr/x://y": ("É.net", "/fr/x://y", "net/fr/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        (None, url, html) for url in expected for html in (None, None, "<a " * 50_000)
    ]
    result = collect_dicts(
        classify_urls(
            with_conflicting_columns(make_df(spark, PAGES_SCHEMA, *rows)),
            URL_RULES,
            make_df(spark, SEEDS_SCHEMA),
        )
    )
    assert len(result) == len(rows)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in result
    } == expected
    assert_other_columns_unchanged(result, "host", "verdict")


def test_trust_scores_match_transition_matrix_power_series(spark):
    adjacency = np.random.default_rng(5).random((12, 12)) < 0.2
    links = [(str(host), str(target)) for host, target in np.argwhere(adjacency)]
    seeds = make_df(
        spark,
        SEEDS_SCHEMA,
        ("0", True),
        ("1", True),
        ("1", True),
        ("2", False),
        (None, False),
    )
    scores = propagate_trust(
        make_df(spark, "host string, target string", *links, *links, ("0", None)),
        seeds,
        steps=5,
    )
    scores_by_host = {int(row["host"]): row for row in collect_dicts(scores)}

    np.fill_diagonal(adjacency, False)
    for name, matrix, seed_hosts in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = sum(np.linalg.matrix_power(transition, power) for power in range(6))[
            seed_hosts
        ].sum(axis=0)
        assert [
            scores_by_host.get(host, {name: 0})[name] for host in range(12)
        ] == pytest.approx(expected)


def test_blocks_hosts_linking_to_spam_unless_trust_exceeds_distrust(spark):
    html_by_host = {
        "news.example.com": '<a href="https://forum.example.org/">',
        "forum.example.org": "<A class=x HREF='//casino-1.example.org/win'>",
        "farm.example.org": "<a href=http://CASINO-1.example.org>",
        "feeder.example.org": '<a href="http://farm.example.org/">',
        "casino-1.example.org": '<a href="http://victim.example.org/">',
        "victim.example.org": '<a href="/casino-1.example.org"> <img src="http://farm.example.org/x.png">',
    }
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        *((1, f"http://{host}/", html) for host, html in html_by_host.items()),
    )
    result = collect_dicts(
        classify_urls(pages, URL_RULES, infer_seed_hosts(pages, URL_RULES))
    )
    blocked = {row["host"].split(".")[0] for row in result if row["verdict"] == "block"}
    assert blocked == {"casino-1", "farm", "feeder"}


def test_empty_input(spark):
    pages = make_df(spark, PAGES_SCHEMA)
    assert collect_dicts(classify_urls(pages, [], infer_seed_hosts(pages, []))) == []
