"""Tests for URL rules and host trust scores, using an exact PageRank solution as the reference."""

import os
import re
from collections import Counter, defaultdict
from unittest.mock import Mock
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pytest

from tallyfit.llm import jobs, url_filter
from tallyfit.llm.url_filter import (
    PropagationConfig,
    extract_host_links,
    compute_trust_scores,
    classify_urls,
    infer_duplicate_title_links,
    derive_seed_hosts,
)
from tests.llm.cases import collect_sorted, sort_rows, table

PAGE_SCHEMA = "url string, html string"
LINK_SCHEMA = "source string, target string"
SEED_SCHEMA = "host string, trusted boolean"
URL_RULE_CASES = {
    "https://M.Example.ORG/es/1?x=/en/1": (
        "m.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org?q=/es/": ("example.org", "", None, "allow"),
    "x://a.com/de/\n://b.org/": ("a.com", "/de/\n://b.org/", "com/de/", "block"),
    "http://ÄB.com:80/de/": ("Äb.com:80", "/de/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pagerank(
    hosts: list[str], links: set | dict, seeds: set[str], damping: float
) -> dict:
    """Solve personalized PageRank over optionally weighted links. Unpropagated mass returns to the seeds."""
    weights = links if isinstance(links, dict) else dict.fromkeys(links, 1)
    restart = np.array([host in seeds for host in hosts]) / len(seeds)
    adjacency = np.array(
        [[weights.get((source, target), 0) for source in hosts] for target in hosts]
    )
    transition = adjacency / np.maximum((adjacency > 0).sum(0), 1)
    transition += np.outer(restart, 1 - transition.sum(0))
    scores = np.linalg.solve(
        np.eye(len(hosts)) - damping * transition, (1 - damping) * restart
    )
    return dict(zip(hosts, scores * len(seeds)))


def find_matching_rule(host: str, path: str) -> tuple[str | None, str | None]:
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return max(matches, key=lambda match: len(match[0]), default=(None, None))


def test_longest_matching_rule_takes_precedence(spark):
    urls = [*URL_RULE_CASES, None, "http://example.org/ES/"]
    pages = table(spark, [(url, None) for url in urls], PAGE_SCHEMA)
    classified_df = classify_urls(
        pages, jobs.URL_RULES, extract_host_links(pages), table(spark, [], SEED_SCHEMA)
    )
    actual = collect_sorted(classified_df, "host", "path", "rule", "verdict")
    assert actual == sort_rows(URL_RULE_CASES[url] for url in urls)


def test_trust_scores_match_personalized_pagerank(spark):
    links = {tuple(pair) for pair in "ab ac bc ca cd ed fe fx ex gx xg hf dy".split()}
    edge_case_links = [("a", "b"), ("a", "a"), (None, "a"), ("a", "")]
    seeds = [
        ("a", True),
        ("h", True),
        ("x", False),
        ("x", True),
        (None, False),
        ("d", None),
    ]
    scores = compute_trust_scores(
        table(spark, [*links, *edge_case_links], LINK_SCHEMA),
        table(spark, seeds, SEED_SCHEMA),
        PropagationConfig(damping=0.4, tolerance=1e-3),
    ).collect()
    hosts = sorted({host for link in links for host in link})
    trust = pagerank(hosts, links, {"a", "h"}, 0.4)
    distrust = pagerank(hosts, {link[::-1] for link in links}, {"x"}, 0.4)
    assert sorted(row.host for row in scores) == hosts
    for row in scores:
        assert (
            abs(row.trust - trust[row.host]) + abs(row.distrust - distrust[row.host])
            < 2e-3
        )
    expected_blocked = {
        host
        for host in hosts
        if distrust[host] >= 0.05 and distrust[host] > trust[host]
    }
    assert {row.host for row in scores if row.blocked} == expected_blocked > {"x"}


@pytest.mark.parametrize("plan", ["many_partitions", "large_plans"])
def test_cyclic_graph_with_hub_converges_in_few_iterations(
    spark, monkeypatch, request, plan
):
    request.getfixturevalue(plan)
    monkeypatch.setattr(
        url_filter, "_stepped", step_spy := Mock(wraps=url_filter._stepped)
    )
    hosts = [f"h{i}" for i in range(120)]
    pairs = np.random.default_rng(0).choice(hosts, (2_400, 2)).tolist()
    links = {(source, target) for source, target in pairs if source != target}
    links |= {(host, "h0") for host in hosts[1:]}
    seeds = table(spark, [("h1", True), ("h2", True), ("h3", False)], SEED_SCHEMA)
    scores = compute_trust_scores(table(spark, links, LINK_SCHEMA), seeds).collect()
    trust = pagerank(hosts, links, {"h1", "h2"}, 0.85)
    distrust = pagerank(hosts, {link[::-1] for link in links}, {"h3"}, 0.85)
    assert sorted(row.host for row in scores) == sorted(hosts)
    assert sum(abs(row.trust - trust[row.host]) for row in scores) < 2e-3
    assert sum(abs(row.distrust - distrust[row.host]) for row in scores) < 1e-3
    assert step_spy.call_count < 10


def test_trust_scores_converge_on_periodic_graph(spark):
    cycle = {("a", "b"), ("b", "c"), ("c", "a")}
    seeds = table(spark, [("a", True)], SEED_SCHEMA)
    scores_df = compute_trust_scores(
        table(spark, cycle, LINK_SCHEMA), seeds, PropagationConfig(damping=0.3)
    )
    expected = pagerank(["a", "b", "c"], cycle, {"a"}, 0.3)
    assert {row.host: row.trust for row in scores_df.collect()} == pytest.approx(
        expected, abs=1e-3
    )


def test_blocks_hosts_linking_to_blocked_hosts(spark):
    rows = [
        ("http://spam.net/", '<a href="http://victim.net/">'),
        ("http://victim.net/", '<a href="/home">' + "<a " * 100_000),
        ("http://farm.com/", "<A class=x HREF='//SPAM.net/buy'>"),
        ("http://farm.com/fr/", None),
        ("http://feeder.net/", "<a href=https://farm.com>"),
        (
            "http://news.net/",
            '<a href="http://spam.net/"><a data-href="http://farm.com/">',
        ),
        ("http://good.org/", '<a href="http://news.net/">'),
    ]
    pages = table(spark, rows, PAGE_SCHEMA)
    seeds = derive_seed_hosts(pages, jobs.URL_RULES, ["spam"])
    actual = collect_sorted(
        classify_urls(pages, jobs.URL_RULES, extract_host_links(pages), seeds),
        "url",
        "verdict",
    )
    blocked = {url for url, verdict in actual if verdict == "block"}
    assert blocked == {"http://spam.net/", "http://farm.com/", "http://feeder.net/"}


def test_empty_pages_and_rules_return_no_rows(spark):
    pages = table(spark, [], PAGE_SCHEMA)
    assert (
        classify_urls(
            pages, [], extract_host_links(pages), derive_seed_hosts(pages, [])
        ).collect()
        == []
    )


def test_duplicate_title_propagates_block_unless_title_is_common(spark):
    titles = [
        ("spam", "Home"),
        ("bets", "Win big"),
        ("mirror", "Win big"),
        ("bare", None),
    ]
    titles += [(f"site{letter}", "Home") for letter in "abcdefgh"]
    rows = [
        (page_id, f"http://{host}.net/", title and f"<TITLE> {title}</TITLE>")
        for page_id, (host, title) in enumerate(titles)
    ]
    pages = table(
        spark, [*rows, (None, None, "<title>Home")], f"page_id bigint, {PAGE_SCHEMA}"
    )
    seeds = derive_seed_hosts(pages, [], ["spam", "bets"])
    classified_df = classify_urls(
        pages, [], infer_duplicate_title_links(pages, 0.5), seeds
    )
    actual = collect_sorted(classified_df, "host", "verdict", "decided_by")
    blocked = {host: reason for host, verdict, reason in actual if verdict == "block"}
    assert blocked == {
        "spam.net": "seed",
        "bets.net": "seed",
        "mirror.net": "propagation",
    }
    assert ("bare.net", "allow", "default") in actual


def test_url_verdicts_job_handles_edge_case_pages(spark, corpus_dir, corpus):
    urls = dict(corpus.sql("SELECT page_id, url FROM pages").fetchall())
    actual = jobs.url_verdicts(spark, corpus_dir, reprint_weight=0).collect()
    assert sorted(row.page_id for row in actual) == sorted(urls)
    for row in actual:
        assert (row.host + row.path).lower() in (urls[row.page_id] or "").lower()
        rule, verdict = find_matching_rule(row.host, row.path)
        fallback_verdict = "block" if row.distrust > row.trust else "allow"
        assert (row.rule, row.verdict) == (rule, verdict or fallback_verdict)


def test_url_verdicts_job_applies_rules_before_graph_scores(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    pages = duckdb.sql(
        f"SELECT page_id, url, html FROM '{data_dir}/pages.parquet' ORDER BY 1"
    )
    hosts_by_title = defaultdict(dict)
    links = {}
    verdict_counts = defaultdict(Counter)
    rule_verdicts = {}
    for page_id, url, html in pages.fetchall():
        _, host, path, *_ = urlsplit(url)
        rule_verdicts[page_id] = find_matching_rule(host, path)[1]
        verdict_counts[host][rule_verdicts[page_id]] += 1
        hosts_by_title[re.search("<title>([^<]*)", html)[1].strip(" ")][host] = True
    for first, *others in (hosts for title, hosts in hosts_by_title.items() if title):
        for other in others:
            links[other, first] = max(links.get((other, first), 0), 0.5 / len(others))

    def get_hosts_with_majority(verdict: str) -> set[str]:
        return {
            host
            for host, counts in verdict_counts.items()
            if 2 * counts[verdict] > counts.total()
        }

    hosts = list(verdict_counts)
    blocked_words = set(jobs.BLOCKED_HOST_WORDS)
    blocked = get_hosts_with_majority("block") | {
        host for host in hosts if blocked_words & set(re.split(r"\W", host))
    }
    trusted = get_hosts_with_majority("allow") - blocked
    trust = pagerank(hosts, links, trusted, 0.85)
    distrust = pagerank(
        hosts, {link[::-1]: links[link] for link in links}, blocked, 0.85
    )

    actual = jobs.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in actual) == list(rule_verdicts)
    for row in actual:
        expected = trust[row.host], distrust[row.host]
        assert (row.trust, row.distrust) == pytest.approx(expected, abs=2e-3)
        is_distrusted = (
            row.host not in trusted
            and row.distrust >= 0.05
            and row.distrust > row.trust
        )
        graph_verdict = "block" if row.host in blocked or is_distrusted else "allow"
        assert row.verdict == (rule_verdicts[row.page_id] or graph_verdict)
    assert any(
        row.trust and row.distrust for row in actual if row.decided_by == "propagation"
    )
