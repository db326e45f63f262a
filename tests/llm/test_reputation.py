"""Tests for URL rules and host reputation scoring. All hosts are fictitious."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from material_ledger.llm import public_suffixes, reputation, urls
from material_ledger.llm.urls import Rule
from tests.compare import assert_rows
from tests.llm.builders import pages, table

OUTCOME_SCHEMA = "url string, is_bad boolean"
RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("allow", "tie.test", "/a"),
    Rule("block", "test", "/abcde"),
]


def build_outcome_rows(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [
        (f"http://{host}/", is_bad)
        for is_bad in [True] * bad_count + [False] * good_count
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("HTTP://A.Example.COM/en/x?y#z", "a.example.com", "/en/x", "example.com/en/"),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?u=http://b.com/", "example.com", "", None),
        ("://Éx.com:80/\n", "Éx.com:80", "/\n", None),
        ("http://tie.test/abcde", "tie.test", "/abcde", "test/abcde"),
        ("example.com/en/", "", "", None),
        (None, "", "", None),
    ]
    host = urls.extract_host("url")
    path = urls.extract_path("url")
    urls_df = table(spark, "url string", [case[:1] for case in cases])
    assert_rows(
        urls_df.select(
            "url", host, path, urls.match_longest_rule(host, path, RULES).rule
        ),
        cases,
    )


def test_extracts_domain_and_public_suffix_from_host(spark):
    cases = [
        ("me@a.b.example.co.uk.:8080", "example.co.uk", "co.uk"),
        ("www.example.org", "example.org", "org"),
        ("a.co.il", "a.co.il", "co.il"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.7:80", "192.0.2.7", ""),
        ("[::1]", "[::1]", ""),
    ]
    hosts_df = table(spark, "host string", [case[:1] for case in cases])
    domains_df = public_suffixes.with_domains(
        hosts_df.withColumn("site", urls.normalize_host("host"))
    )
    assert_rows(domains_df.select("host", "domain", "suffix"), cases)


def test_suffix_list_supports_wildcard_and_exception_rules(spark, tmp_path):
    lines = "// a comment\n\njp\nAC.jp and a remark\n*.kobe.jp\n!city.kobe.jp\n*.ck\n!www.ck\njp\n"
    (tmp_path / "list.dat").write_text(lines)
    cases = [
        ("www.test.ac.jp", "test.ac.jp", "ac.jp"),
        ("ac.jp", "ac.jp", "ac.jp"),
        ("kobe.jp", "kobe.jp", "jp"),
        ("a.b.c.kobe.jp", "b.c.kobe.jp", "c.kobe.jp"),
        ("www.city.kobe.jp", "city.kobe.jp", "kobe.jp"),
        ("a.b.test.ck", "b.test.ck", "test.ck"),
        ("www.www.ck", "www.ck", "ck"),
        ("a." * 5000 + "unlisted.example", "unlisted.example", "example"),
        ("", "", ""),
    ]
    rules = public_suffixes.read_rules(spark, f"{tmp_path}/list.dat")
    sites_df = table(spark, "site string", [case[:1] for case in cases])
    assert_rows(public_suffixes.with_domains(sites_df, rules), cases)


def reference_posteriors(
    counts: dict[tuple, tuple], strengths: list[float]
) -> dict[tuple, tuple]:
    """Return posterior ``(alpha, beta)`` per node from ``(bad, labelled)`` keyed by root-to-node path."""
    if not strengths:
        return {
            node: (bad + 0.5, total - bad + 0.5)
            for node, (bad, total) in counts.items()
        }
    strength = strengths[0]
    contributions = {}
    parent_counts = defaultdict(lambda: np.zeros(2))
    for node, (bad, total) in counts.items():
        contributions[node] = np.array([bad, total]) * strength / (strength + total)
        parent_counts[node[:-1]] += contributions[node]
    parent_posteriors = reference_posteriors(parent_counts, strengths[1:])
    posteriors = {}
    for node, (bad, total) in counts.items():
        alpha, beta = parent_posteriors[node[:-1]]
        other_total = alpha + beta - contributions[node][1]
        mean = (alpha - contributions[node][0]) / other_total
        weight = strength * other_total / (strength + other_total + 1)
        posteriors[node] = mean * weight + bad, (1 - mean) * weight + total - bad
    return posteriors


def test_posteriors_match_reference_implementation(spark, monkeypatch):
    def spy_prior_strength(nodes, parent, estimate=reputation.prior_strength):
        strengths.append(estimate(nodes, parent))
        return strengths[-1]

    strengths = []
    rng = np.random.default_rng(1)
    counts = {}
    outcome_rows = []
    monkeypatch.setattr(reputation, "prior_strength", spy_prior_strength)
    for suffix, domain in product(["org", "net", "co.il"], "abcd"):
        domain_bad_rate = rng.beta(1, 2)
        for host in "xyz":
            total = int(rng.integers(1, 30))
            bad = int(
                rng.binomial(
                    total, rng.beta(5 * domain_bad_rate, 5 * (1 - domain_bad_rate))
                )
            )
            counts[suffix, domain, host] = bad, total
            outcome_rows += build_outcome_rows(
                f"{host}.{domain}.{suffix}", bad, total - bad
            )
    reputation_df = reputation.compute_host_reputation(
        table(spark, OUTCOME_SCHEMA, outcome_rows), pages(spark, [])
    )
    expected = reference_posteriors(counts, strengths).items()
    assert_rows(
        reputation_df.select("site", "alpha", "beta"),
        [
            (".".join(reversed(node)), *map(float, shape_params))
            for node, shape_params in expected
        ],
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (a, b) for a in (0.01, 0.5, 2.0, 30.0, 900.0) for b in (0.5, 1.0, 7.0, 400.0)
    ]
    bound = reputation.beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, actual in (
        table(spark, "a double, b double", shape_params).select("*", bound).collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.01)


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    means = np.repeat([0.2, 0.6], 1500)
    sizes = rng.integers(1, 60, 3000)
    bad_counts = rng.binomial(sizes, rng.beta(12 * means, 12 * (1 - means)))
    nodes_df = table(
        spark, "domain double, labelled long, bad long", zip(means, sizes, bad_counts)
    )
    assert reputation.prior_strength(nodes_df, "domain") == pytest.approx(12, rel=0.15)


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    outcome_rows = [(None, True)] * 50 + [("http://new.good0.org/", None)]
    for i in range(40):
        outcome_rows += build_outcome_rows(f"h{i}.good{i % 4}.org", i % 3, 20)
        outcome_rows += build_outcome_rows(f"h{i}.farm.net", 20, i % 2)
    outcome_rows += build_outcome_rows("twice.good0.org", 2, 0) + build_outcome_rows(
        "twice.farm.net", 2, 0
    )
    outcome_rows += build_outcome_rows("rotten.good0.org", 45, 0)
    outcome_rows += build_outcome_rows("honest.farm.net", 0, 45) + build_outcome_rows(
        "excused.com", 45, 0
    )
    verdicts = [
        ("http://twice.good0.org/", "allow"),
        ("http://new.good0.org/", "allow"),
        ("http://user@ROTTEN.good0.org:81/", "block"),
        ("http://twice.farm.net/", "block"),
        ("http://twice.farm.net/", "block"),
        ("http://new.farm.net/", "allow"),
        ("http://honest.farm.net/", "allow"),
        ("http://unheard.example/", "allow"),
        ("http://excused.com/", "allow"),
        ("http://example.com/en/" + "x" * 100_000, "block"),
        (None, "allow"),
    ]
    pages_df = pages(spark, [(None, url, None) for url, _ in verdicts])
    classified_df = reputation.classify_urls(
        pages_df, table(spark, OUTCOME_SCHEMA, outcome_rows), RULES
    )
    host_rows = pages_df.select(urls.extract_host("url")).collect()
    expected = [(host, verdict) for (host,), (_, verdict) in zip(host_rows, verdicts)]
    assert_rows(classified_df.select("host", "verdict"), expected)
    bad_shares = dict(classified_df.select("host", "bad_share").collect())
    assert bad_shares["new.good0.org"] < 0.3 and bad_shares["new.farm.net"] > 0.8


@pytest.mark.parametrize("rows", [[], [(1, "http://a.test/", "")]])
def test_allows_all_urls_when_outcomes_are_empty(spark, rows):
    classified_df = reputation.classify_urls(
        pages(spark, rows), table(spark, OUTCOME_SCHEMA, [])
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow"] * len(rows)
