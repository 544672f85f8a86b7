"""Tests for URL reputation scoring. All hosts and reputations are synthetic."""

import math

import numpy as np
import pytest

from rosterlake.llm.url_reputation import (
    UrlRule,
    beta_quantile,
    compute_host_reputations,
    classify_urls,
    estimate_prior_strength,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, table

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
]

# Each case is a URL followed by its expected host, path, rule and verdict.
URL_CASES = [
    (
        "https://WWW.Example.NET/en/1?a=b#c",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    ("http://example.net?to=/x", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    (
        "http://Étoile.example.com/de/x\ny#/en/",
        "Étoile.example.com",
        "/de/x\ny",
        "example.com/de/",
        "block",
    ),
    (
        "http://internet/de/http://example.net/",
        "internet",
        "/de/http://example.net/",
        None,
        "allow",
    ),
    (
        "http://example.com/" + "a" * 200_000,
        "example.com",
        "/" + "a" * 200_000,
        None,
        "allow",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, rows):
    return with_clashing_columns(table(spark, "page_id long, url string", rows))


def create_page_outcomes_df(spark, **counts_by_host: tuple[int, int]):
    """Create labelled pages from (good, bad) counts per host. Underscores in host names become dots."""
    rows = [
        (f"http://{host.replace('_', '.')}/", outcome)
        for host, (good_count, bad_count) in counts_by_host.items()
        for outcome in [True] * good_count + [False] * bad_count + [None]
    ]
    return with_clashing_columns(table(spark, "url string, good boolean", rows))


def test_longest_matching_rule_takes_precedence(spark):
    ids = [None, 1, 1, *range(3, len(URL_CASES))]
    pages_df = create_pages_df(
        spark, [(id, case[0]) for id, case in zip(ids, URL_CASES)]
    )
    classified_df = classify_urls(
        pages_df,
        compute_host_reputations(pages_df, create_page_outcomes_df(spark)),
        RULES,
    )
    expected = [(id, *case[1:], 0.5) for id, case in zip(ids, URL_CASES)]
    assert_rows_equal(
        classified_df.select(
            "page_id", "host", "path", "rule", "verdict", "good_share"
        ),
        expected,
    )


def test_hosts_with_few_labels_fall_back_to_domain_prior(spark):
    labelled_df = create_page_outcomes_df(
        spark,
        **{f"h{i}_fine_co_uk": (38, 2) for i in range(9)},
        **{f"h{i}_spam_co_uk": (2, 38) for i in range(9)},
        unlucky_fine_co_uk=(0, 1),
        hacked_fine_co_uk=(10, 30),
    )
    expected = {
        "unlucky.fine.co.uk": "allow",
        "new.fine.co.uk": "allow",
        "hacked.fine.co.uk": "block",
        "me@new.spam.co.uk:8080": "block",
        "pardoned.spam.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = create_pages_df(
        spark,
        enumerate(
            f"http://{host}/" for host in [*expected] + ["hacked.fine.co.uk"] * 200
        ),
    )
    results = classify_urls(
        pages_df,
        compute_host_reputations(pages_df, labelled_df),
        [UrlRule("allow", "pardoned.spam.co.uk")],
    ).collect()
    assert (
        len(results) == 206 and {row.host: row.verdict for row in results} == expected
    )
    assert {row.domain for row in results} == {"fine.co.uk", "spam.co.uk", "192.0.2.1"}
    assert all(row.lower_bound < row.good_share < row.upper_bound for row in results)


def test_recovers_prior_strength_from_beta_binomial_samples(spark):
    rng = np.random.default_rng(24)
    parent_ids = np.arange(4000) % 40
    sizes = rng.integers(1, 80, 4000)
    mean = rng.uniform(0.2, 0.9, 40)[parent_ids]
    good_counts = rng.binomial(sizes, rng.beta(20 * mean, 20 * (1 - mean)))
    counts_df = table(
        spark,
        "parent long, labelled long, good long",
        zip(parent_ids, sizes, good_counts),
    )
    assert estimate_prior_strength(counts_df, "parent") == pytest.approx(20, rel=0.15)


@pytest.mark.parametrize(("a", "b"), [(1, 1), (2, 30), (90, 3), (400, 400)])
def test_beta_quantiles_match_binomial_tail(a, b):
    for probability in (0.05, 0.95):
        (x,), n = beta_quantile(np.array([a]), np.array([b]), probability), a + b - 1
        cdf = sum(math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1))
        assert cdf == pytest.approx(probability, abs=1e-3)


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(
        create_pages_df(spark, []),
        compute_host_reputations(
            create_pages_df(spark, []), create_page_outcomes_df(spark)
        ),
    ).isEmpty()
