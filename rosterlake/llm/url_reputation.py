"""URL-based page filtering: explicit rules take precedence, with host reputation as the fallback.

Reputation is a beta distribution over a host's share of good pages. Each level is the prior of the next: all pages,
public suffix, registered domain, host. Prior strength is estimated from the variance between the members of a level
(empirical Bayes). A host with a few bad pages is therefore shrunk towards its domain's reputation, while an unseen
host on a spam-heavy domain is blocked immediately.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from rosterlake.operators.skew import join_lookup
from rosterlake.sources.scratch import materialize_with_cleanup, materialize

# Common multi-label public suffixes. For any other host, the suffix is the last label.
PUBLIC_SUFFIXES = """
    ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.pe com.tr
    edu.au github.io gov.au gov.uk net.au org.au org.uk
""".split()

# Bounds on prior strength, in pages, and the fallback when it cannot be estimated from the outcomes.
MIN_PRIOR_PAGES = 2.0
MAX_PRIOR_PAGES = 500.0
DEFAULT_PRIOR_PAGES = 10.0

_LEVELS = ("world", "suffix", "domain", "host")


@dataclass(frozen=True)
class UrlRule:
    """A rule to ``allow`` or ``block`` pages on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = 0.6,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``) as allowed or blocked.

    Returns one row per page with ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the reputation columns.
    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked when
    its host's ``upper_bound`` from ``compute_host_reputations`` is below ``min_good_share``.

    A null URL, or one without ``://``, has an empty host and path. A host without a reputation is allowed. Rows with
    a null or duplicate ID are classified like any other.
    """
    host, path = col("host"), col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, outcome)
    reputation_verdict = when(col("upper_bound") < min_good_share, "block").otherwise(
        "allow"
    )

    joined = join_lookup(
        pages.select("page_id", _host(), _path()), reputations, "host", "left"
    )
    verdict = coalesce(best_match["verdict"], reputation_verdict).alias("verdict")
    return joined.select(
        "page_id",
        host,
        path,
        best_match["rule"].alias("rule"),
        verdict,
        *reputations.columns[1:],
    )


def compute_host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute the reputation of every host in ``pages`` (``url``) and the labelled ``outcomes`` (``url``, ``good``).

    Returns ``host``, ``domain``, ``labelled_pages``, the posterior mean ``good_share``, and its one-sided
    ``lower_bound`` and ``upper_bound`` at ``confidence``. Null outcomes are treated as unlabelled, and outcomes are
    not deduplicated. If there are no labels, every share is 0.5.
    """

    def build_reputations() -> DataFrame:
        labels = outcomes.select(_host(), col("good").cast("boolean")).union(
            pages.select(_host(), lit(None))
        )
        counts = labels.groupBy("host").agg(
            count("good").alias("labelled"), count_if("good").alias("good")
        )
        hosts = materialize(
            counts.withColumns({**_domain_and_suffix(suffixes), "world": lit("")})
        )

        posterior = _sum_label_counts(hosts, "world").selectExpr(
            "world", "(good + 1) / (labelled + 2) AS share"
        )
        for parent, level in pairwise(_LEVELS):
            members = materialize(_sum_label_counts(hosts, parent, level))
            strength = estimate_prior_strength(members, parent)
            with_prior = join_lookup(
                members,
                posterior.select(parent, col("share").alias("prior")),
                parent,
                "inner",
            )
            weight = col("labelled") + strength
            share = (col("good") + strength * col("prior")) / weight
            posterior = materialize(
                with_prior.withColumns({"share": share, "weight": weight})
            )

        def credible_bound(probability: float) -> Column:
            def quantile(alpha: pa.Array, beta: pa.Array) -> pa.Array:
                return pa.array(
                    beta_quantile(alpha.to_numpy(), beta.to_numpy(), probability)
                )

            return arrow_udf(quantile, "double")(
                F.expr("weight * share"), F.expr("weight * (1 - share)")
            )

        bounds = credible_bound(1 - confidence).alias("lower_bound"), credible_bound(
            confidence
        ).alias("upper_bound")
        renames = {"labelled": "labelled_pages", "share": "good_share"}
        return posterior.select("host", "domain", *renames, *bounds).withColumnsRenamed(
            renames
        )

    return materialize_with_cleanup(build_reputations)


def estimate_prior_strength(members: DataFrame, parent_col: str) -> float:
    """Estimate prior strength, in pages, from member counts (``labelled``, ``good``) by the method of moments.

    In a beta-binomial model, the members' shares are overdispersed around their parent's. The excess variance is
    1 / (strength + 1) of what it would be if the labels within each member were perfectly correlated.
    """
    n = col("labelled").cast("double")
    good = col("good").cast("double")
    aggs = {
        "members": count("*"),
        "n": F.sum(n),
        "good": F.sum(good),
        "nn": F.sum(n * n),
        "gg": F.sum(good**2 / n),
    }
    parent_stats = (
        members.filter(n > 0)
        .groupBy(parent_col)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    eligible = parent_stats.filter("members > 1").withColumn(
        "variance", F.expr("good * (n - good) / n / (n - 1)")
    )
    excess, max_excess = eligible.selectExpr(
        "sum(gg - good * good / n - (members - 1) * variance)",
        "sum((n - nn / n - (members - 1)) * variance)",
    ).first()
    if max_excess is None or max_excess < 1e-9:
        return DEFAULT_PRIOR_PAGES
    return float(
        np.clip(max_excess / max(excess, 1e-9) - 1, MIN_PRIOR_PAGES, MAX_PRIOR_PAGES)
    )


def beta_quantile(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Approximate beta quantiles to about 1e-3 by numerically integrating the log-odds density over a grid."""
    a = np.maximum(a, 1e-3)[:, None]
    b = np.maximum(b, 1e-3)[:, None]
    scale = np.sqrt(1 / a + 1 / b + 1 / a**2 + 1 / b**2)
    edges = np.log(a / b) + scale * np.sinh(np.linspace(-6, 6, 385)) / 16
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    widths = np.diff(edges)
    log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * widths
    excess_mass = mass.cumsum(axis=1) - probability * mass.sum(axis=1, keepdims=True)
    cell = np.arange(len(a)), (excess_mass < 0).sum(axis=1)
    return (
        1
        + np.tanh(
            (edges[:, 1:][cell] - widths[cell] * excess_mass[cell] / mass[cell]) / 2
        )
    ) / 2


def _url_part(group: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), "://([^/?#]*)([^?#]*)", group
    )


def _host() -> Column:
    return translate(
        _url_part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ).alias("host")


def _path() -> Column:
    return _url_part(2).alias("path")


def _domain_and_suffix(suffixes: Collection[str]) -> dict[str, Column]:
    """Extract the registered domain and public suffix from ``host``, ignoring any username, port or trailing dot.

    An IP address is its own domain and has an empty suffix.
    """
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = hostname.rlike(r"\A(\[.*\]|[0-9.]+)\z")
    domain = when(is_ip_address, hostname)
    suffix = when(is_ip_address, "")
    for n_labels in sorted(
        {public_suffix.count(".") + 1 for public_suffix in suffixes}, reverse=True
    ):
        candidate_suffix, candidate_domain = (
            substring_index(hostname, ".", -n) for n in (n_labels, n_labels + 1)
        )
        is_public = candidate_suffix.isin(list(suffixes))
        domain = domain.when(is_public, candidate_domain)
        suffix = suffix.when(is_public, candidate_suffix)
    default_domain = substring_index(hostname, ".", -2)
    default_suffix = substring_index(hostname, ".", -1)
    return {
        "domain": domain.otherwise(default_domain),
        "suffix": suffix.otherwise(default_suffix),
    }


def _sum_label_counts(hosts: DataFrame, *levels: str) -> DataFrame:
    return hosts.groupBy(*levels).agg(
        F.sum("labelled").alias("labelled"), F.sum("good").alias("good")
    )
