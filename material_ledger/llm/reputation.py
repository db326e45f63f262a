"""Filter URLs using allow/block rules and empirical Bayes host reputation.

A host's bad-page rate is modelled as a draw from a beta distribution centred on the rate of its
registered domain. The domain's rate is centred on its suffix's, and the suffix's on the global
rate. The concentration at each level is estimated from the data. Counts are aggregated up the three
levels and priors are propagated back down, so a host with few labelled pages shrinks towards
related hosts, while one with many is dominated by its own data. Only native Spark is used.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from material_ledger.llm import public_suffixes, urls
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import materialize

# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

_LEVELS = ("site", "domain", "suffix", "web")


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host when its bad-page rate exceeds ``max_bad_share`` at the given ``confidence``.

    ``suffix_rules`` is passed to ``public_suffixes.with_domains`` and defaults to the common rules.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffix_rules: DataFrame | None = None


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[urls.Rule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and reputation per input row.

    The longest matching rule decides the verdict, with the policy as the fallback. ``outcomes``
    holds the ``url`` and ``is_bad`` flag of labelled pages; null outcomes are ignored and duplicates
    are counted each time. A host without outcomes gets its prior. A URL that is null or lacks
    ``://`` has an empty host and path and contributes no evidence. URLs may be any length, other
    columns are ignored, and empty input returns no rows.
    """
    parsed_urls = pages.select(
        "page_id",
        urls.extract_host("url").alias("host"),
        urls.extract_path("url").alias("path"),
    ).withColumn("site", urls.normalize_host("host"))
    reputations = compute_host_reputation(outcomes, pages, policy).select(
        "site", "bad_share", "lower_bound"
    )
    matched_rule = urls.match_longest_rule(F.col("host"), F.col("path"), rules)
    reputation_verdict = F.when(
        F.col("lower_bound") > policy.max_bad_share, "block"
    ).otherwise("allow")
    return (
        Lookup.of(reputations, "site")
        .onto(parsed_urls, F.struct("page_id", "path"))
        .select(
            "page_id",
            "host",
            "path",
            matched_rule["rule"].alias("rule"),
            F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
            "bad_share",
            "lower_bound",
        )
    )


def compute_host_reputation(
    outcomes: DataFrame, pages: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute the posterior for every normalized host (``site``) in ``outcomes`` or ``pages``.

    Each row also has the ``domain``, ``suffix``, ``labelled`` and ``bad`` page counts, posterior
    parameters ``alpha`` and ``beta``, posterior mean ``bad_share``, and its ``lower_bound``.
    """
    all_urls = outcomes.select("url", F.col("is_bad").cast("boolean")).unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    site_counts = materialize(
        all_urls.select(
            urls.normalize_host(urls.extract_host("url")).alias("site"), "is_bad"
        )
        .selectExpr("site", "if(site = '', NULL, is_bad) AS is_bad")
        .groupBy("site")
        .agg(F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad"))
    )
    hierarchy = public_suffixes.with_domains(
        site_counts, policy.suffix_rules
    ).withColumn("web", F.lit(0))
    posteriors = _posteriors(hierarchy, _LEVELS).drop("web")
    return posteriors.withColumns(
        {
            "bad_share": F.expr("alpha / (alpha + beta)"),
            "lower_bound": beta_lower_bound(
                F.col("alpha"), F.col("beta"), policy.confidence
            ),
        }
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution at the given confidence.

    Uses Paulson's approximation: the cube roots of the two underlying gamma variables are nearly
    normal. Accurate to 0.01 for shape parameters of at least 0.5; returns 0 for a tiny ``alpha``.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("the confidence must be from 0.5 to below 1")
    z = NormalDist().inv_cdf(confidence)
    # The approximation fails for a tiny beta. Clamping it is conservative, as it lowers the bound.
    beta = F.greatest(beta, F.lit(0.15))
    var_a = 1 / (9 * F.greatest(alpha, F.lit(1e-9)))
    var_b = 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a**2 - z**2 * var_a
    root = margin / (mean_a * mean_b + z * F.sqrt(margin * var_b + mean_b**2 * var_a))
    odds = root**3 * alpha / beta
    return F.when((mean_a > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial concentration ``alpha + beta`` from variance among siblings.

    The value is derived from the intraclass correlation, estimated by ANOVA pooled across
    parent groups.
    """
    group_stats = (
        nodes.where("labelled > 0")
        .groupBy(parent)
        .agg(
            F.expr("count(*) - 1 AS between_freedom"),
            F.expr("sum(greatest(labelled - 1, 0)) AS within_freedom"),
            F.expr(
                "sum(bad / labelled * bad) - pow(sum(bad), 2) / sum(labelled) AS between"
            ),
            F.expr("sum(bad - bad / labelled * bad) AS within"),
            F.expr("sum(labelled) - sum(pow(labelled, 2)) / sum(labelled) AS size"),
        )
        .drop(parent)
    )
    dof_between, dof_within, ss_between, ss_within, effective_size = (
        group_stats.groupBy().sum().first()
    )
    if not dof_between or not dof_within:
        return DEFAULT_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 0
        else MAX_STRENGTH
    )


def _posteriors(nodes: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Add posterior ``alpha`` and ``beta`` to the lowest-level nodes, given their counts."""
    if len(levels) == 1:
        return nodes.selectExpr(
            "*", "bad + 0.5D AS alpha", "labelled - bad + 0.5D AS beta"
        )
    nodes, parent = materialize(nodes), levels[1]
    strength = prior_strength(nodes, parent)

    # Downweight the counts: a node is a single draw from its parent, however many pages it has.
    damping = strength / (strength + F.col("labelled"))
    effective_total = F.col("labelled") * damping
    effective_bad = F.col("bad") * damping
    parents = nodes.groupBy(*levels[1:]).agg(
        F.sum(effective_total).alias("labelled"), F.sum(effective_bad).alias("bad")
    )
    parent_posteriors = Lookup.of(
        _posteriors(parents, levels[1:]).select(parent, "alpha", "beta"), parent
    )

    # The prior is the parent's leave-one-out posterior, widened by the variance among siblings.
    loo_total = F.expr("alpha + beta") - effective_total
    loo_bad = F.col("alpha") - effective_bad
    prior_scale = strength / (strength + loo_total + 1)
    return parent_posteriors.onto(nodes, levels[0]).withColumns(
        {
            "alpha": loo_bad * prior_scale + F.col("bad"),
            "beta": (loo_total - loo_bad) * prior_scale + F.expr("labelled - bad"),
        }
    )
