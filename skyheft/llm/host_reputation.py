"""URL filtering with manual rules and empirical-Bayes host reputation, using only DataFrame functions.

Each host's bad-page rate has a beta prior centred on the rate of its registered domain. Likewise, a
domain's prior is centred on its suffix, and a suffix's on the whole crawl. The prior strength at each
level is estimated from the labelled pages. Hosts with few labels are therefore shrunk towards their
parent's rate, while hosts with many are scored mostly on their own labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    cosh,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_extract,
    regexp_replace,
    sequence,
    sinh,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
)

from skyheft.llm.expressions import ascii_lower, let, sanitized_text, with_lookup
from skyheft.llm.labels import get_consistent_labels
from skyheft.operators.joins import broadcast_if_small
from skyheft.sources.scratch import materialize

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Maps each level of the hierarchy to its ancestors, in bottom-up order.
_ANCESTOR_LEVELS = {"site": ["domain", "suffix"], "domain": ["suffix"], "suffix": []}
_PRIOR_STRENGTH_RANGE = (1.0, 1000.0)
_DEFAULT_PRIOR_STRENGTH = 10.0
_GRID_STEP, _GRID_POINTS = 0.05, 200


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds ``max_bad_share`` with probability ``credibility``."""

    max_bad_share: float = 0.3
    credibility: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``. Both are empty if ``url`` is null or lacks ``://``."""
    host, path = (
        regexp_extract(sanitized_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) using ``labels`` (``page_id``, ``label``; 0 is bad).

    Adds ``host``, ``path``, ``rule``, ``verdict``, and the host's posterior mean ``bad_share`` and lower credible
    bound ``bad_share_bound``. The longest matching rule sets the verdict, with ties going to ``block``. If no
    rule matches, the bound is used. Pages without a host have no reputation and are allowed. With no
    labels, only rules can block. Duplicate rows each get a verdict but count once towards reputation.
    """
    parsed = with_url_parts(pages)
    reputation = broadcast_if_small(
        materialize(compute_host_reputation(pages, labels, settings), "reputation")
    )
    scored = with_lookup(
        parsed,
        _extract_site(col("host")),
        reputation,
        "site",
        ["bad_share", "bad_share_bound"],
    )
    rule = _longest_matching_rule(rules)
    reputation_verdict = when(
        col("bad_share_bound") > settings.max_bad_share, "block"
    ).otherwise("allow")
    return scored.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def compute_host_reputation(
    pages: DataFrame,
    labels: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return ``domain``, ``suffix``, label counts and the posterior for each ``site`` (host without user or port)."""
    sites = (
        with_url_parts(pages)
        .select("page_id", _extract_site(col("host")).alias("site"))
        .filter("site != ''")
        .distinct()
    )
    outcomes = sites.join(get_consistent_labels(labels, "page_id"), "page_id", "left")
    counts = outcomes.groupBy("site").agg(
        count("label").alias("pages"), count_if(col("label") == 0).alias("bad")
    )
    level_counts = _with_ancestors(counts, settings.two_label_suffixes)

    levels = []
    for level, ancestors in _ANCESTOR_LEVELS.items():
        level_counts = materialize(level_counts, f"{level}-counts")
        prior_strength = _estimate_prior_strength(level_counts, ancestors)
        levels.append((level, ancestors, level_counts, prior_strength))
        # Pages within one child are correlated, so limit the effective sample size it contributes to its parent.
        discount = (prior_strength + 1) / (prior_strength + greatest("pages", lit(1)))
        level_counts = level_counts.groupBy(*ancestors).agg(
            F.sum(discount * col("pages")).alias("pages"),
            F.sum(discount * col("bad")).alias("bad"),
        )

    totals = level_counts.fillna(0).first()
    priors = None
    for level, ancestors, level_counts, prior_strength in reversed(levels):
        if ancestors:
            level_counts = level_counts.join(priors, ancestors[0])
        else:
            level_counts = level_counts.withColumn(
                "prior", lit((totals.bad + settings.max_bad_share) / (totals.pages + 1))
            )
        alpha = prior_strength * col("prior") + col("bad")
        beta = prior_strength * (1 - col("prior")) + col("pages") - col("bad")
        posterior = level_counts.withColumn("bad_share", alpha / (alpha + beta))
        priors = posterior.select(level, col("bad_share").alias("prior"))
    bound = beta_quantile(alpha, beta, 1 - settings.credibility)
    return posterior.select(
        "site",
        "domain",
        "suffix",
        "pages",
        "bad",
        "bad_share",
        bound.alias("bad_share_bound"),
    )


def _extract_site(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_ancestors(sites: DataFrame, two_label_suffixes: Sequence[str]) -> DataFrame:
    site = col("site")
    last_label, last_two, last_three = (
        substring_index(site, ".", -n_labels) for n_labels in (1, 2, 3)
    )
    is_ip_address = site.rlike(r"^(\[.*\]|[0-9.]+)$")
    has_two_label_suffix = last_two.isin(list(two_label_suffixes))
    return sites.withColumns(
        {
            "domain": when(is_ip_address, site)
            .when(has_two_label_suffix, last_three)
            .otherwise(last_two),
            "suffix": when(is_ip_address, "")
            .when(has_two_label_suffix, last_two)
            .otherwise(last_label),
        }
    )


def _estimate_prior_strength(
    child_counts: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, by the beta-binomial method of moments.

    The greater the overdispersion among a parent's children, the weaker the prior.
    """
    by_parent = child_counts.filter("pages > 0").groupBy(*parent_cols)
    moments = by_parent.agg(
        expr("count(*) - 1").alias("freedom"),
        expr("sum(bad) / sum(pages) * (1 - sum(bad) / sum(pages))").alias("variance"),
        expr("sum(bad / pages * bad) - sum(bad) / sum(pages) * sum(bad)").alias(
            "spread"
        ),
        expr("sum(pages) - sum(pow(pages, 2)) / sum(pages)").alias("weight"),
    )
    sum_exprs = [
        "sum(spread - variance * freedom)",
        "sum(variance * (weight - freedom))",
    ]
    excess_var, max_excess_var = (
        moments.filter("freedom > 0").selectExpr(*sum_exprs).first()
    )
    if not max_excess_var or max_excess_var < 1e-9:
        return _DEFAULT_PRIOR_STRENGTH
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    return (
        max_strength
        if excess_var <= 0
        else min(max(max_excess_var / excess_var - 1, min_strength), max_strength)
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a quantile of the beta distribution to about three digits.

    The density is integrated numerically in log-odds space, on a grid that is fine at the mode and coarse in the tails.
    """

    def compute_quantile(shape: Column) -> Column:
        a, b = shape["a"], shape["b"]
        mode = log(a / b)
        scale = least(lit(1.0), sqrt(1 / a + 1 / b))

        def to_logit(point: Column) -> Column:
            return mode + scale * sinh(point * _GRID_STEP)

        def log_density(logit: Column) -> Column:
            return a * logit - (a + b) * (
                greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
            )

        masses = transform(
            sequence(lit(-_GRID_POINTS), lit(_GRID_POINTS)),
            lambda point: exp(log_density(to_logit(point)) - log_density(mode))
            * cosh(point * _GRID_STEP),
        )
        grid_position = let(
            masses,
            lambda cell_masses: _quantile_grid_position(cell_masses, probability),
        )
        return 1 / (1 + exp(-to_logit(grid_position - _GRID_POINTS - 0.5)))

    a, b = (greatest(shape, lit(1e-9)) for shape in (alpha, beta))
    return let(struct(a.alias("a"), b.alias("b")), compute_quantile)


def _quantile_grid_position(masses: Column, probability: float) -> Column:
    """Return the fractional grid position at which the normalized cumulative mass reaches ``probability``."""

    def accumulate(acc: Column, mass: Column) -> Column:
        fraction = (
            when(acc["missing"] <= 0, 0.0)
            .when(acc["missing"] < mass, acc["missing"] / mass)
            .otherwise(1.0)
        )
        return struct(
            (acc["missing"] - mass).alias("missing"),
            (acc["cells"] + fraction).alias("cells"),
        )

    total = aggregate(masses, lit(0.0), lambda acc, mass: acc + mass)
    return aggregate(
        masses,
        struct((probability * total).alias("missing"), lit(0.0).alias("cells")),
        accumulate,
    )["cells"]
