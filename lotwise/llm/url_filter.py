"""Allow or block URLs using explicit rules, falling back to host reputation.

A host's bad-page rate is modelled as a draw from a beta distribution around its registered domain's rate, the domain's
rate around its suffix's, and the suffix's around the global rate. The dispersion at each level is estimated from the
labels (empirical Bayes). Hosts with few labels are therefore shrunk toward related hosts, while hosts with many are
scored mostly on their own labels. Everything here runs as Spark SQL.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from lotwise.functions.probability import beta_quantile
from lotwise.llm.frames import to_working_frame, restore_columns
from lotwise.llm.text import url_host, url_path
from lotwise.operators.joins import join_summary, lookup_join
from lotwise.sources.scratch import materialize, release

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    *(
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
    ),
    *(
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "edu.au",
        "gov.au",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)

_LEVELS = ("suffix", "domain", "host")
# Prior strength as a pseudo-count of pages. The default applies when there are too few labels to estimate it.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1_000.0
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class UrlRule:
    """Applies `verdict` ("allow" or "block") to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.4,
    confidence: float = 0.95,
    url_column: str = "url",
    bad_column: str = "bad",
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, and the host's `bad_share` and `bad_share_bound`.

    The longest matching rule takes precedence; ties go to the longer host, then to "block". If no rule matches, a page
    is blocked when its host's bad-page rate exceeds `max_bad_share` at the given `confidence`. `labels` has one row
    per labelled page, with its URL and whether it was bad.

    URLs that are null or lack `://` get an empty host and path, and the empty host is scored like any other. Null
    labels are ignored and duplicates all count. With no labels, only rules can block. URL length is not limited.
    Empty input returns no rows. Output columns overwrite input columns of the same name; all others are preserved.
    """
    working_df = to_working_frame(
        pages, host=url_host(url_column), path=url_path(url_column)
    )
    labelled_df = labels.select(
        url_host(url_column).alias("host"), col(bad_column).cast("boolean").alias("bad")
    )
    observations_df = labelled_df.unionByName(
        working_df.select("host"), allowMissingColumns=True
    )
    reputation_df = compute_host_reputation(
        observations_df, confidence, suffixes
    ).select("host", "rows", "bad_share", "bad_share_bound")

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    scored_df = lookup_join(working_df, reputation_df, ["host"], rows_column="rows")
    scored_df = scored_df.withColumn(
        "fit", coalesce(*rule_matches, lit(None).cast("array<string>"))
    )
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    scored_df = scored_df.withColumns(
        {"rule": col("fit")[0], "verdict": coalesce(col("fit")[1], reputation_verdict)}
    )
    return restore_columns(
        scored_df,
        pages,
        "host",
        "path",
        "rule",
        "verdict",
        "bad_share",
        "bad_share_bound",
    )


def compute_host_reputation(
    observations_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per `host` from pages whose `bad` label is true, false or null (unlabelled).

    Each row has the host's suffix and domain, page counts (`rows`, `labelled`, `bad`), posterior `alpha` and `beta`,
    posterior mean `bad_share`, and `bad_share_bound`, which the true rate exceeds with probability `confidence`.
    """
    counts = [
        count("*").alias("rows"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    ]
    level_df = (
        observations_df.groupBy("host")
        .agg(*counts)
        .withColumns(_parse_domain_and_suffix(col("host"), suffixes))
    )

    # Bottom-up pass: roll counts up to each parent, discounted so that one large host cannot dominate its siblings.
    levels, materialized_dfs = [], []
    for depth in reversed(range(len(_LEVELS))):
        parent_keys = list(_LEVELS[:depth])
        level_df = materialize(level_df)
        materialized_dfs.append(level_df)
        strength = _estimate_prior_strength(level_df, parent_keys)
        discount = (strength + 1) / (strength + greatest("labelled", lit(1)))
        discounted_df = level_df.withColumns(
            {"told": discount * col("labelled"), "told_bad": discount * col("bad")}
        )
        levels.append((parent_keys, discounted_df, strength))
        level_df = discounted_df.groupBy(*parent_keys).agg(
            F.sum("told").alias("labelled"), F.sum("told_bad").alias("bad")
        )

    # Top-down pass: a node's prior is its parent's posterior minus its own contribution, widened by the level's dispersion.
    good_count = col("labelled") - col("bad")
    posterior_df = level_df.select(
        (col("bad") + 1).alias("alpha"), (good_count + 1).alias("beta")
    )
    for parent_keys, discounted_df, strength in reversed(levels):
        alpha = col("alpha") - col("told_bad")
        beta = col("beta") - (col("told") - col("told_bad"))
        prior_scale = strength / (strength + alpha + beta + 1)
        posterior_df = join_summary(
            discounted_df,
            posterior_df.select(*parent_keys, "alpha", "beta"),
            parent_keys,
        )
        posterior_df = posterior_df.withColumns(
            {
                "alpha": prior_scale * alpha + col("bad"),
                "beta": prior_scale * beta + good_count,
            }
        )

    alpha, beta = col("alpha"), col("beta")
    estimates = {
        "bad_share": alpha / (alpha + beta),
        "bad_share_bound": beta_quantile(1 - confidence, alpha, beta),
    }
    reputation_df = materialize(
        posterior_df.select(
            *_LEVELS, "rows", "labelled", "bad", "alpha", "beta"
        ).withColumns(estimates)
    )
    release(*materialized_dfs)
    return reputation_df


def _parse_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> dict[str, Column]:
    """Extract a host's suffix and registered domain, ignoring user info and port. An IP address is its own domain."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(\d+(\.\d+){3}$|\[)")
    last_labels = {n: substring_index(hostname, ".", -n) for n in (1, 2, 3)}
    has_two_label_suffix = last_labels[2].isin(list(suffixes))
    return {
        "suffix": when(is_ip_address, "")
        .when(has_two_label_suffix, last_labels[2])
        .otherwise(last_labels[1]),
        "domain": when(is_ip_address, hostname)
        .when(has_two_label_suffix, last_labels[3])
        .otherwise(last_labels[2]),
    }


def _estimate_prior_strength(nodes_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength of the beta prior, in pages, from the overdispersion among sibling nodes.

    Uses the method of moments. Sampling variance is estimated per node so that one large host does not dominate it.
    """
    n = col("labelled").cast("double")
    bad_share = col("bad") / n
    variance = bad_share * (1 - bad_share) * n / (n - 1)

    def sum_minus_weighted_mean(value: Column) -> Column:
        return F.sum(value) - F.sum(n * value) / F.sum(n)

    between_sum_squares = F.sum(n * bad_share * bad_share) - F.pow(
        F.sum(n * bad_share), 2
    ) / F.sum(n)
    sibling_groups = nodes_df.where(n >= 2).groupBy(*parent_keys)
    moments_df = sibling_groups.agg(
        count("*").alias("nodes"),
        (between_sum_squares - sum_minus_weighted_mean(variance)).alias("excess"),
        sum_minus_weighted_mean(n * variance).alias("chance"),
    )
    excess_variance, sampling_variance = (
        moments_df.where(col("nodes") > 1).agg(F.sum("excess"), F.sum("chance")).first()
    )
    if excess_variance is None:
        return _DEFAULT_STRENGTH
    return (
        min(max(sampling_variance / excess_variance, _MIN_STRENGTH), _MAX_STRENGTH)
        if excess_variance > 0
        else _MAX_STRENGTH
    )
