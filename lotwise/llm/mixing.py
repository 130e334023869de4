"""Sample documents with soft domain memberships so that per-domain token totals match target weights.

A document with t tokens, posterior p(d) and sampling rate r adds t * p(d) * r to the expected total of domain d. The
rates minimise the squared residuals of those totals, each normalised by the domain's available tokens. They are fitted
by projected gradient descent: each step runs one aggregation over the documents and updates every rate by the dot
product of the document's posteriors and a small vector. The fitted state is therefore a list of these vectors, with no
per-document state. Everything here runs as Spark SQL.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from lotwise.llm.frames import to_working_frame, restore_columns
from lotwise.sources.scratch import materialize, release

# Scale down the default budget, because documents in the scarcest domain partly belong to other domains.
_HEADROOM = 0.95
# Each line search tries the unit step, which never increases the loss, and these multiples of the last step size.
_STEP_MULTIPLIERS = (0.25, 1, 4)
_STEPS_PER_TABLE = 5
# Infeasible targets never reach zero loss, so stop once the relative improvement falls below this threshold.
_MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates: the shared initial rate, the gradient steps and the resulting token totals."""

    targets: dict[str, float]
    expected: dict[str, float]
    start: float
    steps: list[list[float]]
    max_rate: float

    def rate(self, posteriors: Column) -> Column:
        """Return the expected number of copies of a document with these posteriors."""
        return _descend(
            lit(self.start),
            _get_domain_posteriors(posteriors, self.targets),
            self.steps,
            self.max_rate,
        )


def mix_domains(
    docs: DataFrame,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 1.0,
    seed: int = 42,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each document's sampling `rate` and sampled `copies` count to a DataFrame with `n_tokens` and `posteriors`.

    See `fit_mixture` for the rates. The copy count is the integer part of the rate, plus one if a hash of the id and
    `seed` falls below the fractional part. Sampling is therefore deterministic across task retries, and rows with the
    same id, including null, get the same random value.
    Empty input returns no rows. Added columns overwrite input columns of the same name; all others pass through.
    """
    working_df = materialize(
        to_working_frame(
            docs, id=id_column, n_tokens="n_tokens", posteriors="posteriors"
        ),
        bulky=True,
    )
    mixture = fit_mixture(working_df, weights, token_budget, max_rate)
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / 2.0**53
    rates_df = working_df.withColumn("rate", mixture.rate(col("posteriors")))
    return restore_columns(
        rates_df, docs, "rate", copies=ceil(col("rate") - uniform_draw).cast("int")
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    copies = posexplode(array_repeat(lit(True), col("copies"))).alias("copy", "filler")
    return restore_columns(
        to_working_frame(df, copies="copies").select("*", copies), df, "copy"
    )


def fit_mixture(
    docs: DataFrame,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] until every domain is within `tolerance * token_budget` of its target.

    `weights` splits `token_budget` across domains. The budget defaults to 95% of what the scarcest domain allows.
    Domains with no tokens are dropped and their weight is redistributed; if none remain, every rate is
    `min(1, max_rate)`. Infeasible targets are approximated as closely as possible; see `Mixture.expected` for the
    resulting totals. Null or missing token counts and posteriors count as zero, and duplicate rows are all counted.
    """
    if min(weights.values(), default=0) < 0 or not 0 < max_rate < math.inf:
        raise ValueError(
            "Weights must not be negative, and the largest rate must be positive and finite"
        )
    tokens = col("n_tokens").cast("double")
    token_sums = [
        F.sum(tokens * posterior)
        for posterior in _get_domain_posteriors(col("posteriors"), weights)
    ]
    available = {
        domain: total
        for domain, total in zip(weights, docs.agg(count("*"), *token_sums).first()[1:])
        if total
    }
    total_weight = sum(weights[domain] for domain in available)
    if not total_weight:
        return Mixture({}, {}, min(1.0, max_rate), [], max_rate)
    if token_budget is None:
        min_tokens_per_weight = min(
            total / weights[domain]
            for domain, total in available.items()
            if weights[domain]
        )
        token_budget = _HEADROOM * max_rate * total_weight * min_tokens_per_weight
    targets = {
        domain: token_budget * weights[domain] / total_weight for domain in available
    }

    def residuals(totals: Sequence[float]) -> list[float]:
        return [total - target for total, target in zip(totals, targets.values())]

    def loss(totals: Sequence[float]) -> float:
        return sum(
            residual * residual / total
            for residual, total in zip(residuals(totals), available.values())
        )

    initial_rate = min(token_budget / sum(available.values()), float(max_rate))
    posterior_columns = [f"share_{i}" for i in range(len(targets))]
    checkpoint_df = docs.select(
        tokens, lit(initial_rate), *_get_domain_posteriors(col("posteriors"), targets)
    ).toDF("tokens", "rate", *posterior_columns)
    posteriors = [col(name) for name in posterior_columns]
    totals, steps, checkpoint_step, step_size = (
        [initial_rate * total for total in available.values()],
        [],
        0,
        1.0,
    )
    while max(map(abs, residuals(totals))) > tolerance * token_budget:
        rates_df = checkpoint_df.withColumn(
            "rate", _descend(col("rate"), posteriors, steps[checkpoint_step:], max_rate)
        )
        if len(steps) - checkpoint_step == _STEPS_PER_TABLE:
            rates_df = materialize(rates_df)
            checkpoint_step = len(steps)
            release(checkpoint_df)
            checkpoint_df = rates_df
        gradient = [
            residual / total
            for residual, total in zip(residuals(totals), available.values())
        ]
        step_sizes = sorted(
            {
                1.0,
                *(max(step_size * multiplier, 1.0) for multiplier in _STEP_MULTIPLIERS),
            }
        )
        trial_steps = [
            [step_size * slope for slope in gradient] for step_size in step_sizes
        ]
        trial_totals = _evaluate_trial_steps(
            rates_df, posteriors, trial_steps, max_rate
        )
        best_totals, step, step_size = min(
            zip(trial_totals, trial_steps, step_sizes), key=lambda trial: loss(trial[0])
        )
        if loss(best_totals) > (1 - _MIN_IMPROVEMENT) * loss(totals):
            break
        totals = best_totals
        steps.append(step)
    release(checkpoint_df)
    return Mixture(targets, dict(zip(targets, totals)), initial_rate, steps, max_rate)


def _get_domain_posteriors(
    posteriors: Column, domains: Sequence[str] | Mapping[str, float]
) -> list[Column]:
    return [
        coalesce(try_element_at(posteriors, lit(domain)), lit(0.0))
        for domain in domains
    ]


def _apply_gradient_step(
    rate: Column,
    posteriors: Sequence[Column],
    step: Sequence[float] | Column,
    max_rate: float,
) -> Column:
    """Apply one gradient step and clip the rate to [0, `max_rate`]."""
    updated_rate = rate - sum(
        posterior * step[i] for i, posterior in enumerate(posteriors)
    )
    return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))


def _descend(
    rate: Column,
    posteriors: Sequence[Column],
    steps: Sequence[Sequence[float]],
    max_rate: float,
) -> Column:
    if not steps:
        return rate
    return aggregate(
        lit(list(steps)),
        rate,
        lambda acc, step: _apply_gradient_step(acc, posteriors, step, max_rate),
    )


def _evaluate_trial_steps(
    rates_df: DataFrame,
    posteriors: Sequence[Column],
    trial_steps: Sequence[Sequence[float]],
    max_rate: float,
) -> list[Sequence[float]]:
    """Compute the per-domain token totals for every trial step in a single pass."""
    rates = [
        _apply_gradient_step(col("rate"), posteriors, step, max_rate)
        for step in trial_steps
    ]
    token_sums = rates_df.agg(
        *(
            F.sum(col("tokens") * rate * posterior)
            for rate in rates
            for posterior in posteriors
        )
    ).first()
    return [
        token_sums[start : start + len(posteriors)]
        for start in range(0, len(token_sums), len(posteriors))
    ]
