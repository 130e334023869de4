"""Tail probabilities and quantiles for significance tests and confidence bounds.

Spark SQL has no t, F, beta or binomial distribution, but all four can be derived from the incomplete beta function in
the bundled Apache Commons Math. Calls use reflection, so these functions are intended for aggregated rows.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    isnotnull,
    lit,
    log1p,
    sequence,
    transform,
    try_divide,
    try_reflect,
    when,
)

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def beta_cdf(x: Column, a: Column, b: Column) -> Column:
    """Return the beta CDF at `x` for shape parameters `a` and `b`, or null if any argument is null."""
    return _call_special_function("Beta", "regularizedBeta", x, a, b)


def beta_quantile(probability: float, a: Column, b: Column, bits: int = 20) -> Column:
    """Return the inverse beta CDF at `probability`, to `bits` binary places."""
    return _bisect(lambda x: beta_cdf(x, a, b) < probability, bits)


def binomial_cdf(k: Column, n: Column, probability: float) -> Column:
    """Return the exact probability of at most `k` successes in `n` trials."""
    return when(k >= n, 1.0).otherwise(beta_cdf(lit(1 - probability), n - k, k + 1))


def f_test_p_value(f: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the upper-tail p-value of the F statistic `f`, or null if any argument is null."""
    between = dof_between.cast("double")
    within = dof_within.cast("double")
    odds = try_divide(between * f, within)
    direct = beta_cdf(try_divide(lit(1.0), 1 + odds), within / 2, between / 2)
    # With very large degrees of freedom the direct argument rounds to 1. Two alternative forms preserve precision: the
    # complement near the center, and a gamma approximation with O(odds^2) error in the tail.
    complement = 1 - beta_cdf(try_divide(odds, 1 + odds), between / 2, within / 2)
    tail = _call_special_function(
        "Gamma",
        "regularizedGammaQ",
        between / 2,
        (within + between / 2 - 1) / 2 * log1p(odds),
    )
    return (
        when(between * (f - 1) < 2, complement)
        .when(odds < 1e-5, tail)
        .otherwise(direct)
    )


def t_test_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of the Student's t statistic `t`."""
    return f_test_p_value(t * t, lit(1), dof)


def t_critical(dof: Column, confidence: float = 0.95) -> Column:
    """Return the two-sided Student's t critical value, or null for less than one degree of freedom."""
    scaled_t = _bisect(
        lambda x: t_test_p_value(x / (1 - x), dof) > 1 - confidence, bits=48
    )
    return when(dof >= 1, 1 / (1 - scaled_t) - 1)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of correlation `r` over `n` pairs: 0 if it is perfect, null if `n` < 3."""
    f = try_divide(r * r * (n - 2), 1 - r * r)
    return when(
        n >= 3, when(F.abs(r) >= 1, 0.0).otherwise(f_test_p_value(f, lit(1), n - 2))
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    value = try_reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *double_args,
    )
    return when(isnotnull(sum(double_args)), value.cast("double"))


def _bisect(is_too_small: Callable[[Column], Column], bits: int) -> Column:
    """Use bisection to find the point in (0, 1) where `is_too_small` becomes false."""
    steps = transform(
        sequence(lit(2), lit(bits)), lambda exponent: F.pow(lit(0.5), exponent)
    )
    return aggregate(
        steps,
        lit(0.5),
        lambda x, step: x + step * (2 * is_too_small(x).cast("int") - 1),
    )
