"""Group means, t-tests and ANOVA, each computed from a single pass over the rows with partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, try_divide

from lotwise.functions.aggregates import mean, sample_stddev
from lotwise.functions.numeric import is_finite
from lotwise.functions.probability import Z_95, f_test_p_value, t_test_p_value
from lotwise.operators.joins import join_summary
from lotwise.sources.scratch import materialize

ALPHA = 0.05


def group_means(
    df: DataFrame, column: str, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Summarize the finite values of `column` per group.

    Returns `n`, `mean`, `std`, the 95% confidence interval (`ci_low`, `ci_high`) and any `extra` aggregates. The
    standard deviation and confidence interval are null for a group with a single value.
    """
    value = col(column).cast("double")
    moments = [
        count("*").alias("n"),
        mean(value).alias("mean"),
        sample_stddev(value).alias("std"),
    ]
    margin = Z_95 * col("std") / sqrt("n")
    groups = df.where(is_finite(column)).groupBy(*by).agg(*moments, *extra)
    return groups.withColumns(
        {"ci_low": col("mean") - margin, "ci_high": col("mean") + margin}
    )


def t_tests(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    baseline: DataFrame | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a one-sample t-test of each group's mean against `overall_mean`.

    Returns the `group_means` columns plus `t`, a two-sided `p_value` and `significant`. `overall_mean` is read from
    the single-row `baseline` if given, and otherwise computed across all groups. A group with a single value or
    zero variance has a null `t` and is not significant.
    """
    groups = group_means(df, column, by)
    groups = (
        _with_overall_mean(groups)
        if baseline is None
        else join_summary(groups, baseline)
    )
    return (
        groups.withColumn(
            "t", try_divide(col("mean") - col("overall_mean"), col("std") / sqrt("n"))
        )
        .withColumn("p_value", t_test_p_value(col("t"), col("n") - 1))
        .withColumn("significant", coalesce(col("p_value") < alpha, lit(False)))
    )


def anova(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Run a one-way ANOVA and return one row: `n_groups`, `n`, `ss_between`, `ss_within`, `f` and `p_value`.

    `f` and `p_value` are null if there are fewer than two groups or the within-group variance is zero.
    """
    n = col("n")
    mean_diff = col("mean") - col("overall_mean")
    totals = _with_overall_mean(group_means(df, column, by)).agg(
        count("*").cast("int").alias("n_groups"),
        F.sum(n).alias("n"),
        F.sum(n * mean_diff * mean_diff).alias("ss_between"),
        F.sum((n - 1) * col("std") * col("std")).alias("ss_within"),
    )
    dof_between = col("n_groups") - 1
    dof_within = n - col("n_groups")
    f_stat = try_divide(
        try_divide("ss_between", dof_between), try_divide("ss_within", dof_within)
    )
    return (
        totals.fillna(0)
        .withColumn("f", f_stat)
        .withColumn("p_value", f_test_p_value(col("f"), dof_between, dof_within))
    )


def _with_overall_mean(groups: DataFrame) -> DataFrame:
    groups = materialize(groups)
    return join_summary(
        groups,
        groups.agg((F.sum(col("n") * col("mean")) / F.sum("n")).alias("overall_mean")),
    )
