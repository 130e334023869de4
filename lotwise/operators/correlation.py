"""Correlation and simple linear regression between each of several features and one target.

Missing values are handled by pairwise deletion: each feature uses the rows where both it and the target are finite.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from lotwise.functions.aggregates import mean, has_multiple_values
from lotwise.functions.bins import bin_edge
from lotwise.functions.numeric import all_finite, clamp, is_finite
from lotwise.functions.probability import correlation_p_value, t_critical
from lotwise.operators.ranks import rank_table, with_average_rank
from lotwise.operators.reshape import fill_missing_keys, unpivot_numeric, union_all
from lotwise.sources.scratch import materialize_from


def correlations(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the pair count `n` and Pearson's `r` per group and `feature`. `r` is null if either side is constant."""
    return _compute_moments(
        _stack_pairs(df, target, features, by), features, by
    ).select(*by, "feature", "n", _pearson_r().alias("r"))


def pearson_tests(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `correlations` with a two-sided `p_value`. Both `r` and `p_value` are null for fewer than three pairs."""
    return _with_p_value(
        _compute_moments(_stack_pairs(df, target, features, by), features, by), by
    )


def spearman_tests(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Like `pearson_tests`, but use Spearman's correlation. Values are ranked among valid pairs, averaging ties.

    Only the feature ranks are joined back to the rows. They are then summed per distinct target value, and the target
    is ranked on that aggregated table.
    """
    group_cols = [*by, "feature"]
    pairs = _stack_pairs(df, target, features, by)
    x_ranks = materialize_from(lambda: rank_table(pairs, "_x", group_cols))
    ranked = with_average_rank(pairs, "_x", "_x_rank", group_cols, x_ranks)
    y_ranks = rank_table(
        ranked, "_y", group_cols, extra=[F.sum("_x_rank").alias("_x_ranks")]
    )

    # Summing this term over the distinct values gives the sum of squared deviations from the mean rank, (n + 1) / 2.
    rank, ties = col("rank"), col("ties")
    var_term = ties * (rank - (ties + 1) / 2) * (rank + (ties - 1) / 2) / 4
    x_terms = x_ranks.select(
        *group_cols,
        when(rank.isNotNull(), ties).otherwise(0).alias("n"),
        var_term.alias("var_x"),
    )
    y_terms = y_ranks.select(
        *group_cols, var_term.alias("var_y"), (rank * col("_x_ranks")).alias("products")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n", "var_x", "var_y", "products")
    ]
    sums = union_all([x_terms, y_terms]).groupBy(*group_cols).agg(*sum_exprs)
    moments = sums.withColumn(
        "covariance", col("products") - col("n") * ((col("n") + 1) / 2) ** 2
    )
    return _with_p_value(_fill_missing_features(moments, features, by), by)


def trend_lines(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares line to the target per group and `feature`, returning `n`, `slope`, `intercept` and `r2`."""
    moments = _compute_moments(_stack_pairs(df, target, features, by), features, by)
    intercept = col("mean_y") - _slope() * col("mean_x")
    return moments.select(
        *by,
        "feature",
        "n",
        _slope().alias("slope"),
        intercept.alias("intercept"),
        (_pearson_r() * _pearson_r()).alias("r2"),
    )


def trend_bands(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    by: Sequence[str] = (),
    points: int = 100,
) -> DataFrame:
    """Return `fitted` trend values and their 95% confidence interval at evenly spaced `x` over each feature's range.

    The interval uses Student's t-distribution. Features that are constant or have fewer than three pairs are omitted.
    """
    n, var_x = col("n"), col("var_x")
    moments = _compute_moments(
        _stack_pairs(df, target, features, by), features, by
    ).where((n >= 3) & (var_x > 0))
    moments = moments.withColumn("_t", t_critical(n - 2))
    x = bin_edge(col("point"), col("min_x"), col("max_x"), points - 1)
    x_centered = x - col("mean_x")
    fitted = col("mean_y") + _slope() * x_centered
    residual_var = greatest(col("var_y") - _slope() * col("covariance"), lit(0.0))
    margin = col("_t") * sqrt(
        residual_var / (n - 2) * (1 + x_centered * x_centered / var_x)
    )
    return moments.withColumn(
        "point", explode(sequence(lit(0), lit(points - 1)))
    ).select(
        *by,
        "feature",
        "point",
        x.alias("x"),
        fitted.alias("fitted"),
        (fitted - margin).alias("ci_low"),
        (fitted + margin).alias("ci_high"),
    )


def _stack_pairs(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot to one (`_x`, `_y`) pair per input row and feature. Both are null unless both are finite."""
    unpivoted = unpivot_numeric(
        df.withColumn("_y", col(target).cast("double")),
        features,
        [*by, "_y"],
        "feature",
    )
    is_valid = all_finite(["value", "_y"])
    return unpivoted.select(
        *by,
        "feature",
        when(is_valid, col("value")).alias("_x"),
        when(is_valid, col("_y")).alias("_y"),
    )


def _compute_moments(
    pairs: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    def covariance(col1: str, col2: str) -> Column:
        return when(
            has_multiple_values(col1) & has_multiple_values(col2), covar_pop(col1, col2)
        ).otherwise(0.0)

    moments = pairs.groupBy(*by, "feature").agg(
        count("_x").alias("n"),
        F.min("_x").alias("min_x"),
        F.max("_x").alias("max_x"),
        mean("_x").alias("mean_x"),
        mean("_y").alias("mean_y"),
        covariance("_x", "_x").alias("var_x"),
        covariance("_y", "_y").alias("var_y"),
        covariance("_x", "_y").alias("covariance"),
    )
    return _fill_missing_features(moments, features, by)


def _fill_missing_features(
    moments: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return (
        moments if by else fill_missing_keys(moments, ["feature"], features, zero=["n"])
    )


def _with_p_value(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    corr_df = moments.select(
        *by, "feature", "n", when(col("n") >= 3, _pearson_r()).alias("r")
    )
    return corr_df.withColumn("p_value", correlation_p_value(col("r"), col("n")))


def _pearson_r() -> Column:
    std_product = sqrt(col("var_x") * col("var_y"))
    return when(
        is_finite(std_product), clamp(try_divide("covariance", std_product), -1.0, 1.0)
    )


def _slope() -> Column:
    return try_divide("covariance", "var_x")
