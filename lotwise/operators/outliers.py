"""Outlier detection and trimming using interquartile range (IQR) fences and quantile bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from lotwise.functions.numeric import is_finite
from lotwise.operators.joins import join_summary
from lotwise.operators.quantiles import quantiles
from lotwise.operators.sketches import approx_quantiles
from lotwise.sources.scratch import materialize

IQR_MULTIPLIER = 1.5


def compute_iqr_fences(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return `n`, `q1`, `median`, `q3` and the fences `multiplier` IQRs below `q1` and above `q3`, per group."""
    q1, q3 = col("q1"), col("q3")
    quartiles = quantiles(df, column, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    return quartiles.withColumns(
        {
            "lower_fence": q1 - multiplier * (q3 - q1),
            "upper_fence": q3 + multiplier * (q3 - q1),
        }
    )


def find_iqr_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows whose finite value is strictly outside the group's fences, adding both fences and the `side`."""
    fences = compute_iqr_fences(df, column, by, multiplier).select(
        *by, "lower_fence", "upper_fence"
    )
    value = col(column)
    side = when(value < col("lower_fence"), "low").when(
        value > col("upper_fence"), "high"
    )
    return (
        join_summary(df.where(is_finite(column)), fences, by)
        .withColumn("side", side)
        .where(isnotnull("side"))
    )


def box_plot_stats(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return box plot statistics per group: quartiles, whiskers (min and max within the fences) and outlier count."""
    is_inlier = col(column).between(col("lower_fence"), col("upper_fence"))
    inlier_value = when(is_inlier, col(column).cast("double"))
    joined = join_summary(
        df.where(is_finite(column)).select(*by, column),
        compute_iqr_fences(df, column, by, multiplier),
        by,
    )
    return joined.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        count_if(~is_inlier).alias("n_outliers"),
    )


def compute_trim_bounds(
    df: DataFrame,
    column: str,
    lower: float,
    upper: float,
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Return each group's `lower` and `upper` quantiles as `low` and `high`."""
    levels = {"low": lower, "high": upper}
    if exact:
        return quantiles(df, column, levels, by).drop("n")
    # Approximate quantiles are nondeterministic, so materialize them before any downstream use.
    return materialize(approx_quantiles(df, column, levels, by).drop("n"))


def trim(
    df: DataFrame, column: str, bounds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows with `low` < value <= `high`, adding their group's bounds from `compute_trim_bounds`."""
    return join_summary(df, bounds, by).where(
        (col(column) > col("low")) & (col(column) <= col("high"))
    )
