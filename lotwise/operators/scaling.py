"""Feature scaling. Fitting returns one row of parameters per group, which can be saved and applied to other data.

Nulls are preserved. MLlib's scalers are not used because they reject nulls, cannot fit per group, divide by the
sample standard deviation, and map a constant column to 0.5.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from lotwise.functions.aggregates import mean, population_variance
from lotwise.operators.joins import join_summary


def fit_standard_scaling(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `<column>_mean` and the population standard deviation `<column>_deviation` per column and group."""
    statistics = []
    for name in columns:
        value = col(name).cast("double")
        statistics += [
            mean(value).alias(f"{name}_mean"),
            sqrt(population_variance(value)).alias(f"{name}_deviation"),
        ]
    return df.groupBy(*by).agg(*statistics)


def standardize(
    df: DataFrame,
    params: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    suffix: str = "",
) -> DataFrame:
    """Scale each column to (x - mean) / stddev, using 1 for a zero stddev. Pass a `suffix` to keep the originals."""
    scaled = {
        name + suffix: _rescale(name, col(f"{name}_mean"), col(f"{name}_deviation"))
        for name in columns
    }
    return _apply_scaling(df, params, by, scaled)


def fit_min_max_scaling(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `<column>_min` and `<column>_max` per column and group."""
    statistics = []
    for name in columns:
        value = col(name).cast("double")
        statistics += [
            F.min(value).alias(f"{name}_min"),
            F.max(value).alias(f"{name}_max"),
        ]
    return df.groupBy(*by).agg(*statistics)


def min_max_scale(
    df: DataFrame,
    params: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Scale each column to (x - min) / (max - min), using 1 for a zero range. `only` selects the rows to scale."""
    scaled = {}
    for name in columns:
        min_value = col(f"{name}_min")
        max_value = col(f"{name}_max")
        value = _rescale(name, min_value, max_value - min_value)
        scaled[name] = value if only is None else when(only, value).otherwise(col(name))
    return _apply_scaling(df, params, by, scaled)


def _rescale(name: str, offset: Column, scale: Column) -> Column:
    return (col(name) - offset) / when(scale == 0, 1.0).otherwise(scale)


def _apply_scaling(
    df: DataFrame, params: DataFrame, by: Sequence[str], scaled: dict[str, Column]
) -> DataFrame:
    return (
        join_summary(df, params, by)
        .withColumns(scaled)
        .drop(*[name for name in params.columns if name not in by])
    )
