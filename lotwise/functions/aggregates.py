"""Aggregates that are exact for constant input.

Merging partial moments introduces floating-point error, so Spark may report a tiny positive standard deviation for a
constant column. Dividing by that value would turn an undefined statistic into a huge one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_samp, var_pop, when

from lotwise.functions.columns import ColumnOrName


def has_multiple_values(column: ColumnOrName) -> Column:
    """Return whether the group has at least two distinct values, or null if it has no values."""
    return F.min(column) < F.max(column)


def mean(column: ColumnOrName) -> Column:
    """Return the mean, with no rounding error for a constant group."""
    return when(has_multiple_values(column), avg(column)).otherwise(F.min(column))


def sample_stddev(column: ColumnOrName) -> Column:
    """Return the sample standard deviation: null for fewer than two values, 0 for a constant group."""
    return when(has_multiple_values(column), stddev_samp(column)).when(
        count(column) > 1, 0.0
    )


def population_variance(column: ColumnOrName) -> Column:
    """Return the population variance: null if there are no values, 0 for a constant group."""
    return when(has_multiple_values(column), var_pop(column)).when(
        count(column) > 0, 0.0
    )


def root_mean_squared_error(actual: str, predicted: str) -> Column:
    """Return the RMSE between the actual and predicted columns."""
    error = col(actual) - col(predicted)
    return sqrt(avg(error * error))
