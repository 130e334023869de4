"""Bin numeric values into equal-width bins or labeled intervals."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, try_divide, when

from lotwise.functions.aggregates import has_multiple_values
from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.functions.labels import first_matching_label


def bin_range(column: ColumnOrName) -> tuple[Column, Column]:
    """Return min and max aggregates for the bin range, padded by 0.5 on each side if they are equal."""
    margin = when(has_multiple_values(column), 0.0).otherwise(0.5)
    return F.min(column) - margin, F.max(column) + margin


def bin_index(
    column: ColumnOrName, low: Column, high: Column, num_bins: Column | int
) -> Column:
    """Return the zero-based equal-width bin index of a finite value. The last bin includes `high`."""
    num_bins = lit(num_bins)
    return least(
        floor(try_divide(num_bins * (as_column(column) - low), high - low)),
        num_bins - 1,
    ).cast("int")


def bin_edge(
    index: Column, low: Column, high: Column, num_bins: Column | int
) -> Column:
    """Return the lower edge of an equal-width bin."""
    return low + index * (high - low) / num_bins


def interval_label(column: ColumnOrName, edges: Sequence[float]) -> Column:
    """Label a value with its right-closed interval, such as '(20, 40]'. Return null if it is out of range."""
    column = as_column(column)
    return first_matching_label(
        [
            ((column > low) & (column <= high), f"({low}, {high}]")
            for low, high in pairwise(edges)
        ]
    )
