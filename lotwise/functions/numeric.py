"""Arithmetic that returns null for undefined results instead of raising an error or overflowing."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, rint, try_divide, when

from lotwise.functions.columns import ColumnOrName, as_column, quoted


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(as_column(column).cast("double")) < math.inf


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(column), as_column(column))


def all_finite(names: Iterable[str]) -> Column:
    """Build a predicate that matches rows where every named column is finite."""
    return expr(
        " AND ".join(f"abs(double({quoted(name)})) < double('inf')" for name in names)
    )


def truncate_to_integer(column: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Truncate a value toward zero. Return null if it is not finite or overflows `integer_type`."""
    column = as_column(column)
    truncated = column.try_cast(integer_type)
    # A plain cast converts the double 2^63 to the maximum bigint instead of treating it as overflow.
    return when(column < 2.0**63, truncated) if integer_type == "bigint" else truncated


def truncate_double(column: ColumnOrName) -> Column:
    """Truncate a double of any magnitude toward zero, returning a double."""
    column = as_column(column)
    return column - column % 1


def floor_double(column: ColumnOrName) -> Column:
    """Round a double down. Unlike `floor`, this preserves very large values, NaN and infinities."""
    column = as_column(column)
    return when(F.abs(column) < 2.0**53, floor(column)).otherwise(column)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 2
) -> Column:
    """Divide and round half to even. Scaling before dividing keeps ties exact for integer inputs."""
    scale = 10.0**decimals
    return rint(try_divide(as_column(numerator) * scale, denominator)) / scale


def clamp(column: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(column < low, low).when(column > high, high).otherwise(column)
