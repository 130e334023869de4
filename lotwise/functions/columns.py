"""Helpers for referencing, quoting and selecting columns.

This package builds expressions that repeat across dozens of columns as SQL strings. Spark parses a string in one
call, whereas the Column API would make several JVM calls per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> Column:
    """Build an array of string literals."""
    return expr(f"array({', '.join(map(text_literal, values))})")


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of `types`, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return columns_of_type(df, NumericType)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of floating-point columns, which can contain NaN and infinities."""
    return columns_of_type(df, DoubleType, FloatType)
