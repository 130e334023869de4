"""Map values to labels and codes."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when

from lotwise.functions.columns import ColumnOrName, as_column


def first_matching_label(cases: Sequence[tuple[Column, Any]]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    label = when(*cases[0])
    for condition, value in cases[1:]:
        label = label.when(condition, value)
    return label


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions in order, or an empty array if none match."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def recode(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Recode values using a small mapping. Unmapped values become null."""
    column = as_column(column)
    return first_matching_label(
        [(column == value, code) for value, code in mapping.items()]
    )


def indicator(column: ColumnOrName, value: Any) -> Column:
    """Return 1 where the column equals `value` and 0 otherwise, using null-safe equality."""
    return as_column(column).eqNullSafe(value).cast("int")


def parse_digits(column: ColumnOrName) -> Column:
    """Parse a string of only ASCII digits as a bigint. Return null for any other string."""
    column = as_column(column)
    return when(column.rlike(r"\A[0-9]+\z"), column.try_cast("bigint"))
