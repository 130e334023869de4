"""Helpers for comparing tables regardless of row order."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def to_sorted_rows(table):
    """Convert a Spark DataFrame, Arrow table or list of rows to a sorted list of tuples."""
    table = _collect_if_spark(table)
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    return sorted(
        map(tuple, rows),
        key=lambda row: (_order(row, digits=8), _order(row, digits=17)),
    )


def pandas_to_rows(pdf):
    """Convert a pandas DataFrame to a list of rows, replacing missing values with None."""
    return pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows and duplicate counts, ignoring order.

    Doubles may differ by `tolerance`. Null, NaN and the empty string are treated as distinct.
    """
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _close(*pair, tolerance)
        ]
        assert not differences, f"{str(differences)[:500]} in {str(actual_row)[:500]}"


def assert_same_table(actual, expected):
    """Assert that both tables have the same column names, types and rows."""
    actual = _collect_if_spark(actual)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _collect_if_spark(table):
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _order(value, digits):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (
            (2,)
            if math.isnan(value)
            else (1, float(f"{round(value, digits):.{digits}g}"))
        )
    return (
        1,
        (
            tuple(_order(item, digits) for item in value)
            if isinstance(value, (list, tuple))
            else value
        ),
    )


def _close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
