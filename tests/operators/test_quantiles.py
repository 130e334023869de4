"""Test exact quantiles, ranks and quantile-based outlier detection."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.operators import outliers
from lotwise.operators.quantiles import quantiles
from lotwise.sources.tables import literal_table
from tests.support.compare import to_sorted_rows

LEVELS = {
    "least": 0.0,
    "p05": 0.05,
    "third": 1 / 3,
    "median": 0.5,
    "p95": 0.95,
    "most": 1.0,
}


@pytest.mark.parametrize("max_sorted", [1_000_000, 5])
def test_quantiles_match_numpy_across_distributions(table, max_sorted):
    rng = np.random.default_rng(0)
    groups = {
        "bell": rng.normal(size=2_000),
        "narrow": 6e13 + rng.integers(0, 500, 2_000),
        "long tail": rng.standard_cauchy(2_000) ** 9,
        "minute": rng.random(300) * 1e-200,
        "heaped": np.repeat([-0.0, 0.0, 1.0, 1.0000001], 200),
        "single": np.array([4.0]),
        None: np.array([1.0, 2.0]),
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    rows += [("bell", math.nan), ("bell", math.inf), ("nothing", None)]
    actual = quantiles(
        table("name string, x double", rows), "x", LEVELS, ["name"], max_sorted
    ).collect()
    assert len(actual) == len(groups)
    for name, n, *estimates in actual:
        assert n == len(groups[name])
        assert estimates == pytest.approx(
            np.quantile(groups[name], list(LEVELS.values())), rel=1e-15, abs=0
        )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=3, max_size=60))
def test_quantiles_match_numpy_for_arbitrary_doubles(spark, values):
    actual = quantiles(
        literal_table(spark, zip(values), "x double"), "x", LEVELS, max_sorted=4
    ).first()
    assert actual[1:] == pytest.approx(
        np.quantile(values, list(LEVELS.values())), rel=1e-12, abs=1e-320
    )


def test_quantiles_with_broadcast_disabled(as_if_large, spark):
    df = spark.range(1, 902).selectExpr("id % 2 AS odd", "id AS x")
    assert to_sorted_rows(quantiles(df, "x", {"median": 0.5}, ["odd"])) == [
        (0, 450, 451.0),
        (1, 451, 451.0),
    ]


def test_rejects_out_of_range_quantile_level(table):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(table("x double", []), "x", {"p95": 95})


def test_values_on_iqr_bounds_are_not_outliers(table):
    df = table(
        "x double", [-20.0, -1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 100.0, math.inf, None]
    )
    assert to_sorted_rows(outliers.find_iqr_outliers(df, "x")) == [
        (-20, -1, 7, "low"),
        (100, -1, 7, "high"),
    ]
    assert to_sorted_rows(outliers.box_plot_stats(df, "x")) == [(9, 2, 3, 4, -1, 7, 2)]


def test_trim_excludes_lower_bound_and_includes_upper_bound(table):
    ages_df = table("age long", [*range(1, 22), None])
    trimmed_df = outliers.trim(
        ages_df, "age", outliers.compute_trim_bounds(ages_df, "age", 0.05, 0.95)
    )
    assert to_sorted_rows(trimmed_df) == [(age, 2, 20) for age in range(3, 21)]
