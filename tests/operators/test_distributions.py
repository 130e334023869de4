"""Test histograms, kernel density estimates, sketches and resampling."""

import math

import numpy as np
import pytest

from lotwise.operators import distributions, sketches
from tests.support.brute_force import gaussian_density, within_rank_error
from tests.support.compare import to_sorted_rows


def test_grouped_histogram_shares_bin_edges_and_keeps_empty_bins(table):
    df = table(
        "part string, x double",
        [("a", 0.0), ("a", 5.0), ("a", 10.0), (None, 1.0), ("b", math.nan)],
    )
    assert to_sorted_rows(distributions.histogram(df, "x", 2, by=["part"])) == [
        *[(None, 0, 0, 5, 1), (None, 1, 5, 10, 0)],
        *[("a", 0, 0, 5, 1), ("a", 1, 5, 10, 2)],
    ]


def test_constant_column_bins_span_unit_range(table):
    df = table("x long", [3, 3])
    assert to_sorted_rows(distributions.histogram(df, "x", 2)) == [
        (0, 2.5, 3, 0),
        (1, 3, 3.5, 2),
    ]
    assert to_sorted_rows(distributions.with_bins(df, {"x": "bin"}, 100)) == [
        (3, 50),
        (3, 50),
    ]


def test_kernel_density_is_exact_and_requires_two_distinct_values(table):
    values = np.random.default_rng(0).standard_t(2, 500).round(1)
    rows = [("spread", x) for x in values] + [("constant", 90.0)] * 2
    curve = distributions.kernel_density(
        table("part string, x double", rows), "x", ["part"]
    )
    curve = curve.orderBy("point").toPandas()
    grid = np.linspace(values.min(), 90, 200)
    assert set(curve.part) == {"spread"}
    assert curve.x.to_numpy() == pytest.approx(grid)
    expected = gaussian_density(values, grid, values.std(ddof=1) * 500**-0.2)
    assert curve.density.to_numpy() == pytest.approx(expected, rel=1e-9, abs=1e-25)


@pytest.fixture(scope="module")
def many(spark):
    """Return a DataFrame with more rows than any sketch retains."""
    tag_expr = "CASE WHEN id % 97 = 0 THEN 'common' WHEN id % 211 = 1 THEN 'rare' WHEN id % 5 > 0 THEN string(id) END AS tag"
    return spark.range(400_000, numPartitions=8).selectExpr(
        "pow(pmod(hash(id), 90000), 3) AS x", tag_expr, "1 AS one"
    )


def test_approx_quantiles_are_within_rank_error(many):
    levels = {str(percent): percent / 100 for percent in (1, 25, 50, 99)}
    values = many.toArrow()["x"].to_numpy()
    actual = sketches.approx_quantiles(many, "x", levels).first()
    assert actual.n == len(values)
    assert all(
        within_rank_error(values, actual[name], level) for name, level in levels.items()
    )


def test_approx_distinct_counts_are_within_tolerance(many):
    exact_counts = many.toArrow().to_pandas().nunique()
    for name, _, estimate, is_constant in sketches.approx_distinct(many).collect():
        assert estimate == pytest.approx(exact_counts[name], rel=0.03)
        assert is_constant == (name == "one")


def test_frequent_values_returns_only_heavy_hitters(many):
    actual = sketches.frequent_values(many.drop("one")).collect()
    assert [(row.value_text, row.n_estimate) for row in actual] == [
        ("common", pytest.approx(400_000 / 97, abs=1_000))
    ]


def test_sketches_treat_signed_zeros_as_equal(table):
    zeros_df = table("x double", [0.0, -0.0, -0.0, math.nan, None])
    assert to_sorted_rows(sketches.frequent_values(zeros_df)) == [("x", 0, 3)]
    assert to_sorted_rows(sketches.approx_distinct(zeros_df)) == [("x", 3, 1, True)]
