"""Test correlations, t-tests and ANOVA on textbook examples and inputs where they are undefined."""

import math

import numpy as np
import pandas as pd
import pytest

from lotwise.operators import correlation, significance
from tests.support.compare import assert_same_rows, to_sorted_rows

SCHEMA = (
    "y double, x double, cubed double, constant double, scarce double, absent double"
)
ROWS = [
    (2.0, 1.0, -8.0, 0.1, 1.0, None),
    (4.0, 2.0, -64.0, 0.1, 2.0, None),
    (5.0, 3.0, -125.0, 0.1, math.inf, None),
    (4.0, 4.0, -64.0, 0.1, math.nan, None),
    (5.0, 5.0, -125.0, 0.1, None, None),
    (math.nan, 6.0, 0.0, 0.2, 3.0, None),
]


def test_pearson(table):
    result_df = correlation.pearson_tests(
        table(SCHEMA, ROWS), "y", ["x", "y", "constant", "scarce", "absent"]
    )
    expected = [("x", 5, 0.774597, 0.124027), ("y", 5, 1, 0)]
    expected_undefined = [
        ("constant", 5, None, None),
        ("scarce", 2, None, None),
        ("absent", 0, None, None),
    ]
    assert_same_rows(result_df, expected + expected_undefined, tolerance=1e-6)
    assert to_sorted_rows(
        correlation.correlations(table(SCHEMA, ROWS), "y", ["scarce"])
    ) == [("scarce", 2, 1)]


def test_spearman_depends_only_on_ranks(table):
    result_df = correlation.spearman_tests(
        table(SCHEMA, ROWS), "y", ["cubed", "constant", "scarce", "absent"]
    )
    expected_undefined = [
        ("constant", 5, None, None),
        ("scarce", 2, None, None),
        ("absent", 0, None, None),
    ]
    assert_same_rows(result_df, [("cubed", 5, -1, 0), *expected_undefined])


def test_spearman_with_many_ties_matches_pandas(as_if_large, spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"part": rng.integers(2, size=2_000), "x": rng.poisson(1, 2_000) * 1.0}
    )
    pdf["y"] = (pdf.x + rng.normal(size=2_000)).round(1).mask(rng.random(2_000) < 0.1)
    result_df = correlation.spearman_tests(
        spark.createDataFrame(pdf), "y", ["x"], ["part"]
    ).select("part", "n", "r")
    groups = pdf.dropna().groupby("part")
    assert_same_rows(
        result_df,
        [
            (key, len(group), group.x.rank().corr(group.y.rank()))
            for key, group in groups
        ],
    )


def test_trend_lines(table):
    df = table(SCHEMA, ROWS[:5])
    expected = [("x", 5, 0.6, 2.2, 0.6), ("constant", 5, None, None, None)]
    assert_same_rows(correlation.trend_lines(df, "y", ["x", "constant"]), expected)
    assert_same_rows(
        correlation.trend_lines(df, "constant", ["x"]), [("x", 5, 0, 0.1, None)]
    )


def test_t_tests_against_the_overall_mean(table):
    df = table(
        "part string, x double",
        [*zip("aaabbc", [1.0, 2.0, 3.0, 9.0, 9.0, 12.0]), ("a", math.nan)],
    )
    result_df = significance.t_tests(df, "x", ["part"]).select(
        "part", "std", "t", "p_value", "significant"
    )
    expected = [
        ("a", 1, -(48**0.5), 1 - 0.96**0.5, True),
        ("b", 0, None, None, False),
        ("c", None, None, None, False),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "groups, expected",
    [
        ([(1, 2, 3), (2, 3, 4), (6, 7, 8)], (3, 9, 42, 6, 21, 1 / 512)),
        ([(1, 3), (5,)], (2, 3, 6, 2, 3, 1 / 3)),
        ([(1, 2, 3)], (1, 3, 0, 2, None, None)),
        ([(0.1, 0.1, 0.1), (1.1,)], (2, 4, 0.75, 0, None, None)),
    ],
)
def test_anova(table, groups, expected):
    df = table(
        "part int, x double",
        [(key, x) for key, values in enumerate(groups) for x in values],
    )
    assert_same_rows(significance.anova(df, "x", ["part"]), [expected])


def test_small_sample_confidence_band_uses_students_t(table):
    # Computed by hand: y = 2.2 + 0.6 x, residual variance = 0.8, critical t (3 degrees of freedom) = 3.182446.
    points_df = table(
        "x double, y double",
        [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)],
    )
    predictions = [
        (x, 2.2 + 0.6 * x, 3.182446 * math.sqrt(0.8 * (1 / 5 + (x - 3) ** 2 / 10)))
        for x in (1.0, 3.0, 5.0)
    ]
    expected = [
        ("x", point, x, y, y - margin, y + margin)
        for point, (x, y, margin) in enumerate(predictions)
    ]
    assert_same_rows(
        correlation.trend_bands(points_df, "y", ["x"], points=3),
        expected,
        tolerance=1e-6,
    )
