"""Test least-squares regression and its metrics."""

import math

import numpy as np
import pandas as pd

from lotwise.operators import regression
from tests.support.brute_force import least_squares
from tests.support.compare import assert_same_rows


def test_fits_groups_spanning_partitions_batches_and_flushes(
    table, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    monkeypatch.setattr(regression, "_GROUPS_PER_FLUSH", 9)
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"part": rng.integers(-9, 9, 3_000).clip(0), "a": rng.normal(size=3_000)}
    )
    pdf["b"] = 1e9 + 1e7 * rng.random(3_000)
    pdf["y"] = pdf.part * pdf.a + pdf.b / 1e6 + rng.normal(size=3_000)
    df = table(
        "part long, a double, b double, y double", pdf.itertuples(index=False)
    ).replace(8, None, ["part"])
    models_df = regression.fit_least_squares(df, "y", ["a", "b"], ["part"]).fillna(
        {"part": 8}
    )
    expected = [
        (key, len(group), *least_squares(group, "y", ["a", "b"]))
        for key, group in pdf.groupby("part")
    ]
    assert_same_rows(
        models_df.select("part", "n", "intercept", "a", "b"), expected, tolerance=1e-8
    )


def test_degenerate_fits_use_minimum_norm_coefficients(table):
    groups = {
        "collinear": [(x, 1_000 * x, 5 + 1_000_001 * x) for x in (0.1, 0.2, 0.3, 0.7)],
        "constant feature": [(0.1, x, 2 * x) for x in (1.0, 2.0, 4.0)],
        "constant target": [(1.0, 0.0, 0.3), (0.0, 1.0, 0.3), (2.0, 2.0, 0.3)],
        "two rows": [(0.0, 0.0, 1.0), (3.0, 4.0, 26.0)],
        "one row": [(1.0, 2.0, 3.0)],
        "overflowing": [(1.7e308, 0.0, 1.0), (-1.7e308, 1.0, 2.0)],
    }
    df = table(
        "part string, a double, b double, y double",
        [(key, *row) for key in groups for row in groups[key]],
    )
    models_df = regression.fit_least_squares(df, "y", ["a", "b"], ["part"]).drop(
        "n", "target_mean"
    )
    expected = [
        ("collinear", 5, 1, 1_000, 1, False),
        ("constant feature", 0, 0, 2, 1, False),
        ("constant target", 0.3, 0, 0, None, True),
        ("two rows", 1, 3, 4, 1, False),
        ("one row", 3, 0, 0, None, False),
        ("overflowing", None, None, None, None, None),
    ]
    assert_same_rows(models_df, expected)
