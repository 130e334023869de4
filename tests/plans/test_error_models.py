"""Test feature ranking for the error model."""

import numpy as np
import pytest

from lotwise.operators.elimination import eliminate_features
from lotwise.plans.model_inputs import ERROR_FEATURES
from lotwise.sources.tables import literal_table
from tests.support.compare import assert_same_rows

FEATURES = list(ERROR_FEATURES)


def standardize_features(pdf, train_pdf):
    return pdf.assign(
        **(pdf[FEATURES] - train_pdf[FEATURES].mean())
        / train_pdf[FEATURES].std(ddof=0).replace(0, 1)
    )


def test_eliminates_constant_features_first_and_breaks_ties_by_name(spark):
    rows = [("train", 7, x, x, 2 * x) for x in (1, 3)] + [("test", 0, 5, 0, 99)]
    df = literal_table(
        spark, rows, "split string, constant long, b long, a long, y long"
    )
    expected = [
        ("constant", 3, 0.0, 0.0, None),
        ("a", 2, 1.0, 0.0, None),
        ("b", 1, 2.0, 0.0, None),
    ]
    assert_same_rows(eliminate_features(df, "y", ["constant", "b", "a"]), expected)
