"""Feature ranking for linear models by recursive feature elimination (RFE), in a single pass over the data."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwise.operators.regression import QRFactor, collect_factors, solve
from lotwise.operators.splits import SPLIT_COLUMN, TRAIN, VALIDATE
from lotwise.sources.tables import literal_table

_STEP_SCHEMA = "feature string, n_features int, slope double, train_rmse double, validate_rmse double"
_TIE_TOLERANCE = 1e-9


def eliminate_features(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Repeatedly fit on the training split and drop the feature with the smallest absolute standardized slope.

    Returns one row per feature from the last fit that includes it: `n_features`, `slope`, `train_rmse` and
    `validate_rmse`. On ties, the first feature by name is dropped. Only rows where all features are finite are used,
    and the result is empty without training rows. All fits and errors are derived from the splits' small QR factors.
    """
    factors = collect_factors(
        df.where(col(SPLIT_COLUMN).isin(TRAIN, VALIDATE)),
        [*features, target],
        SPLIT_COLUMN,
    )
    steps = (
        _iter_elimination_steps(features, factors[TRAIN], factors.get(VALIDATE))
        if TRAIN in factors
        else []
    )
    return literal_table(df.sparkSession, steps, _STEP_SCHEMA)


def _iter_elimination_steps(
    features: Sequence[str], train: QRFactor, validation: QRFactor | None
) -> Iterator[tuple]:
    stddevs = np.linalg.norm(train.triangle[:, :-1], axis=0) / math.sqrt(train.n)
    scales = np.append(np.where(stddevs > 0, stddevs, 1), 1)
    remaining = sorted(range(len(features)), key=features.__getitem__)

    def standardize(factor: QRFactor) -> QRFactor:
        cols = [*remaining, -1]
        return QRFactor(
            factor.n,
            ((factor.means - train.means) / scales)[cols],
            (factor.triangle / scales)[:, cols],
        )

    while remaining and (fit := solve(standardize(train))):
        abs_slopes = np.abs(fit.slopes)
        drop_idx = int(np.argmax(abs_slopes <= abs_slopes.min() + _TIE_TOLERANCE))
        errors = [
            _rmse(standardize(factor), fit.slopes) if factor else None
            for factor in (train, validation)
        ]
        yield features[remaining[drop_idx]], len(remaining), fit.slopes[
            drop_idx
        ], *errors
        del remaining[drop_idx]


def _rmse(factor: QRFactor, slopes: np.ndarray) -> float:
    """Compute RMSE from residual variance and bias. Assumes data centered on the training means (no intercept)."""
    weights = np.append(-slopes, 1)
    return math.hypot(
        np.linalg.norm(factor.triangle @ weights) / math.sqrt(factor.n),
        factor.means @ weights,
    )
