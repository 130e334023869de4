"""Single-pass ordinary least squares for any number of groups of any size.

MLlib fits one model per call, and a grouped UDF over the rows would put a whole group in one task. Here each input
partition reduces its rows to one small triangular factor per group, and only those are shuffled and merged. This is
the tall-skinny QR of Demmel et al. (2012). Unlike the normal equations it does not square the condition number, so
it reliably handles features that have very different scales or are exactly collinear.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from lotwise.functions.columns import quoted
from lotwise.functions.numeric import all_finite, finite_or_null
from lotwise.operators.joins import join_summary

# With features scaled to unit norm, singular values below this threshold are treated as rounding error.
_RANK_TOLERANCE = 1e-9
# Each task flushes its factors once it holds this many groups, which bounds its memory use.
_GROUPS_PER_FLUSH = 10_000
_FACTOR_SCHEMA = "n long, _means array<double>, _triangle array<double>"


class QRFactor(NamedTuple):
    """Sufficient statistics for least squares: row count, column means, and R from the QR of the centred rows."""

    n: int
    means: np.ndarray
    triangle: np.ndarray


class LeastSquaresFit(NamedTuple):
    """A least-squares fit with its explained and residual sums of squares."""

    intercept: float
    slopes: np.ndarray
    ess: float
    sse: float
    is_unique: bool


def fit_least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    by: Sequence[str] = (),
    squares: bool = False,
) -> DataFrame:
    """Regress `target` on `features` with an intercept per group, using rows where all of them are finite.

    Returns one row per group that has such rows: `by`, `n`, `intercept`, a slope named after each feature,
    `target_mean`, `r2` (null for a constant target) and `is_unique`. Rank-deficient groups get the minimum-norm
    slopes. If `squares` is set, also returns the explained and residual sums of squares, `ess` and `sse`.
    """

    def summarize_fit(factor: QRFactor) -> tuple:
        fit = solve(factor)
        if fit is None:
            return (factor.n,)
        r2 = 1 - fit.sse / (fit.ess + fit.sse) if fit.ess + fit.sse else None
        return (
            factor.n,
            fit.intercept,
            *fit.slopes,
            factor.means[-1],
            r2,
            fit.is_unique,
            fit.ess,
            fit.sse,
        )

    fields = [
        *StructType.fromDDL("n long, intercept double"),
        *(StructField(name, DoubleType()) for name in features),
        *StructType.fromDDL(
            "target_mean double, r2 double, is_unique boolean"
            + ", ess double, sse double" * squares
        ),
    ]
    return _map_group_factors(df, [*features, target], list(by), summarize_fit, fields)


def collect_factors(
    df: DataFrame, columns: Sequence[str], by: str
) -> dict[Any, QRFactor]:
    """Collect the QR factor of each group's finite rows to the driver. Intended for a small number of groups.

    A factor is enough to fit or score a model on any subset of `columns`.
    """
    factors = _map_group_factors(
        df, columns, [by], _serialize_factor, StructType.fromDDL(_FACTOR_SCHEMA)
    )
    return {row[by]: _deserialize_factor(row) for row in factors.collect()}


def predict(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    output: str = "predicted",
) -> DataFrame:
    """Add predictions from each group's model, or null if the group has no model or any feature is not finite."""
    slopes = {quoted(name): f"_slope{i}" for i, name in enumerate(features)}
    coefficients = models.selectExpr(
        *map(quoted, by),
        "intercept AS _intercept",
        *(f"{name} AS {slope}" for name, slope in slopes.items()),
    )
    prediction = expr(
        " + ".join(
            ["_intercept", *(f"{slope} * {name}" for name, slope in slopes.items())]
        )
    )
    scored = (
        join_summary(df, coefficients, by)
        .withColumn(output, prediction)
        .drop("_intercept", *slopes.values())
    )
    return scored.withColumn(output, finite_or_null(output))


def _map_group_factors(
    df: DataFrame,
    columns: Sequence[str],
    by: list[str],
    summarize: Callable[[QRFactor], tuple],
    fields: Iterable[StructField],
) -> DataFrame:
    """Compute the QR factor of each group's finite rows and map it to `fields` with `summarize`."""
    cast_exprs = [f"double({quoted(name)}) AS _x{i}" for i, name in enumerate(columns)]
    finite_df = df.where(all_finite(columns)).selectExpr(*map(quoted, by), *cast_exprs)
    keys = [finite_df.schema[name] for name in by]
    factor_schema = StructType([*keys, *StructType.fromDDL(_FACTOR_SCHEMA)])
    schema = StructType([*keys, *fields])
    factor_arrow_schema = to_arrow_schema(factor_schema)
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for factors in _factors_by_group(batches, by):
            records = [
                dict(zip(factor_arrow_schema.names, [*key, *_serialize_factor(factor)]))
                for key, factor in factors.items()
            ]
            yield pa.RecordBatch.from_pylist(records, factor_arrow_schema)

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        factor = reduce(
            _merge_factors,
            (
                _deserialize_factor(row)
                for batch in batches
                for row in batch.to_pylist()
            ),
        )
        values = [*(scalar.as_py() for scalar in key), *summarize(factor)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(arrow_schema.names, values))], arrow_schema
        )

    return (
        finite_df.mapInArrow(reduce_partition, factor_schema)
        .groupBy(*by)
        .applyInArrow(merge_group, schema)
    )


def _serialize_factor(factor: QRFactor) -> tuple:
    return factor.n, factor.means, factor.triangle.ravel()


def _deserialize_factor(row: Mapping[str, Any]) -> QRFactor:
    return QRFactor(
        row["n"],
        np.array(row["_means"]),
        np.reshape(row["_triangle"], (-1, len(row["_means"]))),
    )


def _factors_by_group(
    batches: Iterator[pa.RecordBatch], by: list[str]
) -> Iterator[dict[tuple, QRFactor]]:
    factors: dict[tuple, QRFactor] = {}
    for batch in batches:
        matrix = np.column_stack(
            [column.to_numpy() for column in batch.columns[len(by) :]]
        )
        for key, row_indices in _iter_group_indices(batch, by):
            factor = _compute_factor(matrix[row_indices])
            factors[key] = (
                _merge_factors(factors[key], factor) if key in factors else factor
            )
        if len(factors) >= _GROUPS_PER_FLUSH:
            yield factors
            factors = {}
    if factors:
        yield factors


def _iter_group_indices(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Iterate over the (group key, row indices) pairs of the batch."""
    row_indices = np.arange(batch.num_rows)
    if not by:
        return iter([((), row_indices)])
    keys = pa.table({**{name: batch[name] for name in by}, "_row": row_indices})
    groups = keys.group_by(by, use_threads=False).aggregate([("_row", "list")])
    group_indices = (indices.values.to_numpy() for indices in groups["_row_list"])
    return zip(zip(*(groups[name].to_pylist() for name in by)), group_indices)


def _compute_factor(matrix: np.ndarray) -> QRFactor:
    # Subtract the first row so that constant columns become exactly zero.
    shifted = matrix - matrix[0]
    offsets = shifted.mean(axis=0)
    return QRFactor(
        len(matrix), matrix[0] + offsets, np.linalg.qr(shifted - offsets, mode="r")
    )


def _merge_factors(first: QRFactor, second: QRFactor) -> QRFactor:
    n = first.n + second.n
    mean_diff = second.means - first.means
    stacked = np.vstack(
        [first.triangle, second.triangle, mean_diff * np.sqrt(first.n * second.n / n)]
    )
    return QRFactor(
        n, first.means + mean_diff * (second.n / n), np.linalg.qr(stacked, mode="r")
    )


def solve(factor: QRFactor) -> LeastSquaresFit | None:
    """Regress the factor's last column on the other columns."""
    x = factor.triangle[:, :-1]
    y = factor.triangle[:, -1]
    if not np.isfinite(np.linalg.norm(factor.triangle)):
        # If the squared values overflow, skip this group's fit so that other groups are unaffected.
        return None
    norms = np.linalg.norm(x, axis=0)
    # Constant features keep a slope of 0. Sort the rest by descending norm, the order in which QR is most accurate.
    nonconstant = np.argsort(-norms)[: np.count_nonzero(norms)]

    # Compute the rank on unit-norm columns so that it does not depend on the features' units.
    u, singular_values, vt = np.linalg.svd(x[:, nonconstant] / norms[nonconstant])
    rank = int(np.sum(singular_values > _RANK_TOLERANCE))
    # The minimum-norm solution lies in the row space, taken in the features' original units.
    basis, upper = np.linalg.qr((vt[:rank] * norms[nonconstant]).T)
    slopes = np.zeros(len(norms))
    slopes[nonconstant] = basis @ np.linalg.solve(
        upper.T, u[:, :rank].T @ y / singular_values[:rank]
    )

    intercept = factor.means[-1] - factor.means[:-1] @ slopes
    fitted = x @ slopes
    return LeastSquaresFit(
        intercept,
        slopes,
        fitted @ fitted,
        np.sum((y - fitted) ** 2),
        rank == len(slopes),
    )
