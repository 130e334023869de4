"""Single-machine reference implementations of the library's Spark computations."""

import hashlib
import math

import numpy as np


def reference_splits(keys, seed=42, thresholds=(0.56, 0.8)):
    hash_fractions = [
        int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    return np.array(["train", "validate", "test"])[
        np.searchsorted(thresholds, hash_fractions, side="right")
    ]


def finite_rows(pdf, columns):
    return pdf[np.isfinite(pdf[list(columns)].astype(float)).all(axis=1)]


def least_squares(pdf, target, features):
    """Return the intercept and minimum-norm slopes of the least-squares fit."""
    x = pdf[list(features)].to_numpy(float)
    y = pdf[target].to_numpy(float)
    x_centered = x - x.mean(axis=0)
    slopes = np.zeros(len(features))
    # Iterative refinement: the second solve recovers precision lost when features have very different scales.
    for _ in range(2):
        slopes += np.linalg.lstsq(
            x_centered, y - y.mean() - x_centered @ slopes, rcond=1e-13
        )[0]
    return np.array([y.mean() - x.mean(axis=0) @ slopes, *slopes])


def predict_linear(coefficients, pdf, features):
    return coefficients[0] + pdf[list(features)].to_numpy(float) @ coefficients[1:]


def reference_regression_metrics(actual, predicted, num_predictors):
    """Return the row count, ESS, SSE, TSS, MSE, RMSE, R-squared and adjusted R-squared."""
    actual = np.asarray(actual, float)
    predicted = np.broadcast_to(predicted, actual.shape)
    n = len(actual)
    ess = np.sum((predicted - actual.mean()) ** 2)
    sse = np.sum((actual - predicted) ** 2)
    r2 = 1 - sse / (n * actual.var())
    return (
        n,
        ess,
        sse,
        ess + sse,
        sse / n,
        math.sqrt(sse / n),
        r2,
        1 - (1 - r2) * (n - 1) / (n - num_predictors - 1),
    )


def squared_distances(points, centroids):
    return (
        (np.asarray(points, float)[:, None, :] - np.array(list(centroids), float)) ** 2
    ).sum(axis=2)


def kmeans_cost(points, centroids):
    return squared_distances(points, centroids).min(axis=1).sum()


def update_centroids(points, centroids):
    labels = squared_distances(points, centroids).argmin(axis=1)
    return np.array(
        [
            points[labels == j].mean(axis=0) if j in labels else prev
            for j, prev in enumerate(centroids)
        ]
    )


def best_kmeans_cost(points, k, num_runs=10):
    """Return the lowest cost across `num_runs` converged k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        while not np.array_equal(
            new_centroids := update_centroids(points, centroids), centroids
        ):
            centroids = new_centroids
        costs.append(kmeans_cost(points, centroids))
    return min(costs)


def farthest_first_kmeans(points, k):
    """Return the centroids and iteration count of farthest-first k-means. Points must be sorted by key."""
    centroids = points[:1]
    while len(centroids) < k:
        centroids = np.vstack(
            [
                centroids,
                points[squared_distances(points, centroids).min(axis=1).argmax()],
            ]
        )
    for iteration in range(1, 301):
        prev_centroids = centroids
        centroids = update_centroids(points, centroids)
        if ((centroids - prev_centroids) ** 2).sum() <= 1e-4 * points.var(
            axis=0
        ).mean():
            break
    return centroids, iteration


def gaussian_density(values, eval_points, bandwidth):
    return np.exp(
        -(np.subtract.outer(eval_points, values) ** 2) / (2 * bandwidth**2)
    ).mean(axis=1) / (bandwidth * math.tau**0.5)


def two_sided_t_p_value(t, dof):
    """Compute the two-sided p-value by numerically integrating the Student's t density."""
    x = np.linspace(0, abs(t), 200_001)
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 1 - 2 * np.trapezoid(
        norm_constant * (1 + x * x / dof) ** (-(dof + 1) / 2), x
    )


def within_rank_error(values, estimate, quantile, relative_error=0.001):
    n = len(values)
    num_below = (values < estimate).sum()
    num_at_or_below = (values <= estimate).sum()
    return (
        num_below <= (quantile + relative_error) * n + 1
        and num_at_or_below >= (quantile - relative_error) * n - 1
    )
