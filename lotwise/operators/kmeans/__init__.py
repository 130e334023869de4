"""K-means clustering.

MLlib's KMeans performs one run per call, rejects k = 1, does not accept initial centroids from Python, and gives
results that depend on the input partitioning. This implementation is deterministic given the points and the seed,
and updates any number of fits together in each pass over the data.
"""

__all__ = []
