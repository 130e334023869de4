"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lotwise.llm.arrays import flatten_lists
from lotwise.llm.frames import hash_partition_id, get_num_partitions
from lotwise.llm.vantage_tree import KnnSearch, VantageTree, build_tree_layout
from lotwise.operators.reshape import union_all
from lotwise.sources.scratch import materialize, materialized, releasing_scratch

_INDEX_SCHEMA = "vec_id long, vector array<double>, dimensions int, shard int, slot int, inner double, outer double"
_CANDIDATE_SCHEMA = "relaxation double, query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8_192,
) -> DataFrame:
    """Hash-partition the vectors into shards and build a tree for each. The index is a DataFrame that can be saved.

    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Rows are deduplicated, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    sharded = valid_vectors.distinct().withColumn(
        "shard",
        hash_partition_id(
            get_num_partitions(valid_vectors.count(), shard_rows), "vec_id", "vector"
        ),
    )
    return materialize(
        sharded.groupBy("dimensions", "shard").applyInArrow(
            _build_shard_tree, _INDEX_SCHEMA
        ),
        bulky=True,
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query, as query_id, rank (1-based), vec_id and score.

    The score is the double-precision distance, with ties broken by the smaller id. The search is exact when
    `relaxation` is 1. A larger factor prunes more of each tree, so a returned neighbour may be up to that many times
    as far as the true neighbour of the same rank; use `tune_relaxation` to choose a factor for a dataset.

    Queries are filtered like indexed rows. They are compared only with vectors of the same dimension and a different
    id. Distinct vectors with the same id are separate candidates, but as queries they share one result list.

    Each task searches one shard for one block of queries. Blocks run sequentially, so the shuffle files never hold
    more than one copy of the index, regardless of the number of queries. `block_rows` does not affect the result.
    """
    return _search(
        index,
        _filter_valid_vectors(queries, id_column, vector_column),
        k,
        [relaxation],
        block_rows,
    ).drop("relaxation")


@releasing_scratch()
def tune_relaxation(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.97,
    factors: Sequence[float] = (1.5, 2, 3, 4, 5, 6, 8),
    max_queries: int = 100,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the largest of `factors` that achieves `min_recall` against exact search, or 1 if none does.

    Recall is measured against the full index, on a hash-based sample of at most `max_queries` queries.
    """
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    sample = valid_queries.orderBy(xxhash64("vec_id", "vector")).limit(max_queries)
    neighbours = _search(index, sample, k, sorted({1, *factors}), max_queries)
    pairs = neighbours.groupBy("query_id", "vec_id").agg(
        collect_set("relaxation").alias("finders")
    )
    exact_pairs = pairs.where(array_contains("finders", 1.0))
    hit_counts = dict(
        exact_pairs.select(explode("finders").alias("factor"))
        .groupBy("factor")
        .count()
        .collect()
    )
    return max(
        (
            factor
            for factor, count in hit_counts.items()
            if count >= min_recall * hit_counts[1]
        ),
        default=1.0,
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours present in `retrieved`, or 1 if `ground_truth` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = retrieved.select(*join_keys, lit(1).alias("hit")).distinct()
    hit_rate = (
        ground_truth.select(*join_keys)
        .join(hits, join_keys, "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factors: Sequence[float],
    block_rows: int,
) -> DataFrame:
    """Return the ranked neighbours for each `relaxation` factor."""
    if min(factors) < 1 or k < 1:
        raise ValueError("The relaxation factor and k must be at least one")
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    group_keys = ["dimensions", "shard"]

    def search_block(queries: DataFrame) -> DataFrame:
        cogrouped = index.groupBy(*group_keys).cogroup(
            queries.withColumn("shard", _explode_range(num_shards)).groupBy(*group_keys)
        )
        candidates = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, factors),
            _CANDIDATE_SCHEMA,
        )
        return materialize(_select_top_k(candidates, k), bulky=True)

    with materialized(queries.distinct()) as distinct_queries:
        num_blocks = get_num_partitions(distinct_queries.count(), block_rows)
        block_results = [
            search_block(
                distinct_queries.where(
                    hash_partition_id(num_blocks, "vec_id", "vector") == block_id
                )
            )
            for block_id in range(num_blocks)
        ]
    # Re-rank because queries with the same id may be in different blocks.
    return _select_top_k(union_all(block_results), k)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("relaxation", "query_id").orderBy("score", "vec_id")
    )
    return candidates.select(
        "relaxation", "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, factors: Sequence[float]
) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table({})
    shard, query_ids, tables = shard.sort_by("slot"), block["vec_id"].to_numpy(), []
    ids, inner, outer = (
        shard[name].to_numpy() for name in ("vec_id", "inner", "outer")
    )
    for factor in factors:
        knn = KnnSearch(
            VantageTree(ids, _to_matrix(shard), inner, outer),
            query_ids,
            _to_matrix(block),
            k,
            factor,
        )
        indices = np.nonzero(np.isfinite(knn.distances))
        pairs = {
            "query_id": query_ids[indices[0]],
            "vec_id": knn.ids[indices],
            "score": knn.distances[indices],
        }
        tables.append(
            pa.table({"relaxation": np.full(len(indices[0]), float(factor)), **pairs})
        )
    return pa.concat_tables(tables)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vec_id = col(id_column).cast("long")
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.where(
        vec_id.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_vectors.select(
        vec_id.alias("vec_id"), vector.alias("vector"), size(vector).alias("dimensions")
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["vector"]).reshape(len(table), -1)


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    points = np.ascontiguousarray(_to_matrix(shard))
    canonical_order = np.lexsort(
        (shard["vec_id"].to_numpy(), points.view(f"S{points[0].nbytes}").ravel())
    )
    tree_order, inner, outer = build_tree_layout(points[canonical_order])
    table = shard.select(["vec_id", "vector", "dimensions", "shard"]).take(
        canonical_order[tree_order]
    )
    layout_columns = {
        "slot": np.arange(len(table), dtype=np.int32),
        "inner": inner,
        "outer": outer,
    }
    return pa.table({**dict(zip(table.column_names, table.columns)), **layout_columns})
