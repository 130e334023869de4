"""Connected components of a graph with 64-bit integer node IDs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from lotwise.llm.frames import hash_partition_id, get_num_partitions
from lotwise.operators.joins import lookup_join
from lotwise.sources.scratch import materialize, release

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 200_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `links` holds undirected edges in the same two columns. In each iteration, tasks contract bounded partitions of
    the edges into star graphs, then pointer jumping moves each node to its root's root, so long paths shrink
    geometrically. A root's edges are never collected into one task, regardless of component size.
    """
    stars = materialize(links)
    partitioned_df = stars.withColumn(
        "part",
        hash_partition_id(
            get_num_partitions(stars.count(), links_per_task), "node", "root"
        ),
    )
    while True:
        previous_stars = stars
        stars = materialize(
            partitioned_df.groupBy("part")
            .applyInArrow(_contract_edges, EDGE_SCHEMA)
            .distinct()
        )
        release(previous_stars)
        if _has_converged(stars):
            return stars
        parents_df = (
            stars.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        compressed_df = lookup_join(stars, parents_df, ["root"], "left").select(
            "node", coalesce("above", "root").alias("root")
        )
        partitioned_df = compressed_df.withColumn(
            "part",
            hash_partition_id(
                get_num_partitions(stars.count(), links_per_task), "node"
            ),
        )


class UnionFind:
    """Disjoint sets over an array of nodes. Nodes are addressed by index and may contain duplicates."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._codes = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets for each pair of node indices."""
        left = self._codes[left]
        right = self._codes[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.Table:
        """Return an edge from each non-root node to the smallest node in its set."""
        is_child = self._roots != np.arange(len(self._roots))
        return pa.table(
            {"node": self._nodes[is_child], "root": self._nodes[self._roots[is_child]]}
        )


def _contract_edges(links: pa.Table) -> pa.Table:
    union_find = UnionFind(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    )
    union_find.link(np.arange(len(links)), np.arange(len(links)) + len(links))
    return union_find.links()


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    endpoints_df = stars.select(posexplode(array("node", "root")).alias("end", "node"))
    stats_df = endpoints_df.groupBy("node").agg(
        count_if(col("end") == 0).alias("roots"), F.max("end").alias("is_root")
    )
    return stats_df.where(col("roots") + col("is_root") > 1).count() == 0
