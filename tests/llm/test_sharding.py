"""Test sharding against a reference best-fit decreasing implementation that packs one group at a time."""

import bisect
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from lotwise.llm.balanced_tree import BalancedTree
from lotwise.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity_packing,
    write_shards,
)
from lotwise.sources.tables import literal_table
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

SIZES = st.lists(st.integers(1, 40), max_size=60)


def reference_shard_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_shards = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_shards:
            loads[max(candidate_shards, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def planned_loads(plan):
    loads = Counter()
    for assignment in plan:
        loads[assignment.shard] += assignment.size * (assignment.high - assignment.low)
    return [loads[shard] for shard in range(len(loads))]


def validated_shard_loads(rows):
    rows_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in rows:
        rows_by_shard[row.shard].append(row)
        shards_by_key[row.key].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(max(row.bytes or 0, 0) for row in rows_by_shard[shard])
        for shard in range(len(rows_by_shard))
    ]


def table(spark, rows):
    return literal_table(spark, rows, "key string, bytes long")


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 30))))
def test_balanced_tree_matches_sorted_list(operations):
    tree, keys = BalancedTree(), []
    for is_insert, key in operations:
        if is_insert:
            tree.add(key)
            bisect.insort(keys, key)
        else:
            index = bisect.bisect_left(keys, key)
            assert tree.pop_at_least(key) == (
                keys.pop(index) if index < len(keys) else None
            )


def test_tree_stays_balanced_on_sorted_inserts():
    tree = BalancedTree()
    for key in range(20_000):
        tree.add(key)
    assert tree.pop_at_least(19_999) == 19_999


@given(SIZES, st.integers(1, 70))
def test_histogram_packing_matches_per_group_packing(sizes, capacity):
    assert planned_loads(
        best_fit_decreasing(size_histogram(sizes), capacity)
    ) == reference_shard_loads(sizes, capacity)


@given(SIZES, st.integers(1, 9))
def test_min_capacity_packing_respects_shard_count(sizes, num_shards):
    loads = planned_loads(find_min_capacity_packing(size_histogram(sizes), num_shards))
    assert len(loads) <= num_shards and sum(loads) == sum(sizes)
    assert max(loads, default=0) <= sum(sizes) / num_shards + max(sizes, default=0)


def test_fixed_capacity_sharding_matches_best_fit_decreasing(spark):
    rng, sizes = random.Random(0), Counter()
    rows = [(str(rng.randrange(400)), rng.randint(1, 60)) for _ in range(900)]
    for key, size in rows:
        sizes[key] += size
    actual = assign_shards(table(spark, rows), "bytes", "key", capacity=200).collect()
    assert validated_shard_loads(actual) == reference_shard_loads(sizes.values(), 200)


def test_isolates_hot_key_and_balances_remaining_shards(spark):
    columns = [
        "if(id % 3 = 0, -1, id) AS key",
        "if(id % 7 = 0, 9000 + id % 50, 10) AS bytes",
    ]
    df = spark.range(180_000).selectExpr(*columns)
    aggregations = [
        F.sum("bytes"),
        count("*"),
        count_distinct("slot"),
        F.max("slot") + 1,
    ]
    sharded_df = assign_shards(df, "bytes", "key", shards=6)
    shards, loads, *counts = zip(
        *sorted(sharded_df.groupBy("shard").agg(*aggregations).collect())
    )
    assert (
        shards == tuple(range(6))
        and counts[0] == counts[1] == counts[2]
        and sum(counts[0]) == 180_000
    )
    assert counts[0][0] == 60_000 and max(loads[1:]) <= 1.002 * min(loads[1:])


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [(None, 4), (None, 4), ("", None), ("a", -2), ("b" * 200_000, 8), ("c", 0)]
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, rows)), "bytes", "key", shards=2
    )
    assert validated_shard_loads(actual := sharded_df.collect()) == [8, 8] and len(
        actual
    ) == len(rows)
    assert_conflicting_columns_preserved(actual)
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    written_slots = [
        (file.parent.name, slot)
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert written_slots == sorted((f"shard={row.shard}", row.slot) for row in actual)


def test_accepts_empty_input_and_rejects_invalid_options(spark):
    assert assign_shards(table(spark, []), "bytes", "key", shards=3).collect() == []
    for options in ({}, {"shards": 0}, {"shards": 2, "capacity": 5}):
        with pytest.raises(ValueError):
            assign_shards(table(spark, []), "bytes", "key", **options)
