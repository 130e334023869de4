"""Test that all join strategies return the same rows and that hot keys are spread across partitions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from lotwise.operators import joins, skew
from tests.support.compare import assert_same_rows, final_plan, to_sorted_rows


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 1 THEN id % 400 END AS key"
    return spark.range(3_000, numPartitions=16).selectExpr(key_expr, "id % 2 AS detail")


@pytest.fixture
def lookup(spark):
    return spark.range(300).selectExpr("int(id) AS key", "id * 10 AS label")


def test_small_lookup_is_broadcast(facts, lookup):
    assert "BroadcastHashJoin" in final_plan(joins.lookup_join(facts, lookup, ["key"]))


def test_large_lookup_is_not_broadcast(spark):
    assert not joins.can_broadcast(spark.range(10**9))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_rows_and_balances_partitions(
    as_if_large, facts, lookup, how
):
    joined_df = joins.lookup_join(facts, lookup, ["key"], how)
    assert "Broadcast" not in final_plan(joined_df)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))
    assert max(joined_df.rdd.glom().map(len).collect()) < 1_000


def test_hot_keys_beyond_the_limit_are_still_joined(
    as_if_large, monkeypatch, facts, lookup
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    assert_same_rows(
        joins.lookup_join(facts, lookup, ["key"]), facts.join(lookup, "key")
    )


def test_salt_count_scales_with_key_frequency_with_many_partitions(settings, table):
    settings({"spark.sql.shuffle.partitions": "20000"})
    counts_df = table(
        "key int, rows long",
        [(1, 19_999), (2, 20_000), (3, 100_000), (4, 5_000_000), (5, 10**12)],
    )
    salted_df = skew.HotKeys(counts_df, ["key"], "rows").repeat(counts_df)
    assert Counter(row.key for row in salted_df.collect()) == {
        1: 1,
        2: 64,
        3: 256,
        4: 8_192,
        5: 20_000,
    }


def test_hot_key_limit_scales_with_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1500"})
    counts_df = spark.range(2_000).selectExpr("id AS key", "50000 + id AS rows")
    assert len(skew.HotKeys(counts_df, ["key"], "rows")) == 1_500


def test_keys_with_different_salt_counts_are_all_joined(
    as_if_large, settings, monkeypatch, facts, lookup
):
    settings({"spark.sql.shuffle.partitions": "256"})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    assert_same_rows(
        joins.lookup_join(facts, lookup, ["key"], "left"),
        facts.join(broadcast(lookup), "key", "left"),
    )


def test_join_summary_matches_null_nan_and_signed_zero_keys(as_if_large, table):
    df = table("key double", [None, math.nan, -0.0, 0.0, 5.0] * 60)
    summary_df = table(
        "key double, label string", [(None, "null"), (math.nan, "nan"), (0.0, "zero")]
    )
    counts_df = joins.join_summary(df, summary_df, ["key"]).groupBy("label").count()
    assert dict(counts_df.collect()) == {"null": 60, "nan": 60, "zero": 120, None: 60}


def test_join_summary_without_keys_avoids_join(table):
    df = table("x int", [1, 2])
    result_df = joins.join_summary(df, df.agg(F.sum("x").alias("total")))
    assert to_sorted_rows(result_df) == [(1, 3), (2, 3)]
    assert "Join" not in final_plan(result_df)
    assert to_sorted_rows(joins.join_summary(df, table("total long", []))) == [
        (1, None),
        (2, None),
    ]


SALES = [(1, 3, "a"), (1, 6, "b"), (2, 5, "c"), (2, 5, "d"), (2, 5, "d")]
SALES += [(2, None, "e"), (3, None, "f"), (None, 9, "g")]


def test_latest_per_key_keeps_ties_and_duplicates(table):
    latest_df = joins.latest_per_key(
        table("key int, day int, note string", SALES), ["key"], "day"
    )
    assert to_sorted_rows(latest_df) == [
        (1, 6, "b"),
        (2, 5, "c"),
        (2, 5, "d"),
        (2, 5, "d"),
    ]


def test_deduplicate_by_key_keeps_one_row_per_key(table):
    deduplicated_df = joins.deduplicate_by_key(
        table("key int, day int, note string", SALES), ["key"], "day"
    )
    assert to_sorted_rows(deduplicated_df) == [(1, 6, "b"), (2, 5, "d")]


@pytest.mark.parametrize("flooded_day, rows", [(3, 20_000), (1, 2_001)])
def test_latest_per_key_spreads_hot_key_duplicates_across_partitions(
    spark, as_if_large, flooded_day, rows
):
    day_expr = f"CASE WHEN id = 1 THEN 3 ELSE {flooded_day} END AS day"
    history_df = spark.range(20_000, numPartitions=16).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", day_expr
    )
    details_df = spark.range(-1, 30_000).selectExpr("id AS key", "id * 2 AS detail")
    latest_df = joins.latest_per_key(history_df, ["key"], "day", join_to=details_df)
    assert latest_df.where("detail = key * 2").count() == rows
    assert max(latest_df.rdd.glom().map(len).collect()) < 0.4 * rows
    assert final_plan(latest_df).count("Exchange hashpartitioning") == 2


def test_key_coverage(table):
    coverage_df = joins.key_coverage(
        table("key int", [1, 1, 8, 8, 9, None]), table("key int", [1, 2, 3]), "key"
    )
    assert to_sorted_rows(coverage_df) == [(6, 1, 2, 3, 2, 2)]
