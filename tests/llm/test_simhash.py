"""Test SimHash fingerprints, pigeonring filtering and connected components against all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lotwise.llm.components import connected_components
from lotwise.llm.pigeonring import Ring
from lotwise.llm.simhash import drop_near_duplicates, simhash, with_components
from lotwise.sources.tables import literal_table
from tests.llm.brute_force import reference_simhash, reference_connected_components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def signed(value):
    return int(np.uint64(value).view(np.int64))


def test_simhash_matches_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of two shingles",
        "ÉCOLE École",
        "la " * 9 + "end",
        random_text(1, 5_000),
    ]
    actual = (
        make_documents(spark, enumerate(texts))
        .select("text", simhash("text"))
        .collect()
    )
    assert {text: fingerprint for text, fingerprint in actual} == {
        text: signed(reference_simhash(text)) for text in texts
    }


@given(st.integers(0, 7), st.sets(st.integers(0, 63), max_size=9), st.integers(1, 5))
def test_pigeonring_matches_exactly_the_pairs_within_hamming_distance(
    max_distance, flipped_bits, key_length
):
    ring = Ring(max_distance)
    xor_diff = sum(1 << bit for bit in flipped_bits)
    masks = ring.key_masks(min(key_length, ring.segments))
    starts = np.array([start for start, mask in masks if not xor_diff & mask], int)
    assert (len(ring.close(np.full(len(starts), xor_diff, np.uint64), starts)) > 0) == (
        len(flipped_bits) <= max_distance
    )


def test_chain_threshold_prunes_candidates_and_key_count_scales_with_corpus():
    ring = Ring(4)
    two_bits_in_second_segment = np.array([0b11 << 14] * 2, np.uint64)
    assert ring.close(two_bits_in_second_segment, np.array([0, 2])).tolist() == [1]
    assert [
        len(ring.cheapest_key_masks(count)) for count in (10**5, 10**9, 10**11)
    ] == [10, 25, 70]


@pytest.mark.parametrize("bucket_rows", [1_000, 6])
def test_components_match_all_pairs_reference(spark, bucket_rows):
    rng = random.Random(5)
    fingerprints = [0, 0b1111, 2**64 - 1]
    for _ in range(8):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(40):
            flipped_bits = rng.sample(range(rng.choice([24, 64])), rng.randrange(7))
            fingerprints.append(
                fingerprints[-rng.randint(1, 3)] ^ sum(1 << bit for bit in flipped_bits)
            )
    ids = rng.sample(range(-500, 500), len(fingerprints))
    expected = reference_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    df = literal_table(
        spark, zip(ids, map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    actual = (
        with_components(df, bucket_rows=bucket_rows)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(actual) == sorted(zip(ids, expected))


def test_components_converge_across_tasks_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    actual = connected_components(
        literal_table(spark, edges, "node long, root long"), links_per_task=70
    ).collect()
    assert sorted(actual) == [
        *((node, 0) for node in range(1, 100)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]


def test_null_ids_connect_components_but_null_fingerprints_do_not(spark):
    rows = [
        (5, 0),
        (5, 0),
        (None, 0b1111),
        (3, 0b11111111),
        (None, -1),
        (1, None),
        (5, 2**40 - 1),
    ]
    df = with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, fingerprint long")
    )
    actual = with_components(df).collect()
    assert len(actual) == len(rows)
    expected = {0: 3, 0b1111: 3, 0b11111111: 3, -1: None, None: None, 2**40 - 1: 5}
    assert {row.fingerprint: row.component_id for row in actual} == expected
    assert_conflicting_columns_preserved(actual)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(1, 3_000)
    other_text = random_text(2, 300)
    rows = [
        (9, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text),
        (6, None),
        (7, ""),
        (None, other_text),
    ]
    duplicates_df = spark.range(10, 5_000).select(
        col("id").alias("doc_id"), lit("the same few words").alias("text")
    )
    actual = drop_near_duplicates(
        with_conflicting_columns(
            make_documents(spark, [*rows, (None, other_text)]).union(duplicates_df)
        )
    ).collect()
    expected = [
        (4, text + " more"),
        (6, None),
        (10, "the same few words"),
        (None, other_text),
    ]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
