"""Test byte- and word-level deduplication against a brute-force index of every window."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotwise.llm.repeats import bundles, remove_repeated_bytes, remove_repeated_words
from lotwise.llm.repeats.burrows_wheeler import burrows_wheeler, build_lcp_array
from tests.llm.brute_force import bytes_of, unit_removal_masks, find_runs, words_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.faults import losing_shuffle_output

PARTITIONING_OPTIONS = {
    "one block": {},
    "many blocks": {"block_bytes": 9_000},
    "common": {"block_bytes": 9_000, "common_anchor": 3},
}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    passage = random_text("passage", 120)
    long_text = random_text("long", 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:20_000] + " edit " + long_text[20_000:],
    ]
    texts += ["=" * 700, "=" * 61, "ha " * 200, "x " + "ha " * 55]
    texts += [passage.replace(" ", " \n\t"), f"{passage} {passage}"]
    texts += [
        f"é{'q' * 60}é",
        f"ĩ{'q' * 60}è",
        f"{random_text('own', 60)} {random_text('own', 60)}",
    ]
    for i in range(60):
        start = rng.randrange(60)
        length = rng.choice([8, 24, 48, 49, 50, 51, 60])
        excerpt = " ".join(passage.split()[start : start + length])
        texts.append(
            f"{random_text(i, rng.randrange(40))} {excerpt} {random_text(-i, rng.randrange(40))}".strip()
        )
        texts.append(" ".join(rng.choices("ab", [12, 1], k=rng.randrange(120))))
    rng.shuffle(texts)
    rows = [(i * 2**33 - 2**40, text) for i, text in enumerate(texts)]
    duplicate_id_rows = [
        (7, random_text("twin", 70)),
        (7, random_text("twin", 70)),
        (7, random_text("twin", 80)),
        (8, random_text("twin", 75)),
    ]
    return [
        *rows,
        *rows[:5],
        *duplicate_id_rows,
        (None, passage),
        (None, random_text("lone", 60)),
        (9, random_text("lone", 60)),
    ]


@pytest.mark.parametrize(
    "length, split",
    [(50, name) for name in PARTITIONING_OPTIONS]
    + [(9, "common"), (150, "many blocks")],
)
def test_remove_repeated_bytes_matches_reference(spark, corpus, length, split):
    expected = unit_removal_masks(corpus, bytes_of, length)
    actual = remove_repeated_bytes(
        make_documents(spark, corpus), length, **PARTITIONING_OPTIONS[split]
    ).collect()
    assert len(actual) == len(corpus)
    for row in actual:
        mask, data = expected[row.doc_id, row.text], bytes_of(row.text)
        kept_segments = [data[start:end] for start, end in find_runs(mask, False)]
        assert [tuple(span) for span in row.removed_spans] == find_runs(mask, True)
        assert (row.n_removed, row.kept_bytes) == (sum(mask), b"".join(kept_segments))
        assert row.kept_text == (
            row.text
            and "".join(segment.decode(errors="ignore") for segment in kept_segments)
        )


@pytest.mark.parametrize(
    "window, split",
    [(50, name) for name in PARTITIONING_OPTIONS]
    + [(7, "common"), (131, "many blocks")],
)
def test_remove_repeated_words_matches_reference(spark, corpus, window, split):
    expected = unit_removal_masks(corpus, words_of, window)
    actual = remove_repeated_words(
        make_documents(spark, corpus), window, **PARTITIONING_OPTIONS[split]
    ).collect()
    assert len(actual) == len(corpus)
    for row in actual:
        mask = expected[row.doc_id, row.text]
        assert [tuple(span) for span in row.removed_spans] == find_runs(mask, True)
        assert words_of(row.kept_text) == tuple(
            word for word, is_removed in zip(words_of(row.text), mask) if not is_removed
        )
        assert row.n_removed == sum(mask) and (
            row.n_removed or row.kept_text == row.text
        )


def test_multi_pass_shuffle_preserves_results(spark, corpus, monkeypatch):
    monkeypatch.setattr(bundles, "MAX_FAN_OUT", 4)
    assert bundles.Dealer.among(20).strides == (9, 3, 1)
    expected = unit_removal_masks(corpus, words_of, 50)
    actual = remove_repeated_words(
        make_documents(spark, corpus), block_bytes=9_000
    ).collect()
    assert all(
        list(map(tuple, row.removed_spans))
        == find_runs(expected[row.doc_id, row.text], True)
        for row in actual
    )


@pytest.mark.parametrize("parts, shares", [(200, 2), (7_500, 4)])
def test_waves_are_balanced_and_never_split_a_partition(spark, parts, shares):
    partitioner = bundles.Dealer.among(parts)
    arrow_table = pa.table({"to": np.arange(parts)})
    bundles_df = spark.createDataFrame(
        pa.concat_tables(
            partitioner.pack(arrow_table, source) for source in (0, 1, parts - 1)
        )
    )
    partitions_by_wave = [
        bundles.deserialize_bundles(wave.toArrow(), arrow_table.schema)["to"].unique()
        for wave in partitioner.waves(bundles_df)
    ]
    assert sorted(pa.concat_arrays(partitions_by_wave).to_pylist()) == list(
        range(parts)
    )
    assert list(map(len, partitions_by_wave)) == pytest.approx(
        [parts / shares] * shares, rel=0.05
    )


def test_preserves_whitespace_of_remaining_words(spark):
    rows = [(1, "a b c"), (2, "first\nline  a\tb c\n\nlast line\n")]
    actual = (
        remove_repeated_words(make_documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in actual] == ["a b c", "first\nline  last line\n"]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_null_or_empty_text(spark, remove):
    assert remove(make_documents(spark, [])).collect() == []
    docs_df = with_conflicting_columns(
        make_documents(spark, [(1, None), (2, ""), (None, None)])
    )
    actual = remove(docs_df.withColumn("N_REMOVED", docs_df.text)).collect()
    assert [(row.n_removed, row.removed_spans) for row in actual] == [(0, [])] * 3
    assert_conflicting_columns_preserved(actual)


def test_heavily_duplicated_row_is_searched_once(spark):
    duplicates_df = spark.range(25_000).selectExpr(
        "5L AS doc_id", f"'{random_text(1, 20)}' AS text"
    )
    result_df = remove_repeated_bytes(
        duplicates_df.union(make_documents(spark, [(1, random_text(1, 20))]))
    )
    assert sorted(result_df.groupBy("kept_text").count().collect()) == [
        ("", 25_000),
        (random_text(1, 20), 1),
    ]


def test_recovers_from_lost_shuffle_output(spark, corpus):
    expected = unit_removal_masks(corpus, bytes_of, 50)
    with losing_shuffle_output(spark) as injected_faults:
        actual = remove_repeated_bytes(
            make_documents(spark, corpus), block_bytes=9_000
        ).collect()
    assert injected_faults and all(
        row.n_removed == sum(expected[row.doc_id, row.text]) for row in actual
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes), st.integers(1, 12)
)
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    suffix_array, bwt = burrows_wheeler(np.frombuffer(data, np.uint8))
    sorted_suffixes = sorted(data[start:] for start in range(len(data) + 1))
    assert [data[start:] for start in suffix_array] == sorted_suffixes
    expected_lcp = [
        min(len(commonprefix(pair)), limit)
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert build_lcp_array(bwt, limit).tolist() == [0, *expected_lcp]
