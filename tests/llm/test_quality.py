"""Test quality signals against reference counts and calibration against the binomial CDF."""

import math
import random

import pytest
from pyspark.sql.functions import avg, col, lit

from lotwise.llm.quality import (
    STRICTNESS_LEVELS,
    SIGNALS,
    calibrate,
    evaluate_quality,
    with_signals,
)
from lotwise.sources.tables import literal_table
from tests.llm import samples
from tests.llm.brute_force import reference_quality_signals
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def binomial_cdf(k, n, p):
    return sum(
        math.comb(n, successes) * p**successes * (1 - p) ** (n - successes)
        for successes in range(k + 1)
    )


def test_signals_match_reference_on_full_text(spark):
    rng = random.Random(0)
    fragments = [*"ab#|é🙂\n\r\x0c\x85", " ", " ", " ", "a b c "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx\r\nx",
        random_text(1, 60_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    signals_df = with_signals(make_documents(spark, enumerate(texts)))
    assert not samples.uses_python_udf(signals_df)
    assert [row[2:] for row in signals_df.orderBy("doc_id").collect()] == [
        reference_quality_signals(text) for text in texts
    ]


def test_calibration_selects_strictest_level_passing_binomial_test(spark):
    # Every level rejects more bad documents than good ones, so only the binomial test limits strictness.
    rows = []
    for stratum, clean_count in {
        "large": 700,
        None: 200,
        "few": 30,
        "fewer": 25,
    }.items():
        rows += [(stratum, STRICTNESS_LEVELS, True)] * clean_count + [
            (stratum, passed, False) for passed in range(STRICTNESS_LEVELS)
        ] * 3
        rows += [
            (stratum, passed, True)
            for passed in range(5, STRICTNESS_LEVELS)
            if clean_count >= 200
        ]
    holdout_df = literal_table(
        spark,
        [*rows, ("unlabelled", 0, None)],
        "stratum string, passed int, good boolean",
    )
    by_stratum = {row.stratum: row for row in calibrate(holdout_df).collect()}
    assert {name for name, row in by_stratum.items() if row.pooled} == {
        "few",
        "fewer",
        "unlabelled",
    }
    assert (by_stratum["few"].strictness, by_stratum["unlabelled"].n_good) == (0, 55)
    for row in (by_stratum["large"], by_stratum[None]):
        assert row.good_rejected == row.strictness - 5
        assert row.p_value == pytest.approx(
            binomial_cdf(row.good_rejected, row.n_good, 0.05)
        )
        assert (
            row.p_value
            <= 0.05 / 3
            < binomial_cdf(row.good_rejected + 1, row.n_good, 0.05)
        )


def test_false_rejection_rate_is_bounded_on_unlabelled_documents(spark):
    # A high symbol count is normal in code but indicates low quality in prose.
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(8_000):
        lang, is_good = rng.choice(["prose", "code"]), rng.random() < 0.7
        symbol_count = (
            rng.randrange(70 if lang == "code" else 4)
            if is_good
            else rng.randrange(20, 150)
        )
        rows.append((doc_id, lang, is_good, 100, 500, symbol_count, 10, 0, 0))
        labels += [(doc_id, int(is_good))] * (doc_id < 2_000)
    schema = "doc_id long, lang string, is_good boolean, " + ", ".join(
        f"{name} long" for name in SIGNALS
    )
    result_df = evaluate_quality(
        literal_table(spark, rows, schema), literal_table(spark, labels, LABELS_SCHEMA)
    )
    rate_rows = (
        result_df.where("doc_id >= 2000")
        .groupBy("lang", "is_good")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    pass_rates = {(lang, is_good): rate for lang, is_good, rate in rate_rows}
    assert pass_rates["prose", True] == 1 and pass_rates["prose", False] == 0
    assert pass_rates["code", True] >= 0.95 and pass_rates["code", False] < 0.45
    assert not samples.uses_python_udf(result_df)


def test_only_base_rules_apply_without_usable_labels(spark):
    half_repeated = " ".join([*map(str, range(30)), *["again"] * 30])
    expected = {
        random_text(1, 50): True,
        random_text(1, 49): False,
        half_repeated: True,
        half_repeated + " again": False,
    }
    expected |= {None: False, "": False, random_text(2, 60).replace(" ", "### "): True}
    rows = [*enumerate(expected), (0, random_text(1, 50)), (None, random_text(1, 50))]
    docs_df = samples.with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "lang", lit(None).cast("string")
    )
    labels_df = literal_table(
        spark, [(None, 1), (0, None), (2, 0), (2, 1)], LABELS_SCHEMA
    )
    actual = evaluate_quality(
        with_signals(docs_df.withColumn("kept", lit("replaced"))), labels_df
    ).collect()
    assert len(actual) == len(rows) and all(
        row.kept == expected[row.text] != row.base_failed for row in actual
    )
    samples.assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, []).withColumn("lang", lit("en"))
    assert (
        evaluate_quality(
            with_signals(docs_df), literal_table(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )
