"""Tests for domain classification of held-out texts and for fitting sampling rates to mixture targets."""

import random

import numpy as np
import pytest

from lotwise.llm.domains import fit_domain_classifier
from lotwise.llm.mixing import fit_mixture, mix_domains, explode_copies
from lotwise.sources.tables import literal_table
from tests.llm import samples
from tests.llm.samples import VOCABULARY, make_documents

DOMAINS = ["law", "news", "code"]
LABELLED_SCHEMA = "doc_id long, domain string"


def make_posteriors(spark, rows):
    rows = [
        (doc_id, n_tokens, posteriors and list(posteriors.items()))
        for doc_id, n_tokens, posteriors in rows
    ]
    df = literal_table(
        spark,
        rows,
        "doc_id long, n_tokens long, shares array<struct<key: string, value: double>>",
    )
    return df.selectExpr("doc_id", "n_tokens", "map_from_entries(shares) AS posteriors")


def make_domain_text(domain, seed, n_words):
    start = 20 * DOMAINS.index(domain)
    return " ".join(
        random.Random(seed).choices(VOCABULARY[start : start + 40], k=n_words)
    )


def test_classifier_predicts_domains_of_held_out_texts(spark):
    true_domains = {doc_id: DOMAINS[doc_id % 3] for doc_id in range(300)}
    rows = [
        (doc_id, make_domain_text(domain, doc_id, 30))
        for doc_id, domain in true_domains.items()
    ]
    edge_cases = [
        (-1, None),
        (-2, " "),
        (
            None,
            make_domain_text("law", 0, 200) + " " + make_domain_text("code", 0, 90_000),
        ),
    ]
    docs_df = samples.with_conflicting_columns(make_documents(spark, rows + edge_cases))
    labels = [
        *list(true_domains.items())[:150],
        (0, "law"),
        (1, None),
        (None, "law"),
        (2, "poetry"),
    ]
    classifier = fit_domain_classifier(
        docs_df, literal_table(spark, labels, LABELLED_SCHEMA), [*DOMAINS, "unseen"], 90
    )
    assert list(classifier.log_chances) == DOMAINS and not samples.uses_python_udf(
        classifier.classify(docs_df)
    )

    actual = {row.doc_id: row for row in classifier.classify(docs_df).collect()}
    predictions = {
        doc_id: max(row.posteriors, key=row.posteriors.get)
        for doc_id, row in actual.items()
    }
    assert (
        np.mean(
            [predictions[doc_id] == true_domains[doc_id] for doc_id in range(150, 300)]
        )
        >= 0.98
    )
    assert all(
        sum(row.posteriors.values()) == pytest.approx(1) for row in actual.values()
    )
    assert (actual[None].n_tokens, predictions[None]) == (90_200, "code")
    assert actual[-1].n_tokens == 0 and actual[-1].posteriors == actual[
        -2
    ].posteriors == dict.fromkeys(DOMAINS, 1 / 3)
    samples.assert_conflicting_columns_preserved(actual.values())


def test_expected_and_sampled_token_totals_match_targets(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(50, 150, 6_000)
    posteriors = rng.dirichlet([0.8, 0.3, 0.2], 6_000)
    rows = [
        (doc_id, int(token_counts[doc_id]), dict(zip(DOMAINS, posteriors[doc_id])))
        for doc_id in range(6_000)
    ]
    mixed_df = mix_domains(
        make_posteriors(spark, rows),
        {"law": 5, "news": 6, "code": 9},
        token_budget=300_000,
        max_rate=2,
    )
    rates, copies = np.array(
        mixed_df.orderBy("doc_id").select("rate", "copies").collect()
    ).T
    assert (rates.min(), rates.max()) == (0, 2) and (np.abs(copies - rates) < 1).all()
    assert token_counts * rates @ posteriors == pytest.approx(
        [75_000, 90_000, 135_000], abs=30
    )
    assert token_counts * copies @ posteriors == pytest.approx(
        [75_000, 90_000, 135_000], rel=0.05
    )
    assert (
        explode_copies(mixed_df).select("doc_id", "copy").distinct().count()
        == copies.sum()
    )
    assert not samples.uses_python_udf(mixed_df)


def test_infeasible_targets_yield_closest_feasible_mixture(spark):
    df = make_posteriors(
        spark,
        [(1, 100, {"law": 1.0}), (2, 1_000, {"news": 1.0}), (3, 500, {"code": 1.0})],
    )
    mixture = fit_mixture(
        df, {"law": 1, "news": 1, "code": 0, "absent": 5}, token_budget=800
    )
    assert mixture.targets == {"law": 400, "news": 400, "code": 0}
    assert mixture.expected == pytest.approx(
        {"law": 100, "news": 400, "code": 0}, abs=0.1
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(1, 100, {"law": 1.0})] * 2
    rows += [
        (None, 100, {"news": 1.0, "law": None}),
        (3, None, {"law": 1.0}),
        (4, 9, None),
    ]
    mixed = mix_domains(
        samples.with_conflicting_columns(make_posteriors(spark, rows)),
        {"law": 1, "news": 1},
    ).collect()
    rates = {row.doc_id: row.rate for row in mixed}
    assert rates == pytest.approx(
        {1: 0.475, None: 0.95, 3: 0.475, 4: 190 / 300}
    ) and len(mixed) == len(rows)
    assert len({row.copies for row in mixed if row.doc_id == 1}) == 1
    samples.assert_conflicting_columns_preserved(mixed)


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    docs_df = make_documents(spark, [(1, "some words")])
    classifier = fit_domain_classifier(
        docs_df, literal_table(spark, [], LABELLED_SCHEMA), DOMAINS
    )
    (row,) = mix_domains(classifier.classify(docs_df), {"law": 1}).collect()
    assert (row.posteriors, row.rate, row.copies) == ({}, 1, 1)
    assert (
        mix_domains(
            classifier.classify(make_documents(spark, [])), {"law": 1}
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        fit_mixture(make_posteriors(spark, []), {"law": -1})
