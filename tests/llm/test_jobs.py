"""End-to-end tests of the jobs on a small corpus, checked against single-machine reference implementations."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotwise.llm import corpus, jobs
from lotwise.llm.__main__ import JOBS
from lotwise.session import map_concurrently
from tests.llm.brute_force import (
    bytes_of,
    exact_neighbours,
    reference_simhash,
    unit_removal_masks,
    find_runs,
    reference_quality_signals,
    reference_connected_components,
    words_of,
)
from tests.support.compare import assert_same_rows, pandas_to_rows


@pytest.fixture(scope="module")
def results(spark, typical):
    return dict(zip(JOBS, map_concurrently(spark, typical.frame, JOBS)))


@pytest.fixture(scope="module")
def docs(typical):
    return list(
        typical.table("documents")[["doc_id", "text"]].itertuples(
            index=False, name=None
        )
    )


def test_search_embeddings(results, typical):
    points = np.stack(
        typical.table("embeddings").sort_values("vec_id").embedding
    ).astype(float)
    actual = results[jobs.search_embeddings]
    exact = list(exact_neighbours(points, range(0, len(points), 100)))
    assert len(
        set(zip(actual.query_id, actual.vec_id)) & {(row[0], row[2]) for row in exact}
    ) >= 0.9 * len(exact)
    assert list(actual.score) == pytest.approx(
        np.linalg.norm(points[actual.query_id] - points[actual.vec_id], axis=1)
    )


def test_group_near_duplicates(results, docs):
    doc_ids = [doc_id for doc_id, _ in docs]
    simhashes = [reference_simhash(text) for _, text in docs]
    components = reference_connected_components(
        doc_ids, lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= 4
    )
    expected = list(zip(doc_ids, (f"{value:016x}" for value in simhashes), components))
    assert_same_rows(pandas_to_rows(results[jobs.group_near_duplicates]), expected)


def test_extract_pages(results, typical):
    expected = []
    for page in typical.table("pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(pandas_to_rows(results[jobs.extract_pages]), expected)


def test_pack_documents(results, docs):
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path())
    packed = results[jobs.pack_documents]
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        end_offsets = range(len(token_ids), 0, -2_048)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert_same_rows(pandas_to_rows(packed.iloc[:, :5]), expected)
    assert packed.sequence_id.nunique() <= 1.01 * packed.length.sum() / 2_048


def test_shard_documents(results, docs):
    assignments = results[jobs.shard_documents]
    expected = [
        (doc_id, len(bytes_of(text)) + 8, zlib.crc32(bytes_of(text)), "bytes")
        for doc_id, text in docs
    ]
    assert_same_rows(pandas_to_rows(assignments.iloc[:, :4]), expected)
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(24))
        and shard_sizes.max() <= 1.01 * shard_sizes.min()
    )
    assert assignments.groupby(["size", "text_crc32"]).shard.nunique().max() == 1


def test_judge_documents(results, docs, typical):
    actual = results[jobs.judge_documents]
    expected_signals = [
        (doc_id, *np.delete(reference_quality_signals(text), 3))
        for doc_id, text in docs
    ]
    assert_same_rows(pandas_to_rows(actual.iloc[:, :6]), expected_signals)
    pass_rates = (
        actual[~actual.base_failed]
        .merge(typical.table("labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert (
        pass_rates[1] >= 0.95
        and pass_rates[0] <= 0.05
        and not actual.kept[actual.base_failed].any()
    )


def test_mix_documents(results):
    mixed = results[jobs.mix_documents]
    posteriors = np.array(
        [
            [dict(row)[lang] for lang in corpus.LANGUAGE_WEIGHTS]
            for row in mixed.posteriors
        ]
    )
    token_totals = (mixed.n_tokens * mixed.rate).to_numpy() @ posteriors
    assert token_totals / token_totals.sum() == pytest.approx(
        list(corpus.LANGUAGE_WEIGHTS.values()), abs=1e-3
    )
    assert (
        np.array(list(corpus.LANGUAGE_WEIGHTS))[posteriors.argmax(axis=1)] == mixed.lang
    ).mean() >= 0.9


def test_cut_repeated_words(results, docs):
    expected = []
    for (doc_id, text), mask in unit_removal_masks(docs, words_of, 50).items():
        deduped = b" ".join(
            word for word, is_removed in zip(words_of(text), mask) if not is_removed
        )
        expected.append(
            (doc_id, len(mask), sum(mask), hashlib.sha256(deduped).hexdigest())
        )
    assert_same_rows(pandas_to_rows(results[jobs.cut_repeated_words]), expected)


def test_cut_repeated_bytes(results, docs):
    expected = []
    for (doc_id, text), mask in unit_removal_masks(docs, bytes_of, 50).items():
        deduped = bytes(
            byte for byte, is_removed in zip(bytes_of(text), mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(find_runs(mask, True)),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert_same_rows(pandas_to_rows(results[jobs.cut_repeated_bytes]), expected)


def test_judge_urls(results, typical):
    actual = results[jobs.judge_urls].merge(typical.table("pages"), validate="1:1")
    assert len(actual) == len(typical.table("pages"))
    for page in actual.itertuples():
        assert (
            re.split("[?#]", page.url)[0].partition("://")[2] == page.host + page.path
        )
        host_rules = [
            rule
            for rule in corpus.URL_RULES
            if f".{page.host}".endswith(f".{rule.host}")
        ]
        matching_rules = [
            rule for rule in host_rules if page.path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        reputation_verdict = "block" if page.bad_share_bound > 0.4 else "allow"
        assert (page.rule, page.verdict) == (
            (rule.name, rule.verdict) if rule else (None, reputation_verdict)
        )
