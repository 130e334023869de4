"""Brute-force, single-machine reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import xxhash


def bytes_of(text):
    return (text or "").encode()


def words_of(text):
    return tuple(bytes_of(text).split())


def unit_removal_masks(rows, tokenize, window_size):
    """Return a boolean mask per row, marking the units (bytes or words) that deduplication removes."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        units = tokenize(text)
        for start in range(len(units) - window_size + 1):
            min_doc_ids.setdefault(units[start : start + window_size], doc_id)
    masks = {}
    for doc_id, text in rows:
        units = tokenize(text)
        mask = masks[doc_id, text] = [False] * len(units)
        for start in range(0 if doc_id is None else len(units) - window_size + 1):
            if min_doc_ids[units[start : start + window_size]] < doc_id:
                mask[start : start + window_size] = [True] * window_size
    return masks


def find_runs(mask, value):
    runs = [
        list(group)
        for key, group in groupby(range(len(mask)), mask.__getitem__)
        if key == value
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(labels, has_edge):
    labels, edges = list(labels), [
        (a, b) for a in range(len(labels)) for b in range(a) if has_edge(a, b)
    ]
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_quality_signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def exact_neighbours(points, query_ids, k=10):
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest_ids = [
            int(vec_id)
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        )
