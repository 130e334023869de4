"""Distributed search for repeated text that co-locates equal windows without shuffling every window.

Documents are partitioned into blocks of a few megabytes, and anchors are hash-partitioned into as many shards.

1. Each block reports its distinct anchors. Each shard returns those that occur in more than one document.
2. Each block sends the distinct excerpts around those anchors. Each shard compares them exactly using the matcher,
   and returns the windows that occur in an earlier document.
3. Each block merges its repeated windows into maximal spans.

Hashes only determine where text is compared, so collisions affect performance but never results. Each block
deduplicates its output before the shuffle. A very common anchor can still have many distinct excerpts, so to avoid
skew its windows are sent individually, each partitioned by its own hash.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    isnotnull,
    lit,
    xxhash64,
    zip_with,
)

from lotwise.llm import arrays
from lotwise.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sort_with_indices,
)
from lotwise.llm.frames import hash_partition_id, get_num_partitions
from lotwise.llm.repeats.bundles import (
    BUNDLE_SCHEMA,
    Dealer,
    serialize_bundles,
    deserialize_bundles,
)
from lotwise.llm.repeats.matcher import Anchors, Matcher, TextBatch
from lotwise.llm.text import utf8
from lotwise.operators.joins import equi_join, lookup_join
from lotwise.operators.reshape import union_all
from lotwise.operators.skew import HotKeys
from lotwise.sources.scratch import materialize, materialized, release

BLOCK_BYTES = 4 << 20
COMMON_ANCHOR_THRESHOLD = 10_000

_INT = pa.int32()
_LONG = pa.int64()
_FLAG = pa.bool_()
_ANCHOR_FIELDS = {"to": _INT, "sender": _INT, "anchor": pa.uint32()}
_REPORT_SCHEMA = pa.schema(
    {**_ANCHOR_FIELDS, "count": _INT, "shared": _FLAG, "indexed": _FLAG}
)
_HIT_SCHEMA = pa.schema({**_ANCHOR_FIELDS, "common": _FLAG})
_EXCERPT_SCHEMA = pa.schema(
    {
        **_ANCHOR_FIELDS,
        "number": _INT,
        "doc_id": _LONG,
        "lead": pa.int8(),
        "text": pa.binary(),
    }
)
_MATCH_RESULT_SCHEMA = pa.schema({"to": _INT, "number": _INT, "repeated": _LONG})
_EXCERPT_INDEX_SCHEMA = pa.schema(
    {
        "row": _INT,
        "doc_id": _LONG,
        "text_hash": _LONG,
        "first": _INT,
        "windows": pa.int8(),
        "number": _INT,
    }
)
_EXCERPT_BUNDLE_SCHEMA = f"{BUNDLE_SCHEMA}, stays boolean"
_SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"
_SPANS_SCHEMA = f"doc_id long, text_hash long, spans {_SPAN_ARRAY_TYPE}"

# Sentinels: the bitmask of a fully repeated excerpt, and the id of an excerpt that its block resolves locally.
_ALL_WINDOWS = _NOT_SENT = -1


def with_repeated_spans(
    df: DataFrame, matcher: Matcher, block_bytes: int, common_anchor: int
) -> DataFrame:
    """Add `spans`, the maximal unit ranges in `text` covered by windows that also occur under a smaller `doc_id`.

    Also adds `n_removed`, their total length. Spans are half-open and zero-based. `block_bytes` and `common_anchor`
    limit memory usage per task and do not affect the result.
    """
    df = df.withColumn("text_hash", xxhash64("text"))
    texts = df.where(isnotnull("doc_id")).select(
        "doc_id", "text_hash", utf8("text").alias("text")
    )
    has_hot_ids = len(HotKeys.of(texts, ["doc_id"])) > 0
    texts = texts.distinct() if has_hot_ids else texts
    num_partitions = get_num_partitions(
        texts.agg(F.sum(F.length("text"))).first()[0], block_bytes
    )
    router = Dealer.among(num_partitions)
    stages = _SearchStages(matcher, router, num_partitions, common_anchor)
    blocks = texts.withColumn(
        "part", hash_partition_id(num_partitions, "doc_id", "text_hash")
    ).groupBy("part")

    reports = blocks.applyInArrow(
        lambda block: stages.report_anchors(block), BUNDLE_SCHEMA
    )
    hits = router.deliver(reports, _REPORT_SCHEMA).applyInArrow(
        lambda shard: stages.find_hits(shard), BUNDLE_SCHEMA
    )
    # Materialize the small set of hits to free the reports' disk space before any excerpts are written.
    with materialized(hits, bulky=True) as hits:
        cogrouped = blocks.cogroup(router.deliver(hits, _HIT_SCHEMA))
        excerpts = cogrouped.applyInArrow(
            lambda block, hit_bundles: stages.cut_excerpts(block, hit_bundles),
            _EXCERPT_BUNDLE_SCHEMA,
        )
        excerpts = materialize(excerpts, bulky=True)

    match_results = []
    for batch in router.waves(excerpts.where("NOT stays")):
        batch_results = router.deliver(batch, _EXCERPT_SCHEMA).applyInArrow(
            lambda shard: stages.compare_excerpts(shard), BUNDLE_SCHEMA
        )
        match_results.append(materialize(batch_results, bulky=True))

    cogrouped = (
        excerpts.where("stays")
        .groupBy("part")
        .cogroup(router.deliver(union_all(match_results), _MATCH_RESULT_SCHEMA))
    )
    spans = cogrouped.applyInArrow(
        lambda excerpt_index, results: stages.join_spans(excerpt_index, results),
        _SPANS_SCHEMA,
    )
    spans = materialize(spans, bulky=True)
    release(excerpts, *match_results)

    # Use a sort-merge join to avoid broadcasting the spans: they grow with the corpus and are far larger in memory.
    joined = (lookup_join if has_hot_ids else equi_join)(
        df, spans.hint("merge"), ["doc_id", "text_hash"], "left"
    )
    joined = joined.withColumn(
        "spans", coalesce("spans", array().cast(_SPAN_ARRAY_TYPE))
    )
    total_length = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return joined.withColumn("n_removed", total_length)


def transform_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `func(start, end)` for the gaps before, between and after the spans in `length` units."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length.cast("long"))
    return zip_with(
        starts, ends, lambda start, end: func(start.cast("int"), end.cast("int"))
    )


@dataclass(frozen=True)
class _SearchStages:
    """Per-block and per-shard logic for each stage. An anchor key packs the shard id above 32 bits of the hash."""

    matcher: Matcher
    dealer: Dealer
    shards: int
    common_anchor: int

    def report_anchors(self, block: pa.Table) -> pa.Table:
        """Send each distinct anchor to its shard, with its count and whether it is in several of the block's texts."""
        texts = self.matcher.texts(_deduplicate_rows(block)["text"])
        anchors = self.matcher.anchors(texts)
        keys, order = sort_with_indices(self._keys(anchors.hash))
        starts = run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        text_indices = texts.text_at(anchors.first)
        return self._send(
            block,
            _REPORT_SCHEMA,
            to=keys[starts] >> 32,
            anchor=keys[starts].astype(np.uint32),
            count=counts,
            shared=text_indices[order[starts]]
            != text_indices[order[starts + counts - 1]],
            indexed=np.logical_or.reduceat(anchors.indexed[order], starts),
        )

    def find_hits(self, shard: pa.Table) -> pa.Table:
        """Send each block its hits: the anchors that are indexed at least once and occur in multiple documents."""
        _, senders, anchors, counts, shared, indexed = _columns(
            deserialize_bundles(shard, _REPORT_SCHEMA)
        )
        codes = arrays.factorize(anchors)
        is_hit = (
            (np.bincount(codes, 1 + shared) > 1) & (np.bincount(codes, indexed) > 0)
        )[codes]
        is_common = (np.bincount(codes, counts) > self.common_anchor)[codes[is_hit]]
        return self._send(
            shard,
            _HIT_SCHEMA,
            to=senders[is_hit],
            anchor=anchors[is_hit],
            common=is_common,
        )

    def cut_excerpts(self, block: pa.Table, hit_bundles: pa.Table) -> pa.Table:
        """Send the distinct excerpts around the hits to their shards.

        Also emits an index of excerpt locations, flagged with `stays` so that it remains in the block's partition.
        """
        if not len(hit_bundles):
            return pa.table({})
        block = _deduplicate_rows(block)
        texts = self.matcher.texts(block["text"])
        doc_ids = block["doc_id"].to_numpy()
        anchors, is_common = self._hit_anchors(
            texts, deserialize_bundles(hit_bundles, _HIT_SCHEMA)
        )
        common_anchors, common_duplicates, _, _ = self._set_copies_aside(
            texts, doc_ids, anchors.where(is_common)
        )
        anchors = _concat_anchors(
            anchors.where(~is_common), self._single_windows(texts, common_anchors)
        )
        anchors, duplicates, excerpts, codes = self._set_copies_aside(
            texts, doc_ids, anchors
        )

        _, unique_indices, excerpt_ids = np.unique(
            codes, return_index=True, return_inverse=True
        )
        sent_anchors = anchors.where(unique_indices)
        keys = self._keys(anchors.hash[unique_indices])
        requests = self._send(
            block,
            _EXCERPT_SCHEMA,
            to=keys >> 32,
            anchor=keys.astype(np.uint32),
            number=np.arange(len(unique_indices)),
            doc_id=doc_ids[texts.text_at(sent_anchors.first)],
            lead=sent_anchors.lead,
            text=excerpts.take(unique_indices),
        )
        all_anchors = _concat_anchors(anchors, duplicates, common_duplicates)
        excerpt_ids = np.append(
            excerpt_ids, np.full(len(all_anchors.first) - len(excerpt_ids), _NOT_SENT)
        )
        rows = texts.text_at(all_anchors.first)
        key_columns = [rows, doc_ids[rows], block["text_hash"].take(rows)]
        excerpt_index = pa.table(
            [
                *key_columns,
                all_anchors.first - texts.offsets[rows],
                all_anchors.windows,
                excerpt_ids,
            ],
            schema=_EXCERPT_INDEX_SCHEMA,
        )
        bundles = pa.concat_tables(
            [serialize_bundles([block["part"][0].as_py()], [excerpt_index]), requests]
        )
        return bundles.append_column("stays", pa.array(np.arange(len(bundles)) == 0))

    def compare_excerpts(self, shard: pa.Table) -> pa.Table:
        """Send each block bitmasks marking the windows of its excerpts that also occur under a smaller document id."""
        requests = deserialize_bundles(shard, _EXCERPT_SCHEMA)
        _, senders, anchors, excerpt_ids, doc_ids, leads = _columns(
            requests.drop_columns("text")
        )
        excerpts = requests["text"].combine_chunks()
        codes = arrays.factorize(_factorize_excerpts(excerpts, leads) << 32 | anchors)
        min_doc_ids = arrays.group_minima(codes, doc_ids)

        # Compare each distinct excerpt once, and skip those that share their anchor with no other excerpt.
        unique_indices = np.unique(codes, return_index=True)[1]
        group_ids = arrays.factorize(anchors[unique_indices])
        shares_anchor = np.bincount(group_ids)[group_ids] > 1
        group_ids, order = sort_with_indices(group_ids[shares_anchor])
        candidates = unique_indices[shares_anchor][order]
        excerpts = excerpts.take(candidates)
        bounds = np.append(run_starts(group_ids), len(group_ids))
        masks = np.zeros(len(unique_indices), np.int64)
        for batch in arrays.iter_batch_slices(
            arrays.get_bytes_and_offsets(excerpts)[1][bounds], self.matcher.batch_bytes
        ):
            rows = slice(bounds[batch.start], bounds[batch.stop])
            masks[codes[candidates[rows]]] = self._masks(
                excerpts[rows], leads[candidates[rows]], min_doc_ids[candidates[rows]]
            )

        repeat_masks = np.where(min_doc_ids < doc_ids, _ALL_WINDOWS, masks[codes])
        has_repeats = repeat_masks != 0
        return self._send(
            shard,
            _MATCH_RESULT_SCHEMA,
            to=senders[has_repeats],
            number=excerpt_ids[has_repeats],
            repeated=repeat_masks[has_repeats],
        )

    def join_spans(self, excerpt_index: pa.Table, results: pa.Table) -> pa.Table:
        """Merge repeated windows into spans, returning one row for each document in the block that has repeats."""
        rows, doc_ids, text_hashes, positions, window_counts, excerpt_ids = _columns(
            deserialize_bundles(excerpt_index, _EXCERPT_INDEX_SCHEMA)
        )
        _, matched_ids, repeat_masks = _columns(
            deserialize_bundles(results, _MATCH_RESULT_SCHEMA)
        )
        masks = np.zeros(len(excerpt_ids), np.int64)
        masks[matched_ids] = repeat_masks
        masks = np.where(excerpt_ids == _NOT_SENT, _ALL_WINDOWS, masks[excerpt_ids])

        # Pack the row index into the high 32 bits of each position to merge the spans of all documents in one pass.
        positions = rows.astype(np.int64) << 32 | positions
        is_full = masks == _ALL_WINDOWS
        is_partial = masks > 0
        bits = (
            np.repeat(masks[is_partial], window_counts[is_partial])
            >> concat_ranges(0, window_counts[is_partial])
            & 1
        )
        window_starts = concat_ranges(positions[is_partial], window_counts[is_partial])[
            bits == 1
        ]
        last_window_starts = np.append(
            positions[is_full] + window_counts[is_full] - 1, window_starts
        )
        starts, ends = arrays.merge_spans(
            np.append(positions[is_full], window_starts),
            last_window_starts + self.matcher.window,
        )
        doc_offsets = run_starts(starts >> 32)
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
        )
        spans = pa.ListArray.from_arrays(
            np.append(doc_offsets, len(starts)).astype(np.int32), spans
        )
        index_rows = pc.index_in(
            starts[doc_offsets] >> 32, pa.array(rows, pa.int64())
        ).to_numpy()
        return pa.table(
            {
                "doc_id": doc_ids[index_rows],
                "text_hash": text_hashes[index_rows],
                "spans": spans,
            }
        )

    def _send(
        self, group: pa.Table, schema: pa.Schema, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        source_partition = group["part"][0].as_py()
        columns["sender"] = np.full(len(columns["to"]), source_partition, np.int32)
        return self.dealer.pack(pa.table(columns, schema=schema), source_partition)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        shift = np.uint64(32)
        shard_ids = (hashes >> shift) * np.uint64(self.shards) >> shift
        return (shard_ids << shift | hashes.astype(np.uint32)).view(np.int64)

    def _hit_anchors(
        self, texts: TextBatch, hits: pa.Table
    ) -> tuple[Anchors, np.ndarray]:
        """Return the anchors that the shards reported as hits, and a mask marking the common ones."""
        anchors = self.matcher.anchors(texts)
        _, shard_ids, hit_hashes, is_common = _columns(hits)
        keys = pa.array(shard_ids.astype(np.int64) << 32 | hit_hashes)
        hit_indices = (
            pc.index_in(self._keys(anchors.hash), keys).fill_null(-1).to_numpy()
        )
        return anchors.where(hit_indices >= 0), is_common[hit_indices[hit_indices >= 0]]

    def _set_copies_aside(
        self, texts: TextBatch, doc_ids: np.ndarray, anchors: Anchors
    ) -> tuple[Anchors, Anchors, pa.Array, np.ndarray]:
        """Split off local duplicates: anchors whose excerpt also occurs in this block under a smaller document id.

        Returns the unresolved anchors, the local duplicates, and the excerpts and codes of the unresolved anchors.
        """
        ends = anchors.first + anchors.windows + (self.matcher.window - 1)
        excerpts = arrays.slice_bytes(
            texts.data, texts.byte_at(anchors.first), texts.byte_at(ends)
        )
        codes = _factorize_excerpts(excerpts, anchors.lead)
        anchor_doc_ids = doc_ids[texts.text_at(anchors.first)]
        is_unresolved = anchor_doc_ids == arrays.group_minima(codes, anchor_doc_ids)
        return (
            anchors.where(is_unresolved),
            anchors.where(~is_unresolved),
            excerpts.filter(is_unresolved),
            codes[is_unresolved],
        )

    def _single_windows(self, texts: TextBatch, anchors: Anchors) -> Anchors:
        """Expand the anchors' excerpts into one anchor per window."""
        starts, ends = arrays.merge_spans(
            anchors.first, anchors.first + anchors.windows
        )
        window_starts = concat_ranges(starts, ends - starts)
        hashes = arrays.hash_slices(
            texts.data,
            texts.byte_at(window_starts),
            texts.byte_at(window_starts + self.matcher.window),
        )
        ones = np.ones(len(window_starts), np.int8)
        return Anchors(
            hashes, window_starts, windows=ones, lead=ones - 1, indexed=ones.view(bool)
        )

    def _masks(
        self, excerpts: pa.Array, leads: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        texts = self.matcher.texts(excerpts)
        window_counts = np.diff(texts.offsets) - self.matcher.window + 1
        bits = self.matcher.repeated(texts, leads.astype(np.int64), doc_ids).astype(
            np.int64
        ) << concat_ranges(0, window_counts)
        return np.add.reduceat(bits, lengths_to_offsets(window_counts)[:-1])


def _deduplicate_rows(block: pa.Table) -> pa.Table:
    row_keys = np.column_stack(
        [block["doc_id"].to_numpy(), block["text_hash"].to_numpy()]
    )
    return block.take(np.unique(row_keys, axis=0, return_index=True)[1])


def _factorize_excerpts(excerpts: pa.Array, leads: np.ndarray) -> np.ndarray:
    """Encode each distinct (excerpt, anchor offset) pair as a dense integer code."""
    return arrays.factorize(arrays.factorize(excerpts) << 8 | leads)


def _concat_anchors(*anchors: Anchors) -> Anchors:
    return Anchors(*map(np.concatenate, zip(*anchors)))


def _columns(table: pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.columns]
