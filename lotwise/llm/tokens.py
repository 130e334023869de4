"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lotwise.llm.arrays import (
    iter_batch_slices,
    binary_array,
    get_bytes_and_offsets,
    is_space,
    lengths_to_offsets,
    concat_ranges,
)
from lotwise.llm.text import utf8

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 1 << 20
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document piece: doc_id, piece, start, length and ids (little-endian 32-bit integers).

    `eos_token_id` is appended to every document, so a null or empty text has one token. Any document longer than
    `max_length` is split into pieces of that length, with the remainder first. Duplicate rows produce duplicate
    pieces, null ids stay null, other columns are ignored, and empty input returns no rows.

    `tokenizer_file` must be a byte-level BPE tokenizer in the `tokenizers` library format. It is read on the machine
    that submits the application and sent to the executors.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_file).to_str()
    _check_byte_level(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        for batch in batches:
            for row_slice, ids, offsets in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"), utf8(text_column).alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _check_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        not is_plain_byte_level
        or spans_words
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE, whose tokens never reach past a word's end"
        )


class _Encoder:
    """Produces the same ids as the tokenizer, but encodes each distinct word only once per batch."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            token_lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.zeros(max(token_lengths) + 1, np.int32)
        self._token_bytes[list(token_lengths)] = list(token_lengths.values())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text token offsets for each sub-batch of texts."""
        batch_slices = list(
            iter_batch_slices(get_bytes_and_offsets(texts)[1], _BATCH_BYTES)
        )
        words, batch_text_offsets = zip(
            *(_split_words(texts[row_slice]) for row_slice in batch_slices)
        )
        word_offsets = lengths_to_offsets(
            np.array([len(batch_words) for batch_words in words])
        )
        # Append a placeholder word because Arrow cannot dictionary-encode a batch with no words.
        dict_encoded = (
            pa.chunked_array([*words, [b"word"]], pa.large_binary())
            .dictionary_encode()
            .combine_chunks()
        )
        del words
        ids_by_word = self._encode_words(dict_encoded.dictionary)
        for row_slice, text_offsets, word_offset in zip(
            batch_slices, batch_text_offsets, word_offsets
        ):
            ids = ids_by_word.take(
                dict_encoded.indices.slice(word_offset, text_offsets[-1])
            )
            yield row_slice, ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are concatenated only where the tokenizer will split them again."""
        data, offsets = get_bytes_and_offsets(words)
        must_split = ~np.isin(offsets, _find_word_boundaries(data))
        must_split[::_WORDS_PER_CALL] = True
        segments = (
            binary_array(data, offsets[must_split]).cast(pa.large_string()).to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([segment], add_special_tokens=False)[0]
            for segment in segments
        )
        ids = np.concatenate(
            [
                np.zeros(0, "<u4"),
                *(np.array(encoding.ids, "<u4") for encoding in encodings),
            ]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, including leading whitespace, and each text's offset into the word array."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[_find_word_boundaries(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets that no token can span: ASCII whitespace following a character known not to be whitespace."""
    space_offsets = np.flatnonzero(is_space(data[2:])) + 2
    last_byte = data[space_offsets - 1]
    second_last_byte = data[space_offsets - 2]
    # The second-to-last byte of a multibyte Unicode space is C2, 80, 81 or 9A.
    is_multibyte_non_space = (last_byte >= 0x80) & ~np.isin(
        second_last_byte, [0xC2, 0x80, 0x81, 0x9A]
    )
    return space_offsets[
        (last_byte > 0x20) & (last_byte < 0x7F) | is_multibyte_non_space
    ]


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    ends = lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * max_length
    starts = np.maximum(ends - max_length, 0)
    payload = binary_array(
        ids.view(np.uint8), 4 * lengths_to_offsets(ends - starts)
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        starts,
        ends - starts,
        payload,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
