"""Convert text to token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from watchtally.llm.batches import (
    SPACE,
    binary_array,
    flatten_bytes,
    flat_items,
    list_array,
    lengths_to_offsets,
    find_indices,
    concat_ranges,
    release_free_memory,
    slice_by_size,
)

PACKED_ID = np.dtype("<i4")
SLICE_BYTES = 1 << 20
WORDS_PER_CALL = 64
# The cache is cleared once its words exceed this size. Evicted words are re-encoded on next use.
MEMORY_BYTES = 16 << 20
# Bytes that cannot start UTF-8 whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
NON_WHITESPACE_BYTES = set(range(SPACE + 1, 256)) - set(b"\xc2\xe1\xe2\xe3")


def packed_ids(text: Column, tokenizer_json: str, end_id: int) -> Column:
    """Tokenize ``text`` with the tokenizer defined by ``tokenizer_json`` and append ``end_id``.

    The ids are packed into one binary value, which ``unpack_ids`` decodes. An array column would
    use several times as much JVM memory on every Parquet read or write.
    """
    encoder = CachingEncoder(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_free_memory()
        try:
            for ids, offsets in map(
                flat_items, chain.from_iterable(map(encoder.encode, batches))
            ):
                terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                    PACKED_ID, copy=False
                )
                yield binary_array(
                    terminated_ids,
                    (offsets + np.arange(len(offsets))) * PACKED_ID.itemsize,
                )
        finally:
            encoder.unload()
            release_free_memory()

    return F.arrow_udf(tokenize_batches, "binary")(text)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``packed_ids`` values into a flat id array and the token count of each value."""
    data, offsets = flatten_bytes(packed)
    return data.view(PACKED_ID), np.diff(offsets) // PACKED_ID.itemsize


class CachingEncoder:
    """Tokenizer wrapper that returns the same ids but caches each distinct word within a task.

    A plain byte-level tokenizer always starts a new token at a space or newline followed by
    non-whitespace, and at punctuation after a letter, so texts can safely be split there. Any other
    tokenizer receives the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._can_cut = _is_plain_byte_level(config)
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_token_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self._begins_word, self._is_letter, self._is_stop = (
            np.isin(np.arange(256), list(byte_values))
            for byte_values in (
                NON_WHITESPACE_BYTES
                - {token["content"].encode()[0] for token in config["added_tokens"]},
                string.ascii_letters.encode(),
                set(b".,!?") - set(added_token_bytes),
            )
        )
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode ``texts`` in chunks, yielding arrays with one list of token ids per text."""
        chunks = [texts[row_slice] for row_slice in slice_by_size(texts, SLICE_BYTES)]
        if not self._can_cut:
            for chunk in chunks:
                yield pa.array(map(self._ids, chunk.to_pylist()), pa.list_(pa.int32()))
            return
        words, offsets_by_chunk = zip(*map(self._cut, chunks))
        words = pa.chunked_array(words).dictionary_encode()
        cache_indices = self._remember(words[:1].combine_chunks().dictionary)
        starts = self._offsets[cache_indices]
        lengths = np.diff(self._offsets)[cache_indices]
        for text_offsets in offsets_by_chunk:
            word_indices = words[: text_offsets[-1]].combine_chunks().indices.to_numpy()
            counts = lengths[word_indices]
            words = words[text_offsets[-1] :]
            yield list_array(
                self._known[concat_ranges(starts[word_indices], counts)],
                lengths_to_offsets(counts)[text_offsets],
            )

    def unload(self) -> None:
        """Release the tokenizer and clear the word cache. Both are rebuilt on demand."""
        vars(self).pop("_tokenizer", None)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._known, self._offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        if self._words.nbytes > MEMORY_BYTES:
            self._forget()
        cache_indices = find_indices(words, self._words)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, offsets = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.r_[self._offsets, offsets[1:] + len(self._known)]
        self._known = np.r_[self._known, ids]
        return cache_indices

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        separator_indices = np.flatnonzero(
            (data[:-1] == SPACE) | (data[:-1] == ord("\n"))
        )
        is_start[separator_indices] = self._begins_word[data[separator_indices + 1]]
        return is_start

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, with leading spaces, and each text's first word index."""
        data, offsets = flatten_bytes(texts)
        is_start = self._word_starts(data)
        # Ignore a boundary at a text's last byte, since the lookahead byte is from the next text.
        is_start[offsets - 1] = False
        word_ends = np.flatnonzero(is_start[2:]) + 1
        is_start[
            word_ends[
                self._is_stop[data[word_ends]] & self._is_letter[data[word_ends - 1]]
            ]
        ] = True
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` into a flat id array and per-word offsets.

        Per-call overhead dominates, so words are concatenated wherever the tokenizer would split
        them again.
        """
        data, offsets = flatten_bytes(words)
        is_run_start = ~self._word_starts(data)[offsets] | (
            np.diff(offsets, append=0) == 1
        )
        is_run_start[::WORDS_PER_CALL] = True
        runs = binary_array(data, offsets[is_run_start]).cast(pa.string()).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, runs)), np.int32)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(model.get(option) for option in unsupported_options)
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(token: dict) -> bool:
    is_visible_ascii = all("!" <= character <= "~" for character in token["content"])
    return is_visible_ascii and not (
        token["lstrip"] or token["rstrip"] or token["single_word"]
    )
