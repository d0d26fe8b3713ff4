"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

A byte-level BPE model never merges across pre-tokenizer boundaries, and the same pieces recur
throughout a corpus. Texts are therefore split where the pre-tokenizer is guaranteed to split, each
distinct piece is encoded once, and repeats are served from a bounded cache. The ids are identical to
those from encoding the full text. All other tokenizers fall back to encoding full texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from duesight.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    byte_class,
    gather,
    in_byte_class,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger batches and a larger cache are faster, but use many times their size in worker memory.
ENCODE_BYTES = 2 << 20
MEMO_BYTES = 16 << 20

# Byte-level models map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = np.frombuffer(byte_class(rb"[\x21-\x7E\xA1-\xAC\xAE-\xFF]"), dtype=bool)
_BYTE_ALPHABET = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+$"
_VISIBLE = byte_class(rb"[\x21-\x7E]")
_LETTER = byte_class(rb"[A-Za-z]")
_PERIOD_OR_COMMA = byte_class(rb"[.,]")


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Resolve a vocabulary file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a vocabulary file so executors do not need access to it."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return the per-process encoder for the vocabulary JSON. Its cache is reused across tasks."""
    return Encoder(vocabulary)


class Encoder:
    """Encodes text columns, matching ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_piecewise_encoding(json.loads(vocabulary))
        self._known_pieces = pa.array([], pa.string())
        self._known_ids = _to_ragged_ids([])

    @cached_property
    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, column: pa.Array, end_id: int) -> RaggedArray:
        """Return each text's token ids with ``end_id`` appended."""
        ids = (
            self._encode_pieces(column)
            if self._by_piece
            else self._encode_whole(column)
        )
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            np.insert(ids.values, ids.bounds[1:], end_id),
            lengths_to_bounds(ids.lengths + 1),
        )

    def _encode_whole(self, column: pa.Array) -> RaggedArray:
        texts = column.fill_null("").to_pylist()
        return _to_ragged_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode single words directly with the model, which takes a third of the full pipeline's time."""
        word_bytes = RaggedArray.of_bytes(words)
        byte_level_text = (
            _BYTE_ALPHABET[word_bytes.values].tobytes().decode("utf-16-le")
        )
        tokenize = self._tokenizer.model.tokenize
        return _to_ragged_ids(
            [token.id for token in tokenize(byte_level_text[start:end])]
            for start, end in pairwise(word_bytes.bounds.tolist())
        )

    def _encode_pieces(self, column: pa.Array) -> RaggedArray:
        texts = RaggedArray.of_bytes(column)
        split_offsets = _find_safe_split_offsets(texts)
        pieces = (
            RaggedArray(texts.values, split_offsets).to_binary().dictionary_encode()
        )
        cache_indices = self._learn(pieces.dictionary.cast(pa.string()))[
            pieces.indices.to_numpy()
        ]
        cached_ids = self._known_ids
        ids = gather(
            cached_ids.values,
            cached_ids.bounds[cache_indices],
            cached_ids.lengths[cache_indices],
        )
        self._forget_excess()
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(split_offsets, texts.bounds)]
        )

    def _learn(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Encode and cache any missing pieces, then return each piece's cache index."""
        positions = (
            pc.index_in(self._known_pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.asarray(
            pc.match_substring_regex(distinct_pieces.take(misses), _SINGLE_WORD_PATTERN)
        )
        word_misses = misses[is_word]
        other_misses = misses[~is_word]

        insert_order = np.concatenate([word_misses, other_misses])
        cache_indices[insert_order] = len(self._known_pieces) + np.arange(
            len(insert_order)
        )
        self._known_pieces = pa.concat_arrays(
            [self._known_pieces, distinct_pieces.take(insert_order)]
        )
        self._known_ids = self._known_ids.followed_by(
            self._encode_words(distinct_pieces.take(word_misses)),
            self._encode_whole(distinct_pieces.take(other_misses)),
        )
        return cache_indices

    def _forget_excess(self) -> None:
        """Evict the newest entries from an oversized cache, since frequent pieces tend to appear early."""
        cache_bytes = self._known_pieces.nbytes + self._known_ids.values.nbytes
        if cache_bytes > MEMO_BYTES:
            n_retained = len(self._known_pieces) * MEMO_BYTES // cache_bytes
            bounds = self._known_ids.bounds[: n_retained + 1]
            self._known_pieces = self._known_pieces[:n_retained]
            self._known_ids = RaggedArray(self._known_ids.values[: bounds[-1]], bounds)


def _to_ragged_ids(rows: Iterable[list[int]]) -> RaggedArray:
    ids, bounds = [], [0]
    for row in rows:
        ids += row
        bounds.append(len(ids))
    return RaggedArray(np.array(ids, dtype=np.int32), np.array(bounds))


def _supports_piecewise_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and all(map(_is_split_safe, config.get("added_tokens", [])))
    )


def _is_split_safe(token: dict) -> bool:
    """Check that an added token contains no split point and matches independently of adjacent text."""
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not is_context_sensitive
        and re.fullmatch(r"<[^\s.,]+>", token["content"]) is not None
    )


def _find_safe_split_offsets(texts: RaggedArray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer splits regardless of the wider context."""
    data = texts.values
    is_letter = in_byte_class(data, _LETTER)
    after_visible = np.append(False, in_byte_class(data, _VISIBLE))
    before_letter = np.append(is_letter, False)
    before_letter[texts.bounds] = False
    newline_before_letter = (data == ord("\n")) & before_letter[1:]

    split_mask = np.zeros(len(data) + 1, dtype=bool)
    split_mask[:-1] = (data == ord(" ")) & (
        after_visible[:-1] | before_letter[1:]
    ) | newline_before_letter
    split_mask[1:] |= newline_before_letter
    split_mask[1:-1] |= is_letter[:-1] & in_byte_class(data, _PERIOD_OR_COMMA)[1:]
    split_mask[texts.bounds] = True
    return np.flatnonzero(split_mask)
