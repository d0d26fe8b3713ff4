"""Compute text statistics in one pass over UTF-8 bytes with a table-driven finite-state transducer.

The states are: between words, inside a word, or expecting one to three continuation bytes. The
transition table maps each state and byte to the next state and the events to emit. Events are counted
per text, and the words they delimit are deduplicated in a hash table that checks for collisions.

The state depends only on the last three bytes, so the input is split into lanes that overlap by three
bytes, and each vectorized step advances all lanes at once.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from duesight.llm.arrays import NON_SPACE, RaggedArray, HashedWords, hash_spans
from duesight.llm.word_table import assign_word_ids

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_code_points",
    "n_capitals",
    "n_symbols",
)

# Sentinel outside the byte range, appended after each text.
_END_OF_TEXT = 256
_INPUT_BITS = 9

_BETWEEN_WORDS, _IN_WORD = 0, 1
_MAX_CONTINUATION_BYTES = 3

_WORD_START, _WORD_END, _NO_NEW_CHARACTER, _CAPITAL, _SYMBOL = (
    1 << bit for bit in range(5)
)

_LANE_BYTES = 61


def _transition(state: int, byte: int, symbols: bytes) -> tuple[int, int]:
    """Return the next state and event flags. State ``_IN_WORD + n`` expects ``n`` continuation bytes."""
    if byte == _END_OF_TEXT or not NON_SPACE[byte]:
        events = _WORD_END * (state != _BETWEEN_WORDS) | _NO_NEW_CHARACTER * (
            byte == _END_OF_TEXT
        )
        return _BETWEEN_WORDS, events
    if state > _IN_WORD and 0x80 <= byte < 0xC0:
        return state - 1, _NO_NEW_CHARACTER
    pending_bytes = (
        (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte <= 0xF4 else 0
    )
    char_flags = _CAPITAL * (ord("A") <= byte <= ord("Z")) | _SYMBOL * (byte in symbols)
    return (
        _IN_WORD + pending_bytes,
        _WORD_START * (state == _BETWEEN_WORDS) | char_flags,
    )


@cache
def _build_transition_table(symbols: bytes) -> np.ndarray:
    """Build a bit-packed lookup from (state, input) to (next state, events), with states in the high bits."""
    table = np.zeros(
        (_IN_WORD + _MAX_CONTINUATION_BYTES + 1, 1 << _INPUT_BITS), dtype=np.uint16
    )
    for state, byte in np.ndindex(len(table), _END_OF_TEXT + 1):
        next_state, events = _transition(state, byte, symbols)
        table[state, byte] = next_state << _INPUT_BITS | events
    return table.ravel()


def _emit_events(inputs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Run the transducer and return the event flags for each element of ``inputs``."""
    padded = np.pad(
        inputs, (_MAX_CONTINUATION_BYTES, _LANE_BYTES), constant_values=_END_OF_TEXT
    )
    steps = sliding_window_view(padded, _MAX_CONTINUATION_BYTES + _LANE_BYTES)[
        ::_LANE_BYTES
    ].T.copy()
    states = np.full(steps.shape[1], _BETWEEN_WORDS, dtype=np.uint16)
    for step in steps:
        step[:] = table.take(states << _INPUT_BITS | step)
        states = step >> _INPUT_BITS
    return steps[_MAX_CONTINUATION_BYTES:].astype(np.uint8).T.ravel()[: len(inputs)]


def count_texts(column: pa.Array, symbols: bytes) -> pa.StructArray:
    """Compute ``COUNT_COLUMNS`` per text (all 0 for nulls). Capitals are A-Z; ``symbols`` must be ASCII.

    In malformed UTF-8, an invalid byte or a truncated sequence counts as one code point.
    """
    texts = RaggedArray.of_bytes(column)
    inputs = np.insert(texts.values.astype(np.uint16), texts.bounds[1:], _END_OF_TEXT)
    events = RaggedArray(
        _emit_events(inputs, _build_transition_table(symbols)),
        texts.bounds + np.arange(len(texts) + 1),
    )

    def has_event(event: int) -> np.ndarray:
        return events.values & event != 0

    data = inputs.astype(np.uint8)
    starts = np.flatnonzero(has_event(_WORD_START))
    ends = np.flatnonzero(has_event(_WORD_END))
    hashes = hash_spans(data, starts, ends - starts)
    words = HashedWords(
        hashes, np.searchsorted(starts, events.bounds), data, starts, ends
    )
    counts = (
        words.lengths,
        words.count(assign_word_ids(words) == np.arange(len(starts))),
        events.lengths - events.count(has_event(_NO_NEW_CHARACTER)),
        events.count(has_event(_CAPITAL)),
        events.count(has_event(_SYMBOL)),
    )
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)
