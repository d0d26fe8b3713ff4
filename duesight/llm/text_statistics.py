"""Per-text statistics used as inputs to quality rules."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from duesight.llm.arrays import (
    RaggedArray,
    HashedWords,
    byte_class,
    spans_to_mask,
    hash_ngrams,
    in_byte_class,
    run_ends,
    run_starts,
)

REPEAT_WORDS = 5

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_letters": "ASCII letters, and all characters outside ASCII",
    "n_capitals": "ASCII capitals",
    "n_exclamations": "exclamation marks",
    "n_lettered_words": "words with a letter",
    "n_stop_words": "words among STOP_WORDS",
    "n_distinct_words": "different words",
    "n_repeat_words": "words in a window of REPEAT_WORDS words that the text has twice or more",
    "n_lines": "lines with a word; only a line feed ends a line",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_sentence_lines": "such lines that end as a sentence does",
}

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it was for on are as with be at by this from
    le la les de des du et un une est en que qui dans pour pas sur par
    der die das und den dem von zu mit ist sich nicht auf für ein eine im
    el los las del y se por con una su para al no
"""

_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z\xC0-\xFF]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_exclamations": byte_class(rb"!"),
}
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.?!"”。')


def measure_texts(column: pa.Array) -> pa.Array:
    """Compute the ``STATISTICS`` for each text and return them as a struct array."""
    texts = RaggedArray.of_bytes(column)
    words = HashedWords.of(column)
    masks = {
        name: in_byte_class(texts.values, table)
        for name, table in _CHARACTER_CLASSES.items()
    }
    counts = {name: texts.count(mask) for name, mask in masks.items()}
    line_counts = np.array(
        [_count_lines(text.tobytes()) for text in texts], dtype=np.int64
    ).T.copy()
    counts |= {
        "n_words": words.lengths,
        "n_lettered_words": words.count(
            np.logical_or.reduceat(masks["n_letters"], words.starts)
        ),
        "n_stop_words": words.count(_is_stop_word(words.values)),
        "n_distinct_words": np.array([run_starts(np.sort(row)).sum() for row in words]),
        "n_repeat_words": words.count(_in_repeated_window(words)),
        **dict(zip(["n_lines", "n_dup_lines", "n_sentence_lines"], line_counts)),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_sentence_lines = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_sentence_lines


@cache
def _stop_word_hashes() -> np.ndarray:
    return np.sort(HashedWords.of(pa.array([STOP_WORDS])).values)


def _is_stop_word(word_hashes: np.ndarray) -> np.ndarray:
    stop_hashes = _stop_word_hashes()
    return (
        stop_hashes.take(np.searchsorted(stop_hashes, word_hashes), mode="clip")
        == word_hashes
    )


def _in_repeated_window(words: HashedWords) -> np.ndarray:
    starts = words.window_starts(REPEAT_WORDS)
    keys = hash_ngrams(words.values, REPEAT_WORDS)[starts] + words.rows[starts].view(
        np.uint64
    )
    order = np.argsort(keys)
    is_run_start = run_starts(keys[order])
    repeat_starts = starts[order[~(is_run_start & run_ends(is_run_start))]]
    return spans_to_mask(len(words.values), repeat_starts, repeat_starts + REPEAT_WORDS)
