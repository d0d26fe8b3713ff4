"""Locality-sensitive fingerprints for edit distance, using only DataFrame functions.

MinHash treats a text as a set, so it cannot detect repeated or reordered content. Order
MinHash (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
2019) numbers the occurrences of each k-mer, selects the smallest few under a random permutation, restores
their text order and hashes the resulting tuple. Each fingerprint slot uses a different permutation.

To avoid one pass over the text per slot, the k-mers are sorted by a few independent hashes. Each sorted
list is treated as a *hash ring*: every starting point defines a permutation in which all k-mers are
equally likely to come first, and whose minima are found by binary search.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from duesight.functions.values import literal
from duesight.llm.frames import ColumnPassthrough, require
from duesight.llm.span_expressions import let
from duesight.operators.relational import with_columns

# Token patterns for k-mers. Each ideograph counts as a word, and very long words are split.
WORD_PATTERN = r"(?:[\x21-\x{2E7F}]{1,24}+|\S)"
CHARACTER_PATTERN = r"(?s)."

SLOT_DIGITS = 4

# Each k-mer occurrence is packed into one long: sort hash in the high bits, text position in the low bits.
_POSITION_MASK = f"{2**31 - 1}L"
_HASH_MASK = f"{-(2**31)}L"


@dataclass(frozen=True)
class OrderMinHash:
    """Computes Order MinHash fingerprints with ``rings * starts`` slots.

    Each slot hashes ``picks`` k-mers, each made of ``width`` tokens matching the ``symbol`` regex.
    """

    symbol: str = WORD_PATTERN
    width: int = 2
    picks: int = 2
    rings: int = 2
    starts: int = 32

    def __post_init__(self):
        require(
            min(self.width, self.picks, self.rings, self.starts) > 0,
            "all sizes must be positive",
        )

    def with_fingerprint(self, rows: DataFrame, text: str) -> DataFrame:
        """Add the fingerprint of the SQL expression ``text`` as ``signature``, plus intermediate columns."""
        symbols = f"regexp_extract_all(coalesce({text}, ''), {literal(self.symbol)}, 0)"
        rows = with_columns(
            rows, symbols=f"transform({symbols}, symbol -> xxhash64(symbol))"
        )
        rows = with_columns(rows, kmers=self._sorted_kmers("symbols"))
        rows = with_columns(rows, numbered=_uniquify_kmers("kmers"))
        rings = {
            f"ring_{seed}": _build_hash_ring("numbered", seed)
            for seed in range(self.rings)
        }
        slots = f"concat({', '.join(map(self._slots, rings))})"
        # The explode blocks predicate pushdown, which would otherwise inline each of these steps into a loop.
        return with_columns(
            with_columns(rows, **rings),
            signature=f"explode(array(lower(array_join({slots}, ''))))",
        )

    def _sorted_kmers(self, symbols: str) -> str:
        """Return SQL for all k-mers, sorted by hash and position.

        The text is padded at both ends, so even an empty text has one k-mer.
        """
        tokens = ", ".join(
            f"get({symbols}, place - {offset})" for offset in range(self.width)
        )
        positions = f"sequence(0, greatest(size({symbols}) + {self.width - 2}, 0))"
        return f"sort_array(transform({positions}, place -> xxhash64({tokens}) & {_HASH_MASK} | place))"

    def _slots(self, ring: str) -> str:
        """Return SQL that hashes, in text order, the first k-mers after each starting point on ``ring``."""
        starts = ", ".join(
            f"{(index << 64) // self.starts - 2**63}L" for index in range(self.starts)
        )
        ring_indices = f"sequence(first, first + least({self.picks}, size({ring})) - 1)"
        unpack_key = f"key -> struct(key & {_POSITION_MASK} AS place, key & {_HASH_MASK} AS kmer)"
        slot = let(
            f"xxhash64(sort_array(transform(minima, {unpack_key})).kmer) & {16**SLOT_DIGITS - 1}",
            first=_count_below(ring, "start"),
            minima=f"transform({ring_indices}, turn -> {ring}[turn % size({ring})])",
        )
        slots = f"transform(array({starts}), start -> lpad(hex({slot}), {SLOT_DIGITS}, '0'))"
        return let(slots, strides=_binary_search_strides(ring))


def _binary_search_strides(keys: str) -> str:
    """Return SQL for the descending powers of two that ``_count_below`` uses to search ``keys``."""
    return f"transform(sequence(length(bin(size({keys}))) - 1, 0), power -> shiftleft(1, power))"


def _count_below(keys: str, bound: str) -> str:
    """Return SQL that counts the ``keys`` below ``bound`` by binary search.

    ``keys`` must be sorted in ascending order, and their ``strides`` must be in scope.
    """
    step_expr = (
        f"if(get({keys}, passed + stride - 1) < {bound}, passed + stride, passed)"
    )
    return f"aggregate(strides, 0, (passed, stride) -> {step_expr})"


def _uniquify_kmers(kmers: str) -> str:
    """Return SQL that mixes the occurrence number into the hash of each repeat in the sorted ``kmers``."""
    kmer_hash = f"(key & {_HASH_MASK})"
    repeat_key = (
        f"key ^ (xxhash64(rank - {_count_below(kmers, kmer_hash)}) & {_HASH_MASK})"
    )
    unique_kmers = f"transform({kmers}, (key, rank) -> if(get({kmers}, rank - 1) >= {kmer_hash}, {repeat_key}, key))"
    return let(unique_kmers, strides=_binary_search_strides(kmers))


def _build_hash_ring(keys: str, seed: int) -> str:
    rehashed = (
        f"xxhash64(key & {_HASH_MASK} | {seed}) & {_HASH_MASK} | key & {_POSITION_MASK}"
    )
    return f"sort_array(transform({keys}, key -> {rehashed}))"


def fingerprint_texts(
    rows: DataFrame,
    text: str = "text",
    into: str = "fingerprint",
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add the fingerprint of the column ``text``, encoded as ``SLOT_DIGITS`` hex digits per slot.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same value.
    So do null and empty texts, and texts that differ only in characters that ``hasher`` does not tokenize.
    """
    passthrough = ColumnPassthrough(rows)
    fingerprinted = hasher.with_fingerprint(passthrough.rows, passthrough.name_of(text))
    return passthrough.finish(fingerprinted, **{into: "signature"})


def estimate_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of matching slots in two fingerprints from the same hasher.

    This estimates the probability that a few k-mers sampled from the two texts occur in both, in the
    same order. The result is null if either fingerprint is null.
    """
    left_slot, right_slot = (
        f"substring({fingerprint}, slot, {SLOT_DIGITS})"
        for fingerprint in (left, right)
    )
    slot_offsets = f"sequence(1, length({left}), {SLOT_DIGITS})"
    match_count = f"aggregate({slot_offsets}, 0, (total, slot) -> total + CAST({left_slot} = {right_slot} AS INT))"
    return f"{match_count} * {SLOT_DIGITS} / length({left})"
