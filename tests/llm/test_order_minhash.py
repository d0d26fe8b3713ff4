"""Tests for Order MinHash: agreement with a brute-force reference and sensitivity to edits."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
import regex
from xxhash import xxh64_intdigest

from duesight import InvalidRequestError
from duesight.llm.order_minhash import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    OrderMinHash,
    fingerprint_texts,
    estimate_similarity,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    documents,
    replace_random_words,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
)

TOKEN_PATTERNS = {
    WORD_PATTERN: regex.compile(r"[\x21-⹿]{1,24}|[^\x20\x09-\x0D]"),
    CHARACTER_PATTERN: regex.compile(CHARACTER_PATTERN),
}
HASH_MASK = 2**64 - 2**31


def spark_xxhash64(*values: bytes | int) -> int:
    """Compute Spark's ``xxhash64`` of bytes and 64-bit integers as an unsigned value."""
    state = 42
    for value in values:
        state = xxh64_intdigest(
            value if isinstance(value, bytes) else struct.pack("<Q", value), state
        )
    return state


def brute_force_fingerprint(text: str | None, hasher: OrderMinHash) -> str:
    """Compute a reference fingerprint by sorting all k-mer occurrences separately for each slot."""
    token_hashes = [
        spark_xxhash64(token.encode())
        for token in TOKEN_PATTERNS[hasher.symbol].findall(text or "")
    ]
    kmer_counts = Counter()
    occurrences = []
    slots = []
    for pos in range(max(len(token_hashes) + hasher.width - 1, 1)):
        kmer = (
            spark_xxhash64(
                *reversed(token_hashes[max(pos - hasher.width + 1, 0) : pos + 1])
            )
            & HASH_MASK
        )
        occurrences.append(
            kmer ^ spark_xxhash64(struct.pack("<i", kmer_counts[kmer])) & HASH_MASK
            if kmer_counts[kmer]
            else kmer
        )
        kmer_counts[kmer] += 1
    for seed in range(hasher.rings):
        hashes = [spark_xxhash64(kmer | seed) & HASH_MASK for kmer in occurrences]
        for start_index in range(hasher.starts):
            start = (start_index << 64) // hasher.starts + 2**63
            order = sorted(
                range(len(hashes)), key=lambda pos: (hashes[pos] - start) % 2**64
            )
            slots.append(
                spark_xxhash64(*(hashes[pos] for pos in sorted(order[: hasher.picks])))
                & 0xFFFF
            )
    return "".join(f"{slot:04x}" for slot in slots)


def compute_similarities(
    spark, original: str, candidates: list[str], hasher: OrderMinHash
) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(original, candidate) for candidate in candidates], "text string, Other string"
    )
    fingerprints_df = fingerprint_texts(
        fingerprint_texts(pairs_df, hasher=hasher), "other", "theirs", hasher
    )
    return [
        similarity
        for (similarity,) in fingerprints_df.selectExpr(
            estimate_similarity("fingerprint", "theirs")
        ).collect()
    ]


@pytest.mark.parametrize(
    "hasher",
    [
        OrderMinHash(),
        OrderMinHash(CHARACTER_PATTERN, 4, 3, 1, 3),
        OrderMinHash(width=1, picks=5, starts=2),
    ],
)
def test_fingerprints_match_brute_force(spark, hasher):
    rows = [
        (1, "a " * 500),
        (2, "a b a b c a b"),
        (3, "漢字の文 mixed"),
        (4, generate_text(1, 300)),
        *make_edge_case_rows(),
    ]
    result_df = fingerprint_texts(documents(spark, rows), hasher=hasher).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, brute_force_fingerprint(text, hasher)) for doc_id, text in rows],
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(1, 1000)
    candidates = [
        text,
        *(replace_random_words(text, 2, edits) for edits in (20, 80, 250)),
        generate_text(3, 1000),
    ]
    similarities = compute_similarities(spark, text, candidates, OrderMinHash(rings=8))
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.02
    )


def test_order_and_repetition_affect_similarity_of_identical_word_sets(spark):
    words = [f"w{i}" for i in range(2000)]
    variants = [words[1000:] + words[:1000], words[::-1], words + words]
    hasher = OrderMinHash(width=1, rings=16, starts=64)
    similarities = compute_similarities(
        spark, " ".join(words), list(map(" ".join, variants)), hasher
    )
    # Rotation preserves the order of half of all pairs, and reversal preserves none.
    # In the doubled text, a quarter of the pairs contain only first occurrences.
    assert similarities == pytest.approx([0.5, 0, 0.25], abs=0.06)


def test_filter_does_not_recompute_fingerprint(spark):
    filtered_df = fingerprint_texts(documents(spark, [(1, "a b c")])).filter(
        "fingerprint > '8'"
    )
    assert get_executed_plan(filtered_df).count("regexp_extract_all") == 1


def test_rejects_invalid_arguments(spark):
    with pytest.raises(InvalidRequestError):
        OrderMinHash(picks=0)
    with pytest.raises(InvalidRequestError):
        fingerprint_texts(documents(spark, []), "body")
