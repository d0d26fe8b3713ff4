"""Word shingling and MinHash signatures using one-permutation hashing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from duesight.llm.arrays import (
    RaggedArray,
    HashedWords,
    hash_spans,
    hash_ngrams,
    mix64,
    run_starts,
)


@dataclass(frozen=True)
class MinHasher:
    """Assigns similar texts to shared buckets using MinHash locality-sensitive hashing (LSH).

    Two sets with Jaccard similarity ``s`` share a bucket with probability
    ``1 - (1 - s ** rows) ** bands``. With the defaults, the false negative rate is about 5e-6 at a
    similarity of 0.75 and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 4

    def shingle_sets(self, column: pa.Array) -> RaggedArray:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than ``shingle_words`` becomes a single shingle. A text with no words has none.
        """
        words = HashedWords.of(column, lower=True)
        ngram_hashes = hash_ngrams(words.values, self.shingle_words)
        starts, lengths = words.bounds[:-1], words.lengths
        short_text_hashes = hash_spans(
            words.values, starts, np.minimum(lengths, self.shingle_words)
        )
        sets = []
        for row, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
            if length < self.shingle_words:
                sets.append(short_text_hashes[row : row + bool(length)])
            else:
                shingles = np.sort(
                    ngram_hashes[start : start + length - self.shingle_words + 1]
                )
                sets.append(shingles[run_starts(shingles)])
        return RaggedArray.of_arrays(sets)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of the sorted ``shingles`` in each equal-width bin of the hash range.

        An empty bin takes the value of the first non-empty bin in its own pseudo-random probe sequence
        (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
        """
        bins = (shingles >> 32) * np.uint64(self.bands * self.rows) >> 32
        bin_starts = run_starts(bins)
        return shingles[bin_starts][
            self._probe_ranks[:, bins[bin_starts]].argmin(axis=1)
        ]

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket per band for each non-empty set in ``sets``."""
        signatures = RaggedArray.of_arrays(
            [self.signature(row) if len(row) else row for row in sets]
        )
        band_hashes = hash_ngrams(signatures.values, self.rows)[:: self.rows]
        band_indices = np.arange(len(band_hashes), dtype=np.uint64) % np.uint64(
            self.bands
        )
        return RaggedArray(
            mix64(band_hashes + band_indices).view(np.int64),
            signatures.bounds // self.rows,
        )

    @cached_property
    def _probe_ranks(self) -> np.ndarray:
        """Entry (i, j) is the rank of bin j in bin i's probe sequence; every bin probes itself first."""
        num_bins = self.bands * self.rows
        sort_keys = mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
        ).reshape(num_bins, num_bins)
        np.fill_diagonal(sort_keys, 0)
        return sort_keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)
