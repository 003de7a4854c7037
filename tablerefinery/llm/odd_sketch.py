"""Compute shingle sets, their MinHash samples, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every sample flips one bit.
Samples shared by two documents cancel out in the XOR of their sketches, so the remaining bits
depend only on the samples that differ. A few bits are therefore enough to estimate high similarities.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablerefinery.llm.arrays import (
    unique_counts,
    ngram_hashes,
    mix64,
    split_words,
    hash_strings,
)

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and shingle, LSH and sketch parameters for near-duplicate detection.

    With the defaults, a pair exactly at the similarity threshold shares no band with probability
    5e-6 and is rejected by the sketches with probability `sketch_miss_rate`. Both false negative rates
    fall steeply for more similar pairs. A lower threshold needs fewer `band_rows` or more `bands`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    sketch_bits: int = 512
    sketch_miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.sketch_bits) < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "All sizes must be positive, and sketch_bits a multiple of 64."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit fingerprints of each text's distinct shingles."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.distinct)[words.numbers]
        shingles = ngram_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.shingle_words:
                sets.append(
                    unique_counts(shingles[start : stop - self.shingle_words + 1])[0]
                )
            else:
                short_text_shingles = (
                    [xxhash.xxh3_64_intdigest(word_hashes[start:stop])]
                    if stop > start
                    else []
                )
                sets.append(np.array(short_text_shingles, np.uint64))
        return sets

    def samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under `bands * band_rows` permutations, each hashed with its permutation id."""
        permutation_ids = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        multipliers = mix64(permutation_ids).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(sets), len(permutation_ids)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = np.multiply.outer(
                    multipliers, odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return mix64(permutation_ids << 32 | min_hashes)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Return one LSH key per row and band. Rows with identical samples in a band get the same key."""
        return (
            samples.reshape(len(samples), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, samples: np.ndarray) -> np.ndarray:
        """Return the odd sketch of each row of samples, packed into 64-bit words."""
        bit_indices = (samples % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(samples))[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(samples) * self.sketch_bits)
            % 2
        )
        return (
            np.packbits(parity)
            .view(np.uint64)
            .reshape(len(samples), self.sketch_bits // 64)
        )

    def estimated_similarity(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * np.asarray(hamming_distances, float) / self.sketch_bits, 1e-9
        )
        return np.maximum(
            0,
            1
            + self.sketch_bits
            / (4 * self.bands * self.band_rows)
            * np.log(parity_bias),
        )

    def most_differing_bits(self) -> int:
        """Return the Hamming distance that a pair at the threshold exceeds with probability at most `sketch_miss_rate`.

        The distance distribution is computed exactly: each sample differs with probability
        1 - threshold, in which case it flips two random bits.
        """
        set_bit_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
                pmf * set_bit_fraction, -1
            )

        pmf = (set_bit_fraction == 0).astype(float)
        for _ in range(self.bands * self.band_rows):
            pmf = self.threshold * pmf + (1 - self.threshold) * flip_random_bit(
                flip_random_bit(pmf)
            )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.sketch_miss_rate))

    def reaches_threshold(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integers to avoid rounding errors."""
        ratio = Fraction(round(self.threshold * 10**6), 10**6)
        return intersection_sizes * ratio.denominator >= union_sizes * ratio.numerator


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every left sketch and every right sketch."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_word, right_word in zip(left.T, right.T):
        distances += np.bitwise_count(np.bitwise_xor.outer(left_word, right_word))
    return distances
