"""Shingling, min-max hash signatures, and exact Jaccard verification for a bounded number of shingle sets.

Min-max hashing keeps both the minimum and the maximum of a set under each permutation. Each matches between two
sets with probability equal to their Jaccard similarity, so a signature needs half as many permutations as MinHash.
Its variance is also slightly lower because the two values are sampled without replacement. See Ji et al., "Min-Max
Hash for Jaccard Similarity" (ICDM 2013).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ values) * _MULTIPLIER
    return mixed ^ mixed >> _HALF


class MinMaxHash:
    """Near-duplicate detection using min-max signatures and locality-sensitive hashing (LSH).

    Two sets with similarity ``s`` share no band with probability ``(1 - s ** rows) ** bands``. With the defaults,
    this false negative rate is 2 in a million at exactly 0.75 and 5 in a billion at 0.8. A lower threshold needs
    more bands or fewer rows per band.
    """

    def __init__(
        self,
        threshold: float = 0.75,
        shingle_words: int = 5,
        bands: int = 48,
        rows: int = 5,
        seed: int = 0,
    ):
        if bands % 2 or not 0 < threshold <= 1:
            raise ValueError(
                "The number of bands must be even, and the threshold above 0 and at most 1."
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.shingle_words = shingle_words
        self.bands = bands
        self.rows = rows
        random_bits = np.array(
            [xxh3_64_intdigest(b"%d" % i, seed) for i in range(bands * rows // 2)],
            np.uint64,
        )
        # An odd multiplier and any increment define a permutation of the 32-bit integers.
        self._multipliers = random_bits.astype(np.uint32)[:, None] | np.uint32(1)
        self._increments = (random_bits >> _HALF).astype(np.uint32)[:, None]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct word shingles. A text with too few words is one shingle."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        shingle_hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingle_hashes = _combine_hashes(
                shingle_hashes, word_hashes[offset : offset + len(shingle_hashes)]
            )
        shingle_hashes.sort()
        return shingle_hashes[
            np.concatenate(([True], shingle_hashes[1:] != shingle_hashes[:-1]))
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, followed by the maximum under each."""
        mins = np.full(len(self._multipliers), 0xFFFFFFFF, np.uint32)
        maxes = np.zeros_like(mins)
        for start in range(0, len(shingles), 1024):
            permuted = self._multipliers * shingles[start : start + 1024].astype(
                np.uint32
            )
            permuted += self._increments
            mins = np.minimum(mins, permuted.min(axis=1))
            maxes = np.maximum(maxes, permuted.max(axis=1))
        return np.concatenate((mins, maxes))

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per band for each set. A permutation's min and max fall in different bands."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        ).reshape(-1, self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64) << _HALF
        for row in range(self.rows):
            keys = _combine_hashes(keys, signatures[:, :, row])
        return keys.view(np.int64)

    def components(
        self, shingle_sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge the component labels of sets that share a bucket and meet the threshold on exact Jaccard similarity.

        Pairs already in the same component are skipped, so a near-duplicate cluster costs about one comparison per set.
        """
        labels = labels.copy()
        buckets = self.buckets(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # Shingles unique to one set cannot be in any intersection, which prunes most pairs without comparing them.
        shared_ids = [
            ids[counts[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
        ]
        max_overlap = np.array([len(ids) for ids in shared_ids])
        numerator, denominator = self.threshold.as_integer_ratio()
        in_current_set = np.zeros(len(counts), bool)
        for i in range(1, len(shingle_sets)):
            min_overlap = -(
                -numerator * (sizes[:i] + sizes[i]) // (numerator + denominator)
            )
            candidates = np.flatnonzero(
                (labels[:i] != labels[i])
                & (np.minimum(max_overlap[:i], max_overlap[i]) >= min_overlap)
            )
            candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
            in_current_set[shared_ids[i]] = True
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if (
                    np.count_nonzero(in_current_set[shared_ids[candidate]])
                    >= min_overlap[candidate]
                ):
                    labels[labels == labels[i]] = labels[candidate]
                    candidates = candidates[labels[candidates] != labels[i]]
            in_current_set[shared_ids[i]] = False
        return labels
