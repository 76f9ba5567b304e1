"""Circulant MinHash (Li and Li, 2021), which computes full signatures from two permutations."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from permitscape.llm.batches import lengths_to_offsets
from permitscape.llm.shingles import hash_words, mix64, shingle_sets

SKETCH_TYPE = "n_shingles long, digest binary, buckets array<long>"

_SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of ``bands`` * ``rows`` values over shingles of ``width`` words.

    The first permutation, over all 64-bit hashes, maps a set onto a ring of 2**``ring_bits``
    positions. The second permutes those positions. Signature value k is the set's minimum under
    the second permutation circularly shifted by k, so each shingle reads one contiguous slice of
    a single lookup table.

    Sets of similarity s share a band with probability 1 - (1 - s**rows)**bands.
    """

    bands: int = 32
    rows: int = 6
    width: int = 5
    seed: int = 0
    ring_bits: int = 22

    @classmethod
    def catching(
        cls, similarity: float, miss_rate: float, width: int
    ) -> "CirculantMinHash":
        """Create a hasher with the fewest bands that meet a target false negative rate.

        Pairs with the given ``similarity`` are missed with probability at most ``miss_rate``.
        """
        if not (0.5 <= similarity <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "similarity must be from 0.5 to 1, and miss_rate between 0 and 1"
            )
        bands = 1 if similarity == 1 else math.log(miss_rate, 1 - similarity**cls.rows)
        return cls(bands=math.ceil(bands), width=width)

    @cached_property
    def _turns(self) -> np.ndarray:
        """Sliding window view whose row p holds the permuted value of position p at each shift."""
        length = self.bands * self.rows
        permutation = np.arange(1 << self.ring_bits, dtype=np.uint32)
        np.random.default_rng(self.seed).shuffle(permutation)
        return np.lib.stride_tricks.sliding_window_view(
            np.append(permutation, permutation[: length - 1]), length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of shingle hashes."""
        mixed_hashes = mix64(shingles + np.uint64(self.seed))
        positions = (mixed_hashes >> (64 - self.ring_bits)).astype(np.intp)
        min_hashes = np.full(self.bands * self.rows, 1 << self.ring_bits, np.uint32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            permuted = self._turns[positions[start : start + _SHINGLES_PER_STEP]]
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into a 64-bit LSH bucket key, for every signature."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys) + signatures[:, row :: self.rows]
        return keys.view(np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count and, if nonzero, its 128-bit set digest and buckets."""
        sets = shingle_sets(*hash_words(texts), self.width)
        sizes = np.array([len(shingles) for shingles in sets])
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        keys = self.buckets(np.array([self.signature(shingles) for shingles in sets]))
        non_empty = sizes > 0
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets(non_empty * self.bands), keys[non_empty].ravel()
        )
        return pa.StructArray.from_arrays(
            [sizes, pa.array(digests, pa.binary()), buckets],
            ["n_shingles", "digest", "buckets"],
        )
