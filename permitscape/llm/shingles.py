"""Vectorized computation of hashed word shingle sets for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from permitscape.llm.batches import lengths_to_offsets, concat_ranges, split_words


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudo-random bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, with A-Z lowercased, and the word count of each text."""
    unique_words, word_indices, n_words = split_words(pc.ascii_lower(texts))
    word_bytes = unique_words.cast(pa.large_binary()).to_pylist()
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[word_indices],
        n_words,
    )


def shingle_sets(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = mix64(hashes) + padded[shift : shift - width]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(offsets, n_shingles)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )
