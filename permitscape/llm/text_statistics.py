"""Vectorized, language-agnostic document statistics for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from permitscape.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
    split_words,
)
from permitscape.llm.shingles import mix64, shingle_sets

_BYTE_CLASSES = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "full_stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "symbol": "#*$%&|<>{}[]\\^~=_",
    "line_break": "\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. An empty text yields all zeros."""
    columns = (
        *_word_statistics(texts),
        _duplicate_line_ratio(texts),
        _byte_class_ratios(texts),
    )
    return np.column_stack(columns)


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    distinct_words, word_ids, n_words = split_words(texts)
    word_lengths = pc.utf8_length(distinct_words).to_numpy()
    has_no_letters = ~pc.match_substring_regex(distinct_words, r"\pL").to_numpy(
        zero_copy_only=False
    )
    n_distinct, mode_counts = _distinct_and_mode_counts(word_ids, n_words)
    trigram_sets = shingle_sets(mix64(word_ids.astype(np.uint64) + 1), n_words, 3)
    n_repeats = np.maximum(
        n_words - 2 - np.array([len(trigrams) for trigrams in trigram_sets]), 0
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[word_ids], n_words)

    class_counts = map(
        sum_per_text, (word_lengths <= 3, word_lengths > 12, has_no_letters)
    )
    counts = (*class_counts, n_distinct, mode_counts, n_repeats)
    inv_n_words = 1 / np.maximum(n_words, 1)
    return [
        np.log1p(n_words),
        np.log1p(sum_per_text(word_lengths) * inv_n_words),
        *(n * inv_n_words for n in counts),
    ]


def _duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    lines_per_text = pc.list_value_length(lines).to_numpy()
    n_lines = segment_sums(is_non_blank.to_numpy(zero_copy_only=False), lines_per_text)
    codes = lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    return (n_lines - _distinct_and_mode_counts(codes, n_lines)[0]) / np.maximum(
        n_lines, 1
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, lengths = flatten_bytes(texts)
    membership = np.array(
        [[chr(b) in chars for chars in _BYTE_CLASSES.values()] for b in range(256)]
    )
    counts = [
        np.bincount(text, minlength=256)
        for text in np.split(data, lengths_to_offsets(lengths)[1:-1])
    ]
    return np.array(counts, float) @ membership / np.maximum(lengths, 1)[:, None]


def _distinct_and_mode_counts(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count and the frequency of the mode for each segment of ``codes``."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    packed_keys, counts = np.unique(segment_ids << 32 | codes, return_counts=True)
    mode_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(mode_counts, packed_keys >> 32, counts)
    return np.bincount(packed_keys >> 32, minlength=len(lengths)), mode_counts
