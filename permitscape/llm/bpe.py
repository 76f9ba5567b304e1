"""Byte-pair encoding and decoding in batched NumPy merge rounds."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, length

from permitscape.llm.batches import (
    apply_batched,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_words,
)
from permitscape.llm.characters import find_normalized_matches
from permitscape.llm.columns import sanitize_text, with_replaced_columns
from permitscape.llm.vocabulary import WORD_PATTERN, Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")
# Each distinct word is encoded once per slice, so larger slices are faster but use more memory.
ENCODE_SLICE_BYTES = 4 * 1024 * 1024

_NO_MERGE = np.iinfo(np.int32).max


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    Each text is encoded in full, without a shuffle. No special tokens are inserted, but a special
    token's string in a text is encoded as that token. Null or blank text yields no tokens. All
    rows are preserved, including duplicates, as are all columns not named like an output column.
    """
    packed = apply_batched(
        Encoder(vocabulary), sanitize_text(text_col), "binary", ENCODE_SLICE_BYTES
    )
    n_tokens = floor(length("token_ids") / TOKEN_ID_DTYPE.itemsize)
    return with_replaced_columns(
        with_replaced_columns(docs, token_ids=packed), n_tokens=n_tokens
    )


def decode_documents(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    readable: bool = False,
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add ``decoded``, the space-separated token strings for the packed ids.

    With ``readable``, the output is the space-separated normalized words instead. Null or empty
    ids decode to an empty string, and unknown ids are skipped.
    """
    decoded = apply_batched(Decoder(vocabulary, readable), col(ids_col), "string")
    return with_replaced_columns(encoded_df, decoded=decoded)


class Encoder:
    """Encodes an Arrow array of texts as an array of packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        keys = _pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, chunk_indices, chunks_per_text = split_words(texts)
        ids, starts, counts = self._encode_chunks(chunks)
        packed = ids[
            concat_ranges(starts[chunk_indices], counts[chunk_indices])
        ].astype(TOKEN_ID_DTYPE)
        offsets = (
            lengths_to_offsets(segment_sums(counts[chunk_indices], chunks_per_text))
            * TOKEN_ID_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode chunks of text that contain no ASCII whitespace.

        Returns the token ids, and the start offset and token count of each chunk.
        """
        parts = self.vocabulary.split_specials(
            "".join(f"{c}\n" for c in chunks.to_pylist())
        )
        # A tab is the placeholder for a special token, and a newline terminates a chunk.
        words = find_normalized_matches(
            rf"{WORD_PATTERN}|[\t\n]", "\t".join(parts[::2])
        )
        encoded_words = pa.array(words, pa.string()).dictionary_encode()
        data, lengths = flatten_bytes(encoded_words.dictionary)
        word_token_ids, n_ids = self.merge_words(data, lengths)

        word_indices = encoded_words.indices.to_numpy()
        ids = word_token_ids[
            concat_ranges(lengths_to_offsets(n_ids)[word_indices], n_ids[word_indices])
        ]
        final_ids = self.vocabulary.final_ids
        ids[ids == final_ids[ord("\t")]] = [
            self.vocabulary.specials[part] for part in parts[1::2]
        ]
        ends = np.flatnonzero(ids == final_ids[ord("\n")])
        counts = np.diff(ends, prepend=-1) - 1
        return ids, ends - counts, counts

    def merge_words(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to words given as concatenated bytes and lengths.

        Returns the token ids and the token count per word.

        The symbols of all words share one array, and a parallel array holds the rank of the pair
        starting at each symbol. Each round merges all occurrences of each word's lowest-ranked
        pair, looks up only the new pairs, and removes words with no mergeable pair left.
        """
        offsets = lengths_to_offsets(lengths)
        last_indices = offsets[1:] - 1
        symbols = self.vocabulary.inner_ids[data]
        symbols[last_indices] = self.vocabulary.final_ids[data[last_indices]]
        positions = np.arange(len(data), dtype=np.int32)
        # No merge begins with a word-final token, so a pair across two words never has a rank.
        ranks = self._ranks_at(symbols, positions)
        output_ids = np.full(len(data), -1, np.int32)
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_MERGE
            output_ids[positions[~is_active]] = symbols[~is_active]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[pair_starts] = self.vocabulary.merges[ranks[pair_starts], 2]
            ranks[pair_starts] = -1
            is_active[pair_starts + 1] = False
            lengths = np.add.reduceat(is_active, starts, dtype=np.int64)[
                min_ranks != _NO_MERGE
            ]
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            positions = positions[is_active]
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate((merged, merged[merged > 0] - 1))
            ranks[changed] = self._ranks_at(symbols, changed)
        is_token = output_ids >= 0
        return output_ids[is_token], segment_sums(is_token, np.diff(offsets))

    def _ranks_at(self, symbols: np.ndarray, pair_starts: np.ndarray) -> np.ndarray:
        """Look up the merge ranks of the pairs at ``pair_starts`` by binary search."""
        keys = _pair_keys(
            symbols[pair_starts], symbols.take(pair_starts + 1, mode="clip")
        )
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE)


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in "aaaa", starting from the left."""
    run_start = np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    return pair_starts[(pair_starts - np.maximum.accumulate(run_start)) % 2 == 0]


class Decoder:
    """Decodes an Arrow array of packed token ids into an array of texts."""

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self.readable = readable
        self.tokens = pa.array(
            vocabulary.token_bytes() if readable else vocabulary.spellings
        )

    def __call__(self, packed: pa.Array) -> pa.Array:
        data, n_bytes = flatten_bytes(packed)
        if (n_bytes % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("token ids must be packed as 32-bit integers")
        ids = data.view(TOKEN_ID_DTYPE)
        in_vocab = ids < len(self.tokens)
        offsets = lengths_to_offsets(
            segment_sums(in_vocab, n_bytes // TOKEN_ID_DTYPE.itemsize)
        )
        tokens = pa.LargeListArray.from_arrays(offsets, self.tokens.take(ids[in_vocab]))
        if not self.readable:
            return pc.binary_join(tokens, " ")
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace").rstrip(" ") for text in texts], pa.string()
        )
