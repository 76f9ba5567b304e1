"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is a valid byte-pair encoding (BPE) if and only if every pair of adjacent tokens
is itself a valid encoding (van Antwerpen and Neubeck, 2024). Of the tokens ending at a given
position, only one is therefore compatible with the last token of the preceding prefix, and

    count[i] = count[i - length(last token at i)] + 1.

The prefix counts give the truncation point for any token budget without re-encoding. They are not
monotonic: a complete word often takes fewer tokens than one of its prefixes.
"""

import unicodedata
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import accumulate
from operator import attrgetter, getitem

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    size,
    transform,
    when,
)

from permitscape.llm.batches import (
    apply_batched,
    flatten_bytes,
    lengths_to_offsets,
    broadcast_kernel,
    concat_ranges,
    split_words,
)
from permitscape.llm.characters import normalize_nfc, classify_char, lower
from permitscape.llm.columns import sanitize_text, with_replaced_columns
from permitscape.llm.vocabulary import CONTRACTIONS, Vocabulary

# A worker clears its transition cache when it reaches this many states (about 200 MB).
MAX_STATES = 250_000
# Each distinct word is counted once per slice, so larger slices are faster but use more memory.
COUNT_SLICE_BYTES = 4 * 1024 * 1024

_BLOCK_CHARACTERS = 16_384
_MAX_CACHED_CHARACTERS = 65_536
# Maps each proper prefix of a contraction to the character class of its last character.
_CONTRACTION_PREFIXES = {
    w[:end]: classify_char(w[end - 1]) for w in CONTRACTIONS for end in range(1, len(w))
}
# Matches a base character and any following characters that NFC may compose or reorder.
_COMBINING_SEQUENCE_PATTERN = regex.compile(
    r"(?s)(.?[\P{ccc=0}\p{NFC_QC=M}\p{NFC_QC=N}]+)"
)


def with_prefix_counts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens`` and ``n_tokens`` columns without a shuffle.

    ``prefix_tokens[i]`` is the token count of the first i code points encoded on their own, and
    ``n_tokens`` is the last element. No special tokens are added; any in the text count as one
    token each. Null or empty text yields [0], and long text is never truncated. All rows are
    preserved, including duplicates. Input columns are kept unless an output column replaces them.
    """
    counter = broadcast_kernel(docs.sparkSession, PrefixCounter(vocabulary))
    prefix_counts = apply_batched(
        counter, sanitize_text(text_col), "array<int>", COUNT_SLICE_BYTES
    )
    total = element_at("prefix_tokens", -1).cast("long")
    return with_replaced_columns(
        with_replaced_columns(docs, prefix_tokens=prefix_counts), n_tokens=total
    )


def tokens_in_prefix(prefix_tokens: Column, n_characters: Column) -> Column:
    """Return the token count of a text truncated to at most ``n_characters`` code points."""
    return get(prefix_tokens, least(n_characters, size(prefix_tokens) - 1).cast("int"))


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the most code points that fit in ``budget`` tokens, or null for a negative budget."""
    return array_max(
        transform(prefix_tokens, lambda count, i: when(count <= budget, i))
    )


def truncate(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that fits in ``budget`` tokens."""
    return F.left(text, longest_prefix(prefix_tokens, budget))


class _WordDPTable:
    """Evaluates the token count recurrence over the bytes of a single word.

    A frontier is the part of the DP table that later bytes can still depend on. It has one entry
    per possible start of an incomplete token: the previous token, the pending bytes since that
    position, and the token count at that position relative to the word's current count.
    """

    EMPTY = ((None, b"", 0),)

    def __init__(self, vocabulary: Vocabulary):
        merges = vocabulary.merges.tolist()
        special_ids = set(vocabulary.specials.values())
        self.ids = {
            t: n for n, t in enumerate(vocabulary.token_bytes()) if n not in special_ids
        }
        self.stems = {
            t[:end] for t in self.ids for end in range(1, len(t.rstrip(b" ")))
        }
        self.parts = {merged: (left, right) for left, right, merged in merges}
        self.merged = {pair: merged for merged, pair in self.parts.items()}

    def extend(self, frontier: tuple, text: str) -> tuple[tuple, int]:
        """Return the frontier after consuming ``text`` and the change in the word's token count."""
        delta, token_prefixes = 0, self.stems
        for byte in text.encode():
            candidates = [
                (prev_token, pending + bytes([byte]), n)
                for prev_token, pending, n in frontier
            ]
            _, final_count = self._last_token(candidates, b" ")
            last_token, inner_count = self._last_token(candidates, b"")
            active = [
                (token, pending, n - final_count)
                for token, pending, n in candidates
                if pending in token_prefixes
            ]
            frontier = (*active, (last_token, b"", inner_count - final_count))
            delta += final_count
        return frontier, delta

    def _last_token(self, candidates: list[tuple], suffix: bytes) -> tuple[int, int]:
        for prev_token, pending, count in candidates:
            token = self.ids.get(pending + suffix)
            if token is not None and (
                prev_token is None or self._stay_apart(prev_token, token)
            ):
                return token, count + 1
        raise ValueError(
            "the vocabulary has a token that is not the encoding of its own bytes"
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are the valid encoding of their concatenated bytes.

        Merges are undone in reverse rank order (token IDs increase with rank). The pair is invalid
        if the two symbols at the boundary ever have a higher-priority merge. Ties go to the left.
        """
        id_limit = len(self.ids)
        while self.merged.get((left, right), id_limit) >= id_limit:
            if left in self.parts and (left > right or right not in self.parts):
                id_limit, left = left, self.parts[left][1]
            elif right in self.parts:
                id_limit, right = right + 1, self.parts[right][0]
            else:
                return True
        return False


class _State(dict):
    """Automaton state for a prefix, lazily mapping each next character to the next state.

    ``word`` is the character class of the current word, or its text while it could still become a
    contraction. ``change`` is the token count delta from the last character.
    """

    __slots__ = ("counter", "word", "frontier", "change")

    def __missing__(self, char: str) -> "_State":
        next_state = self[char] = self.counter.advance(self, char)
        return next_state


class PrefixCounter:
    """Maps an Arrow array of texts to an array of prefix token counts.

    Each step of the recurrence depends only on the frontier and the next character, so transitions
    are memoized and most characters cost a single dictionary lookup.
    """

    def __init__(self, vocabulary: Vocabulary, max_states: int = MAX_STATES):
        self.vocabulary = vocabulary
        self.max_states = max_states
        self.states: dict[tuple, _State] = {}

    @cached_property
    def table(self) -> _WordDPTable:
        return _WordDPTable(self.vocabulary)

    @cached_property
    def describe(self) -> Callable[[str], tuple[str, str]]:
        """Cached function that returns a character's lowercase form and character class."""
        return lru_cache(_MAX_CACHED_CHARACTERS)(
            lambda char: (lower(char), classify_char(char))
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        # Tokens never span whitespace, so a whitespace-delimited chunk has the same deltas anywhere.
        chunks, chunk_ids, _ = split_words(texts)
        order = pc.sort_indices(chunks).to_numpy()
        lengths = pc.utf8_length(chunks).to_numpy()
        starts = np.empty(len(chunks), np.int64)
        starts[order] = lengths_to_offsets(lengths[order] + 1)[:-1]
        chunk_deltas = np.array(
            self._changes(" ".join(chunks.take(order).to_pylist())), np.int8
        )

        data, _ = flatten_bytes(texts)
        lead_bytes = data[data >> 6 != 0b10]
        is_space = (lead_bytes == 0x20) | ((lead_bytes >= 0x09) & (lead_bytes <= 0x0D))
        deltas = np.zeros(len(lead_bytes), np.int8)
        deltas[~is_space] = chunk_deltas[
            concat_ranges(starts[chunk_ids], lengths[chunk_ids])
        ]

        n_entries = pc.utf8_length(texts).to_numpy() + 1
        totals = np.cumsum(
            np.insert(deltas, lengths_to_offsets(n_entries - 1)[:-1], 0), dtype=np.int32
        )
        offsets = lengths_to_offsets(n_entries)
        return pa.ListArray.from_arrays(
            offsets, totals - np.repeat(totals[offsets[:-1]], n_entries)
        )

    def _changes(self, text: str) -> list[int]:
        """Return the token count delta for each character of ``text``."""
        deltas: list[int] = []
        parts = self.vocabulary.split_specials(text)
        for plain, special in zip(parts[::2], parts[1::2]):
            # A special token counts as ordinary text until its last character.
            self._scan(plain + special[:-1], deltas)
            deltas.append(1 - sum(deltas[len(deltas) - len(special) + 1 :]))
        self._scan(parts[-1], deltas)
        return deltas

    def _scan(self, text: str, deltas: list[int]) -> None:
        """Append the token count deltas for a text that contains no special tokens."""
        parts = (
            [text]
            if unicodedata.is_normalized("NFC", text)
            else _COMBINING_SEQUENCE_PATTERN.split(text)
        )
        state = self._follow(self._between_words(), parts[0], deltas)
        for cluster, plain in zip(parts[1::2], parts[2::2]):
            state = self._follow(
                self._follow_cluster(state, cluster, deltas), plain, deltas
            )

    def _follow_cluster(
        self, start_state: _State, cluster: str, deltas: list[int]
    ) -> _State:
        """Consume a combining sequence, renormalizing at each mark as it may alter earlier text.

        A repeat of the last uncomposed mark needs no renormalization, which keeps long runs linear.
        """
        state, composed, total_delta = start_state, "", 0
        for end, char in enumerate(cluster, 1):
            if composed.endswith(char) and unicodedata.combining(char):
                state = self._follow(state, char, deltas)
            else:
                composed = normalize_nfc(cluster[:end])
                composed_deltas = []
                state = self._follow(start_state, composed, composed_deltas)
                deltas.append(sum(composed_deltas) - total_delta)
            total_delta += deltas[-1]
        return state

    def _follow(self, state: _State, text: str, deltas: list[int]) -> _State:
        for start in range(0, len(text), _BLOCK_CHARACTERS):
            path = list(
                accumulate(
                    text[start : start + _BLOCK_CHARACTERS], getitem, initial=state
                )
            )
            deltas += map(attrgetter("change"), path[1:])
            state = path[-1]
        return state

    def advance(self, state: _State, char: str) -> _State:
        """Return the next state after consuming one character of NFC-normalized text."""
        lowercase, char_class = self.describe(char)
        if lowercase != char:
            deltas: list[int] = []
            lowercase_state = self._follow(state, lowercase, deltas)
            return self._state(
                lowercase_state.word, lowercase_state.frontier, sum(deltas)
            )
        word = state.word
        extended_word = state.word + char
        if extended_word in CONTRACTIONS:
            delta = (
                self._count(extended_word)
                - self._count(word[0])
                - self._count(word[1:])
            )
            return self._state("space", _WordDPTable.EMPTY, delta)
        if char_class == "space":
            return self._between_words()
        continues_word = (
            char_class != "number"
            and char_class == _CONTRACTION_PREFIXES.get(word, word)
        )
        if extended_word in _CONTRACTION_PREFIXES:
            char_class = extended_word
        elif not continues_word and word != "space":
            return self._between_words()[char]
        elif not continues_word and char in _CONTRACTION_PREFIXES:
            char_class = char
        frontier = state.frontier if continues_word else _WordDPTable.EMPTY
        return self._state(char_class, *self.table.extend(frontier, char))

    def _between_words(self) -> _State:
        return self._state("space", _WordDPTable.EMPTY, 0)

    def _count(self, word: str) -> int:
        return self.table.extend(_WordDPTable.EMPTY, word)[1]

    def _state(self, *key) -> _State:
        state = self.states.get(key)
        if state is None:
            if len(self.states) >= self.max_states:
                while self.states:
                    self.states.popitem()[1].clear()
            state = self.states[key] = _State()
            state.counter, (state.word, state.frontier, state.change) = self, key
        return state
