"""Vocabulary and merges of a BPE tokenizer with end-of-word suffixes, from tokenizers JSON."""

import json
import os
from dataclasses import dataclass

import numpy as np
import regex

# Pre-tokenization and normalization rules, as declared in the supported tokenizer files.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else to the next code point from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(fallback_codes))
        for b in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Token strings indexed by ID, and ``merges`` with one (left, right, merged) ID row per rank.

    ``inner_ids`` and ``final_ids`` map each byte to its word-internal and word-final token ID.
    """

    spellings: list[str]
    merges: np.ndarray
    inner_ids: np.ndarray
    final_ids: np.ndarray
    specials: dict[str, int]
    word_end: str

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, raising ``ValueError`` if its configuration is unsupported."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _has_supported_rules(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        ids = spec["model"]["vocab"]
        word_end = spec["model"]["end_of_word_suffix"]
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        ]
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
        if (np.diff(merges[:, 2]) <= 0).any() or (
            merges[:, :2].max(axis=1) >= merges[:, 2]
        ).any():
            raise ValueError(
                f"in {path}, each merge must make a new token from earlier ones"
            )
        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {token_id: token for token, token_id in (ids | specials).items()}
        return cls(
            spellings=[id_to_token[token_id] for token_id in range(len(id_to_token))],
            merges=merges,
            inner_ids=np.array([ids[c] for c in byte_alphabet()], np.int32),
            final_ids=np.array([ids[c + word_end] for c in byte_alphabet()], np.int32),
            specials=specials,
            word_end=word_end,
        )

    def split_specials(self, text: str) -> list[str]:
        """Split into alternating plain text and special tokens, with plain text at both ends."""
        if not any(special in text for special in self.specials):
            return [text]
        longest_first = sorted(self.specials, key=len, reverse=True)
        return regex.split(f"({'|'.join(map(regex.escape, longest_first))})", text)

    def token_bytes(self) -> list[bytes]:
        """Return each token's bytes. A space, which no word contains, marks the end of a word."""
        id_to_bytes = [b""] * len(self.spellings)
        for byte in range(256):
            id_to_bytes[self.inner_ids[byte]] = bytes([byte])
            id_to_bytes[self.final_ids[byte]] = bytes([byte]) + b" "
        for left, right, merged in self.merges.tolist():
            id_to_bytes[merged] = id_to_bytes[left] + id_to_bytes[right]
        for special, token_id in self.specials.items():
            id_to_bytes[token_id] = special.encode() + b" "
        return id_to_bytes


def _has_supported_rules(spec: dict) -> bool:
    normalizers = (spec.get("normalizer") or {}).get("normalizers", [])
    pre_tokenizers = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        spec["model"].get("type") == "BPE"
        and bool(spec["model"].get("end_of_word_suffix"))
        and [step["type"] for step in normalizers] == NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not any(
            token["normalized"]
            or token["single_word"]
            or regex.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        )
    )
