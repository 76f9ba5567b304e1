"""Unicode normalization, lowercasing and character classification using the tokenizers library.

Python, ``regex`` and ``tokenizers`` each use a different Unicode version and disagree on thousands
of characters. ``tokenizers`` defines how a tokenizer file behaves, so its tables are authoritative.
"""

import re
import unicodedata

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Unicode blocks on which all three agree, excluding newline: Latin, Greek, Cyrillic, general
# punctuation, kana, the common ideographs and Hangul syllables.
_STABLE_CHAR_RANGES = r"\x00-\x09\x0B-ԯḀ-⁯　-ヿ一-鿕가-힣"
_UNSTABLE_LINE_PATTERN = re.compile(rf"(?m)^([{_STABLE_CHAR_RANGES}]*+.+)")
_CHAR_CLASSES = {"letter": r"\p{L}", "space": r"\s", "number": r"\p{N}"}


def normalize_nfc(text: str) -> str:
    """Normalize ``text`` to its canonical composition (NFC)."""
    return normalizers.NFC().normalize_str(text)


def lower(text: str) -> str:
    """Lowercase each character independently, so the Greek final sigma rule does not apply."""
    return normalizers.Lowercase().normalize_str(text)


def classify_char(character: str) -> str:
    """Classify a character as "letter", "space", "number" or "other"."""
    for char_class, pattern in _CHAR_CLASSES.items():
        if not normalizers.Replace(Regex(pattern), "").normalize_str(character):
            return char_class
    return "other"


def find_normalized_matches(pattern: str, text: str) -> list[str]:
    """Find all matches of ``pattern`` in the NFC-normalized, lowercased ``text``.

    Matches must not span lines. Lines containing only characters in ``_STABLE_CHAR_RANGES`` take
    a faster Python path that gives the same result.
    """
    fast_regex = regex.compile(pattern)
    exact_splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    matches: list[str] = []
    for index, part in enumerate(_UNSTABLE_LINE_PATTERN.split(text)):
        if index % 2:
            matches += (
                word
                for word, _ in exact_splitter.pre_tokenize_str(
                    lower(normalize_nfc(part))
                )
            )
        else:
            matches += fast_regex.findall(
                unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            )
    return matches
