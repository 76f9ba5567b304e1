"""Tests for BPE encoding, decoding and prefix token counts against the tokenizers library."""

import hashlib
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from permitscape.llm import bpe, queries, token_counts
from permitscape.llm.batches import iter_slices
from permitscape.llm.vocabulary import Vocabulary, tokenizer_path
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    query_duckdb,
)

# Tokenizer edge cases: contractions, special tokens, Unicode composition, case, unusual whitespace.
FRAGMENTS = [
    *"'relsvT1!é😀İΣ ́각 \t\n\x00\x1c\x85 ̣",
    *["the", "ing", "aaaa", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"],
    # A capital, a letter, a digit, marks and a composing pair defined only in some Unicode versions.
    *"\ua7cb\u088f\U00011de0\u07fd\u1df6\U00011935\U00011930",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def unpacked(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return token_counts.PrefixCounter(vocabulary)


@hypothesis_settings
@given(texts=edge_case_texts)
def test_token_ids_match_library(encoder, library_ids, texts):
    packed = encoder(pa.array(texts)).to_pylist()
    assert list(map(unpacked, packed)) == list(map(library_ids, texts))


@hypothesis_settings
@given(texts=edge_case_texts)
def test_prefix_counts_match_encoding_each_prefix(counter, library_ids, texts):
    expected = [
        [len(library_ids(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    assert counter(pa.array(texts)).to_pylist() == expected


def test_full_vocabulary_and_very_long_words_match_library(
    vocabulary, encoder, counter, library_ids
):
    vocabulary_text = b"".join(vocabulary.token_bytes()).decode(errors="ignore")
    texts = pa.array(
        [vocabulary_text, "a" * 50_001, "".join(filter(str.isalpha, prose(0, 4_000)))]
    )
    expected = list(map(library_ids, texts.to_pylist()))
    assert list(map(unpacked, encoder(texts).to_pylist())) == expected
    assert [counts[-1] for counts in counter(texts).to_pylist()] == list(
        map(len, expected)
    )


@pytest.mark.parametrize("setting", ["a{}b", "!{}!", "a\u0345{}\u0301b"])
def test_matches_library_across_unicode_scripts_and_versions(
    encoder, counter, library, setting
):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_chars)
    sensitive_chars = regex.findall(r"[\p{Lu}\p{Lt}\p{M}\p{N}\p{Z}\p{Cc}]", all_chars)
    sampled_chars = {*sensitive_chars, *assigned_chars[::37]}
    variants = sorted(
        sampled_chars | {unicodedata.normalize("NFD", char) for char in sampled_chars}
    )
    texts = [setting.format(variant) for variant in variants]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert list(map(unpacked, encoder(pa.array(texts)).to_pylist())) == expected
    assert [counts[-1] for counts in counter(pa.array(texts)).to_pylist()] == list(
        map(len, expected)
    )


def test_prefix_counts_handle_long_run_of_combining_marks(counter, library_ids):
    text = "e" + "\u0301" * 100_000 + "\u0323x"
    [counts] = counter(pa.array([text])).to_pylist()
    ends = [1, 2, 3, 4, 777, len(text) - 2, len(text) - 1, len(text)]
    assert [counts[end] for end in ends] == [
        len(library_ids(text[:end])) for end in ends
    ]


def test_prefix_counts_stay_exact_when_cache_overflows(vocabulary, counter):
    small_cache_counter = token_counts.PrefixCounter(vocabulary, 20)
    texts = pa.array([prose(1).title()])
    assert small_cache_counter(texts) == counter(texts)
    assert len(small_cache_counter.states) <= 20


def test_encode_decode_and_count_handle_edge_case_rows(
    spark, vocabulary, library, library_ids
):
    docs = make_edge_case_documents(
        spark, "token_ids", "n_tokens", "decoded", "prefix_tokens", "ids"
    )
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary), vocabulary
    )
    counts_df = token_counts.with_prefix_counts(docs, vocabulary)
    assert "Exchange" not in get_physical_plan(decoded_df) + get_physical_plan(
        counts_df
    )
    for rows in (counts_df.collect(), decoded_df.collect()):
        assert_preserves_edge_case_rows(rows, "ids")
        assert [row.n_tokens for row in rows] == [
            len(library_ids(row.text)) for row in rows
        ]
    for row in rows:
        assert unpacked(row.token_ids) == library_ids(row.text)
        assert row.decoded == library.decode(
            library_ids(row.text), skip_special_tokens=False
        )


def test_readable_decoding_restores_normalized_words(spark, vocabulary):
    encoded_df = bpe.encode_documents(
        documents(spark, ["Café  isn't😀<|endoftext|>42"]), vocabulary
    )
    decoded_text = (
        bpe.decode_documents(encoded_df, vocabulary, readable=True).first().decoded
    )
    assert decoded_text == "café isn 't 😀 <|endoftext|> 4 2"


def test_null_and_unknown_ids_decode_to_empty_string(spark, vocabulary):
    rows = [(None,), (b"",), (np.array([10**6, 0], "<u4").tobytes(),)]
    decoded_df = bpe.decode_documents(
        make_df(spark, "token_ids binary", rows), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "!"]


def test_truncate_returns_longest_prefix_within_token_budget(
    spark, vocabulary, library_ids
):
    text = "Internationalization isn't 😀 trivial."
    counts = [len(library_ids(text[:end])) for end in range(len(text) + 1)]
    counts_col, n = col("prefix_tokens"), col("n")
    result_df = (
        token_counts.with_prefix_counts(documents(spark, [text]), vocabulary)
        .withColumn("n", explode(sequence(lit(0), lit(50))))
        .select(n, token_counts.truncate(col("text"), counts_col, n), counts_col)
        .withColumn("prefix_tokens", token_counts.tokens_in_prefix(counts_col, n))
    )
    for budget, truncated, count in result_df.collect():
        assert (
            truncated
            == text[
                : max(end for end, n_tokens in enumerate(counts) if n_tokens <= budget)
            ]
        )
        assert count == len(library_ids(text[:budget]))


def test_token_queries_match_library(spark, source, library, library_ids):
    texts = query_duckdb("SELECT doc_id, text FROM documents ORDER BY 1", source)
    digests = sorted(queries.token_digests(spark, source).collect())
    lengths = sorted(queries.token_lengths(spark, source).collect())
    for (doc_id, text), digest, length in zip(texts, digests, lengths, strict=True):
        ids = library_ids(text)
        contents = [
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        ]
        assert digest == (
            doc_id,
            len(ids),
            *(hashlib.sha256(c).hexdigest() for c in contents),
        )
        assert length[:4] == (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        assert len(library_ids(text[: length.chars_within_limit])) <= 2048


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded_df = bpe.encode_documents(make_empty_documents(spark), vocabulary)
    assert bpe.decode_documents(encoded_df, vocabulary).collect() == []
    assert (
        token_counts.with_prefix_counts(
            make_empty_documents(spark), vocabulary
        ).collect()
        == []
    )


def test_unsupported_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(tokenizer_path("byte_bpe_50k.json"))


def test_iter_slices_covers_batch_in_order_and_bounds_slice_size():
    texts = ["x" * size for size in (0, 3, 50, 4, 4, 4, 0, 9)]
    parts = [part.to_pylist() for part in iter_slices(pa.array(texts), 10)]
    assert sum(parts, []) == texts
    assert all(len("".join(part[:-1])) < 10 for part in parts)
