"""Queries that run each operator with production settings on the full tables of a corpus.

The corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars) and ``labels``
(doc_id, quality). Results have one row per document, with digests in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from permitscape.llm import (
    bpe,
    mixing,
    quality_rules,
    secret_scan,
    sharding,
    token_counts,
)
from permitscape.llm.columns import sanitize_text
from permitscape.llm.near_duplicates import NearDuplicateDetector
from permitscape.llm.quality_classifier import QualityModel, fit_quality_model
from permitscape.llm.tables import read_table
from permitscape.llm.vocabulary import Vocabulary, tokenizer_path
from permitscape.runtime.scratch import materialize

REPORTED_SIMILARITY = 0.85
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
N_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def production_vocabulary() -> Vocabulary:
    """Load the vocabulary of the production tokenizer."""
    return Vocabulary.load(tokenizer_path(TOKENIZER_FILE))


def production_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cycling weights 5, 2, 1 for 1.5 epochs in total, at most 2 per source."""
    weights = mixing.cycling_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, TOTAL_EPOCHS, MAX_EPOCHS)


def production_quality_model(docs: DataFrame, corpus_dir: str) -> QualityModel:
    """Fit a classifier on ``docs`` and the corpus labels, excluding the held-out third."""
    labels = read_table(docs.sparkSession, corpus_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return NearDuplicateDetector(REPORTED_SIMILARITY).groups(
        read_table(spark, corpus_dir, "documents")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = production_quality_model(docs, corpus_dir).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus base-rule counts and a digest."""
    scanned = secret_scan.find_secrets(read_table(spark, corpus_dir, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    vocabulary = production_vocabulary()
    encoded = bpe.encode_documents(
        read_table(spark, corpus_dir, "documents"), vocabulary
    )
    decoded = bpe.decode_documents(encoded, vocabulary)
    return decoded.select("doc_id", "n_tokens", *token_checksums())


def token_checksums() -> list[Column]:
    """Return SHA-256 digests of the ``token_ids`` and ``decoded`` columns."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count each document contributes to the production mix and its source's target."""
    mixed = production_mix(read_table(spark, corpus_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is short or repetitive, and whether it is kept."""
    evaluated = quality_rules.apply_rules(
        read_table(spark, corpus_dir, "documents"), report=REPORTED_METRICS
    )
    metrics = {name: col(name) for name in REPORTED_METRICS}
    too_short = quality_rules.TOO_SHORT.fails(metrics)
    base_failed = too_short | quality_rules.REPEATED_PHRASES.fails(metrics)
    return evaluated.select(
        "doc_id", *REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's stored size, checksum, shard, slot, and shard after adding one more."""
    text_bytes = sanitize_text("text").cast("binary")
    entries = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        materialize(entries), N_SHARDS, tie_cols=["text_crc32", "size"]
    )
    return sharded.select(
        *entries.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(col("doc_id"), N_SHARDS + 1).alias("grown_shard"),
    )


def token_lengths(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts and how many code points fit the context window."""
    docs = read_table(spark, corpus_dir, "documents")
    with_byte_counts = docs.withColumn(
        "n_bytes", octet_length(sanitize_text("text")).cast("long")
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    max_prefix_length = token_counts.longest_prefix(
        col("prefix_tokens"), CONTEXT_TOKENS
    )
    truncated_length = when(over_limit, max_prefix_length)
    return token_counts.with_prefix_counts(
        with_byte_counts, production_vocabulary()
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit.alias("over_limit"),
        truncated_length.otherwise(size("prefix_tokens") - 1)
        .cast("long")
        .alias("chars_within_limit"),
    )
