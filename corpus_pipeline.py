"""Convert raw documents to packed token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Null text is treated as empty, null ids and sources are
treated as ordinary values, extra columns pass through regardless of name, and empty input produces
empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from permitscape.llm import bpe, mixing, queries, secret_scan
from permitscape.llm.near_duplicates import NearDuplicateDetector
from permitscape.llm.tables import read_table
from permitscape.runtime.scratch import materialize_and_clean_up
from permitscape.runtime.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the corpus labels; keep all if unlabeled."""
    scored_df = queries.production_quality_model(docs, sf_dir).score(
        _alias_extra_columns(docs)
    )
    return _restore_columns(scored_df.filter(col("predicted") == 1), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each connected component at similarity >= 0.8."""
    return NearDuplicateDetector(threshold=0.8).drop(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Other rows are unchanged."""
    has_secrets = size("secrets") > 0
    redacted_df = (
        secret_scan.find_secrets(_alias_extra_columns(docs))
        .withColumn("text", secret_scan.redact(col("text"), col("secrets")))
        .withColumn(
            "n_chars", when(has_secrets, length("text")).otherwise(col("n_chars"))
        )
    )
    return _restore_columns(redacted_df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the production source mix, emitting zero, one or two copies of each row."""
    mixed_df = queries.production_mix(_alias_extra_columns(docs))
    return _restore_columns(mixing.repeat_rows(mixed_df, col("copies")), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return id, source, token count, two checksums and packed token ids per row, repeats kept."""
    vocabulary = queries.production_vocabulary()
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id", "source", "n_tokens", *queries.token_checksums(), "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage, so losing an executor only reruns tasks from one stage. The stage's intermediate
    tables and the previous checkpoint are then deleted, so at most two stages' tables exist at once.
    """

    def run_first_stages(n_stages: int) -> DataFrame:
        if n_stages == 1:
            docs = read_table(spark, sf_dir, "documents")
        else:
            docs = materialize_and_clean_up(
                spark, lambda: run_first_stages(n_stages - 1)
            )
        _, stage = STAGES[n_stages - 1]
        return stage(spark, docs, sf_dir)

    return run_first_stages(len(STAGES))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded corpus"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(argv)
    run(spark or build_session(options.master), options.source).write.parquet(
        options.output
    )


def _internal_column_names(docs: DataFrame) -> list[str]:
    indexed_columns = enumerate(docs.columns)
    return [
        name if name in DOCUMENT_COLUMNS else f"extra_{i}"
        for i, name in indexed_columns
    ]


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias extra columns to avoid name collisions with operator output columns."""
    return docs.toDF(*_internal_column_names(docs))


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_internal_column_names(docs)).toDF(*docs.columns)


if __name__ == "__main__":
    main()
