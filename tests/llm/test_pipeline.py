"""Stage-by-stage tests for the corpus pipeline."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, size, when

import corpus_pipeline
from permitscape.llm.secret_scan import find_secrets
from permitscape.llm.tables import read_table
from permitscape.runtime.scratch import materialize
from tests.faults import assert_recovers_from_shuffle_loss
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
    query_duckdb,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "secrets",
    "size",
    "copies",
    "_row",
    "extra_0",
    "token_ids",
)


def run_stages(spark, docs_df, source_dir):
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], source_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


@pytest.fixture
def source(spark, source, tmp_path):
    """Copy the smallest corpus, appending a fake password to every tenth document."""
    text_with_secret = when(
        col("doc_id") % 10 == 0, concat("text", lit(" password=made-up"))
    )
    docs_df = read_table(spark, source, "documents").withColumn(
        "text", text_with_secret.otherwise(col("text"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "labels.parquet").symlink_to(f"{source}/labels.parquet")
    return str(tmp_path)


def test_each_stage_applies_its_transformation(spark, source, library_ids, tmp_path):
    stage_dfs = run_stages(spark, read_table(spark, source, "documents"), source)
    raw, filtered, deduplicated, redacted, mixed, encoded = (
        sorted(df.collect()) for df in stage_dfs
    )

    labels = dict(query_duckdb("SELECT doc_id, quality FROM labels", source))
    assert set(filtered) < set(raw)
    assert {row.doc_id for row in filtered} & labels.keys() == {
        doc_id for doc_id in labels if labels[doc_id]
    }

    expected_groups = brute_force_near_duplicates([row.text for row in filtered], 80)
    assert (
        deduplicated
        == [row for row, (*_, is_kept) in zip(filtered, expected_groups) if is_kept]
        != filtered
    )

    ids_with_secrets = {
        row.doc_id for row in find_secrets(stage_dfs[2]).collect() if row.secrets
    }
    assert (
        {a.doc_id for a, b in zip(deduplicated, redacted, strict=True) if a != b}
        == ids_with_secrets
        != set()
    )
    assert find_secrets(stage_dfs[3]).filter(size("secrets") > 0).isEmpty()
    assert all(row.n_chars == len(row.text) for row in redacted)

    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}

    token_ids = [np.frombuffer(row.token_ids, "<u4").tolist() for row in encoded]
    assert token_ids == [library_ids(row.text) for row in mixed]
    corpus_pipeline.main(["--source", source, "--output", f"{tmp_path}/tokens"], spark)
    assert sorted(spark.read.parquet(f"{tmp_path}/tokens").collect()) == encoded


def test_edge_case_rows_and_conflicting_columns_pass_through(spark, tmp_path):
    empty_labels_df = make_empty_documents(spark).select(
        "doc_id", lit(1).alias("quality")
    )
    empty_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    stage_dfs = run_stages(
        spark, make_edge_case_documents(spark, *CONFLICTING_COLUMNS), str(tmp_path)
    )
    raw, filtered, deduplicated, redacted, mixed, encoded = (
        Counter(df.collect()) for df in stage_dfs
    )
    assert filtered == raw
    assert {row[:5] for row in deduplicated} == {
        row for row in EDGE_CASE_ROWS if row[0] != 2
    }
    assert redacted == deduplicated <= raw
    assert mixed.keys() <= redacted.keys()
    assert encoded.total() == mixed.total() > 0


def test_empty_corpus_returns_empty_output(spark, source):
    assert run_stages(spark, make_empty_documents(spark), source)[-1].collect() == []


def test_deletes_intermediate_table_after_next_stage_is_written(
    spark, source, monkeypatch, tmp_path
):
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "permitscape.runtime.scratch.shared_folder", lambda _: str(scratch_dir)
    )
    assert corpus_pipeline.run(spark, source).count() > 0
    assert len(list(scratch_dir.iterdir())) == 1


def test_recovers_from_shuffle_loss(spark, source):
    assert_recovers_from_shuffle_loss(spark, lambda: corpus_pipeline.run(spark, source))
