"""Tests for behavior that matters on a cluster: data skew, scan pruning and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from permitscape.jobs.permits import annual_by_borough, annual_by_type
from permitscape.jobs.quality import duplicate_permit_groups
from permitscape.jobs.transit import vacant_sites_near_transit
from permitscape.operators.ranking import top_n_per_group
from permitscape.operators.relational import lookup_join
from permitscape.plans.extracts import filter_permits
from permitscape.plans.lots import CAPPED_MEASURES, build_cap_report
from permitscape.runtime.concurrency import run_concurrently
from permitscape.runtime.scratch import (
    materialize_and_clean_up,
    materialize,
    scratch_scope,
    shared_folder,
)
from permitscape.settings import ExtractSettings
from permitscape.sources.raw import read_raw
from permitscape.sources.schemas import PERMITS


@pytest.fixture
def plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    df = spark.range(60_000, numPartitions=6)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id", "md5(string(id)) AS note"
    )


@pytest.mark.parametrize("job", [annual_by_borough, vacant_sites_near_transit])
def test_rank_filters_are_applied_before_shuffle(spark, source, plan, job):
    physical_plan = plan(job(spark, source))
    partial_limit_count = len(
        re.findall(r"row_number\(\), \d+, Partial", physical_plan)
    )
    assert (
        partial_limit_count
        == physical_plan.count("[row_number() windowspecdefinition")
        > 0
    )


def test_top_n_per_group_limits_rows_per_partition_before_shuffle(skewed, plan):
    assert "row_number(), 2, Partial" in plan(
        top_n_per_group(skewed, ["key"], ["id"], 2)
    )


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(
    skewed, plan, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    assert "skew=true" in plan(
        lookup_join(skewed, skewed.groupBy("key").agg(F.max("id")), ["key"])
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, source, plan):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", plan(annual_by_type(spark, source))
    ).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "borough",
        "bin__",
        "filing_date",
        "permit_type",
    }
    settings = ExtractSettings()
    filtered_df = filter_permits(
        read_raw(spark, source, PERMITS), settings.filed_since, settings.permit_types
    )
    assert "In(permit_type, [A1,NB])" in plan(filtered_df)


def test_distinct_counts_are_computed_only_for_duplicate_permits(spark, source, plan):
    physical_plan = plan(duplicate_permit_groups(spark, source))
    operators = re.findall(r"Expand|LeftSemi|Scan parquet", physical_plan)
    assert operators[:3] == ["Expand", "LeftSemi", "Scan parquet"]


def test_cap_report_counts_capped_values_without_expanding_rows(spark, plan):
    lots_df = spark.range(10).selectExpr(
        *[f"double(nullif(id, 0)) AS {n}" for n in CAPPED_MEASURES]
    )
    report_df = build_cap_report(
        lots_df, dict(zip(CAPPED_MEASURES, (7.5, 9.0, 0.0, None)))
    )
    assert "Expand" not in plan(report_df)
    assert {name: stats for name, *stats in report_df.collect()} == {
        "assesstot": [9, 7.5, 2, 9.0],
        "value_per_sqft": [9, 9.0, 0, 9.0],
        "bldgarea": [9, 0.0, 9, 9.0],
        "far_proxy": [9, None, 0, 9.0],
    }


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope():
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and unscoped_path.is_relative_to(
        urlparse(shared_folder(spark)).path
    )


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_files = []

    def compute():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.agg(F.sum("id"))

    assert materialize_and_clean_up(spark, compute).collect() == [(3,)]
    assert intermediate_files and not any(path.exists() for path in intermediate_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
