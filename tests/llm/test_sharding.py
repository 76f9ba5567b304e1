"""Tests for jump hashing (against a pure-Python reference) and shard and slot invariants."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from permitscape.llm import queries
from permitscape.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    assert_native_plan,
    make_empty_documents,
    make_edge_case_documents,
    query_duckdb,
)


def reference_jump_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


@pytest.mark.parametrize("n_shards", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, n_shards):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    shards_df = make_df(spark, "key long", zip(keys)).select(
        jump_hash(col("key"), n_shards)
    )
    assert [shard for (shard,) in shards_df.collect()] == [
        reference_jump_hash(k, n_shards) for k in keys
    ]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = find_moved_rows(spark.range(50_000), 24, 25, "id").collect()
    assert {row.shard for row in moved_rows} == {24}
    assert len(moved_rows) == pytest.approx(2_000, rel=0.08)


def test_shards_are_balanced_and_slots_are_independent_of_partitioning(
    spark, configure
):
    sharded_df = assign_shards(spark.range(24_000), 24, "id")
    assert_native_plan(sharded_df)
    rows = sorted(sharded_df.select("id", "shard", "slot").collect())
    assert_contiguous_slots(rows)
    assert all(
        880 < size < 1120 for size in Counter(row.shard for row in rows).values()
    )
    configure({"spark.sql.shuffle.partitions": "50"})
    repartitioned_df = assign_shards(spark.range(24_000).repartition(5), 24, "id")
    assert sorted(repartitioned_df.select("id", "shard", "slot").collect()) == rows


def test_edge_case_rows_get_slots_and_duplicate_keys_share_a_shard(spark):
    docs = make_edge_case_documents(spark, "shard", "slot", "count", "_draw", "_part")
    rows = assign_shards(docs, 3, tie_cols=["text"]).collect()
    assert_preserves_edge_case_rows(rows, "count", "_draw", "_part")
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_manifest_lists_sizes_checksums_and_shard_after_resharding(spark, source):
    texts = query_duckdb(
        "SELECT doc_id, encode(text) FROM documents ORDER BY 1", source
    )
    rows = sorted(queries.shard_manifest(spark, source).collect())
    assert [row[:4] for row in rows] == [
        (n, len(t) + 8, zlib.crc32(t), "key") for n, t in texts
    ]
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert_contiguous_slots(rows)


def test_written_shards_match_shard_assignment(spark, tmp_path):
    write_shards(spark.range(100), str(tmp_path / "shards"), 4, "id")
    expected = assign_shards(spark.range(100), 4, "id").select("id", "shard").collect()
    assert sorted(spark.read.parquet(str(tmp_path / "shards")).collect()) == sorted(
        expected
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(make_empty_documents(spark), 24).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(make_empty_documents(spark), 0)
