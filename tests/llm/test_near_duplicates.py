"""Tests for near-duplicate detection against a brute-force reference, and for its building blocks."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from permitscape.llm import queries, sql
from permitscape.llm.components import connected_components
from permitscape.llm.jaccard import JaccardVerifier
from permitscape.llm.minhash import CirculantMinHash
from permitscape.llm.near_duplicates import NearDuplicateDetector
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    query_duckdb,
    split_words,
)


def shingles(text):
    tokens = [word.encode().lower() for word in split_words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def lowest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, threshold_pct):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in lowest_reachable(shingle_sets, edges).items()
    ]


def make_adversarial_corpus():
    """Build texts that cannot be grouped correctly by comparing against one pivot per bucket."""
    rng = random.Random(3)
    chain_words = split_words(prose("chain", 400))
    shared_prefix = prose("passage", 100)
    original = prose("copies", 200)
    numbered_words = [f"w{i}" for i in range(25)]
    return [
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 12)),
        *(
            replace_words(original, *rng.sample(range(200), rng.randint(1, 3)))
            for _ in range(50)
        ),
        *(f"{shared_prefix} {prose(seed, rng.randint(2, 40))}" for seed in range(60)),
        *(" ".join(numbered_words[:length]) for length in (21, 24)),
        *(" ".join(reversed(numbered_words[:length])) for length in (20, 23)),
        *[
            "Just THREE words",
            "just\tthree\nwords ",
            "just three",
            "É",
            "é",
            "",
            None,
            " ",
        ],
        *[prose("exact")] * 20,
    ]


@pytest.mark.parametrize("block_shingles", [250_000, 1_500, 60])
def test_groups_match_brute_force_for_untiled_tiled_and_oversized_buckets(
    spark, block_shingles
):
    texts = make_adversarial_corpus()
    random.Random(block_shingles).shuffle(texts)
    groups_df = NearDuplicateDetector(0.85, block_shingles=block_shingles).groups(
        documents(spark, texts)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_duplicates(
        texts, 85
    )


def test_text_pruned_from_oversized_bucket_keeps_edges_in_other_buckets(spark):
    texts = [*map(prose, range(20)), replace_words(prose(0), 0)]
    texts_df = make_df(spark, "node long, text string", enumerate(texts))
    buckets = {1: range(20), 2: (0, 20)}
    rows = [
        (bucket, node, 116, node) for bucket, nodes in buckets.items() for node in nodes
    ]
    members_df = make_df(
        spark, "bucket long, node long, n_shingles long, component long", rows
    )
    edges = (
        NearDuplicateDetector(block_shingles=120)
        ._remaining_links(members_df, texts_df)
        .collect()
    )
    assert {frozenset(edge) for edge in edges} == {frozenset((0, 20))}


def test_query_matches_reference_sql(spark, source):
    actual = queries.duplicate_groups(spark, source).collect()
    assert sorted(map(tuple, actual)) == sorted(
        query_duckdb(sql.DUPLICATE_GROUPS, source)
    )
    assert not all(row.kept for row in actual)


def test_groups_edge_case_rows_by_text(spark):
    actual = (
        NearDuplicateDetector()
        .groups(make_edge_case_documents(spark, "row", "digest", "node", "kept"))
        .collect()
    )
    expected = [
        (doc_id, len(shingles(text)), 1 if doc_id == 2 else doc_id, doc_id != 2)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_drop_keeps_one_complete_row_per_group(spark):
    actual = (
        NearDuplicateDetector()
        .drop(make_edge_case_documents(spark, "_row", "_copy", "first"))
        .collect()
    )
    expected = {(*row, "mine", "mine", "mine") for row in EDGE_CASE_ROWS if row[0] != 2}
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert NearDuplicateDetector().groups(make_empty_documents(spark)).collect() == []


def test_signature_is_minimum_over_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=16, rows=4, ring_bits=6)
    singleton_signatures = [
        minhash.signature(np.array([value], np.uint64)) for value in range(1, 6)
    ]
    assert sorted(singleton_signatures[0]) == list(range(64))
    assert all(
        any(
            (np.roll(singleton_signatures[0], shift) == signature).all()
            for shift in range(64)
        )
        for signature in singleton_signatures
    )
    assert (
        minhash.signature(np.arange(1, 6, dtype=np.uint64))
        == np.min(singleton_signatures, axis=0)
    ).all()


def test_signatures_estimate_similarity_and_bands_collide_at_threshold():
    minhash = CirculantMinHash.catching(0.85, 3e-7, 5)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (1000, 200), np.uint64)
    left = np.array([minhash.signature(union[:185]) for union in unions])
    right = np.array([minhash.signature(union[15:]) for union in unions])
    assert (left == right).mean() == pytest.approx(0.85, abs=0.005)
    assert (minhash.buckets(left) == minhash.buckets(right)).any(axis=1).all()
    assert not (minhash.buckets(left[1:]) == minhash.buckets(right[:-1])).any()


def test_batch_of_blank_texts_has_no_buckets():
    empty_result = {"n_shingles": 0, "digest": None, "buckets": []}
    assert CirculantMinHash()(pa.array(["", " \n"])).to_pylist() == [
        empty_result,
        empty_result,
    ]


def test_tile_returns_spanning_forest_instead_of_all_pairs():
    texts = [replace_words(prose(0, 300), position) for position in range(40)]
    ids = list(range(len(texts)))
    tile = pa.table(
        {"node": ids, "component": ids, "probe": [True] * 40, "text": texts}
    )
    edges = JaccardVerifier(Fraction(17, 20), 5).spanning_links(tile).to_pydict()
    assert len(edges["left"]) == 39
    assert set(lowest_reachable(ids, zip(*edges.values())).values()) == {0}


def test_connected_components_handles_chain_and_star_too_large_for_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, n) for n in range(1000, 1080)]
        + [(500, 501)]
    )
    random.Random(0).shuffle(edges)
    actual = dict(
        connected_components(
            make_df(spark, "left long, right long", edges), 60
        ).collect()
    )
    expected = lowest_reachable({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys()
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 3
    )
