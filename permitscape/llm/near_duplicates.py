"""Near-duplicate detection using MinHash LSH with exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated into a single node.
2. Nodes that share a signature band fall into the same bucket. Each node is compared only with
   the bucket's pivot, which connects a cluster of near duplicates in linear time.
3. If a bucket's non-pivot nodes still span several components, it is split into tiles of bounded
   size. The remaining comparisons run per tile, keeping only edges that merge components.

Any two matching documents that share a bucket therefore end up in the same group. Bucket sizes are
not capped, the full list of pairs is never built, and texts are materialized only for nodes in
colliding buckets.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from permitscape.llm.batches import apply_batched
from permitscape.llm.columns import unique_column_name, sanitize_text
from permitscape.llm.components import connected_components
from permitscape.llm.jaccard import JaccardVerifier
from permitscape.llm.minhash import SKETCH_TYPE, CirculantMinHash
from permitscape.llm.tables import join_narrow_table
from permitscape.operators.ranking import deduplicate_by_key, top_n_per_group
from permitscape.operators.relational import lookup_join
from permitscape.runtime.scratch import materialize_and_clean_up, materialize

# Comparison cost also grows with the number of texts, so limit how many short ones fit in a block.
MAX_TEXTS_PER_BLOCK = 256
# Above this many blocks per bucket, pruning by shingle counts costs less than the tiles it saves.
HOT_BUCKET_BLOCKS = 16


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and shingles of ``width`` words are
    compared by their 64-bit hashes. The number of bands is chosen so that a pair exactly at the
    threshold is missed with probability at most ``miss_rate``. A tile holds two blocks of about
    ``block_shingles`` shingles each.

    Null texts and texts without words never match. Each row is compared on its own full text, even
    if its id is duplicated or null. Other columns are ignored.
    """

    threshold: float = 0.8
    width: int = 5
    miss_rate: float = 3e-7
    block_shingles: int = 250_000
    id_col: str = "doc_id"
    text_col: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the row's connected component, and is null only if
        all ids in that component are null. ``kept`` is true when it equals the row's own id.
        """
        sketches = self._sketch(docs)
        nodes = materialize_and_clean_up(
            docs.sparkSession, lambda: self._label_nodes(docs, sketches)
        )
        canonical_rows = lookup_join(
            nodes, _first_row_per_component(nodes), ["component"]
        ).select("digest", "first")
        row_id = col("row.id")
        canonical_id = col("first.id")
        return lookup_join(sketches, canonical_rows, ["digest"]).select(
            row_id.alias(self.id_col),
            "n_shingles",
            canonical_id.alias("component_id"),
            row_id.eqNullSafe(canonical_id).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one full row per group, the one with the smallest id, even if rows repeat."""
        key_col = unique_column_name(docs, "row")
        rank_col = unique_column_name(docs, "copy")
        canonical_rows = materialize_and_clean_up(
            docs.sparkSession,
            lambda: _first_row_per_component(
                self._label_nodes(docs, self._sketch(docs))
            ),
        )
        # A string key needs no cast in the join, so the join can reuse the window's shuffle.
        keyed = docs.withColumn(key_col, self._row.cast("string"))
        canonical_keys = canonical_rows.select(
            col("first").cast("string").alias(key_col)
        )
        deduplicated = top_n_per_group(keyed, [key_col], [key_col], 1, rank_col)
        return join_narrow_table(
            deduplicated, canonical_keys, [key_col], "left_semi"
        ).drop(key_col, rank_col)

    @property
    def _row(self) -> Column:
        """Content-based row key that sorts by id with nulls last."""
        row_id = col(self.id_col)
        text_hash = xxhash64(sanitize_text(self.text_col))
        return struct(
            row_id.isNull().alias("no_id"),
            row_id.alias("id"),
            text_hash.alias("text_hash"),
        )

    @property
    def _test(self) -> JaccardVerifier:
        return JaccardVerifier(
            Fraction(self.threshold).limit_denominator(10**6), self.width
        )

    def _sketch(self, docs: DataFrame) -> DataFrame:
        minhash = CirculantMinHash.catching(self.threshold, self.miss_rate, self.width)
        sketch = apply_batched(minhash, sanitize_text(self.text_col), SKETCH_TYPE)
        rows = docs.select(self._row.alias("row"), sketch.alias("sketch")).select(
            "row", "sketch.*"
        )
        fallback_digest = col("row").cast("string").cast("binary")
        return materialize(
            rows.withColumn("digest", coalesce("digest", fallback_digest))
        )

    def _label_nodes(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return (digest, row, component) for each distinct shingle set, using its first row."""
        deduplicated = deduplicate_by_key(sketches, ["digest"], ["row"])
        nodes = materialize(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        members = _find_colliding_buckets(nodes)
        texts = self._texts(docs, nodes.join(members, "node", "left_semi"))
        pivot_pairs = _pair_with_pivots(members)

        edges = materialize(self._pivot_links(pivot_pairs, texts))
        labelled = materialize(
            _with_component(pivot_pairs.drop("pivot"), connected_components(edges))
        )
        edges = edges.unionByName(materialize(self._remaining_links(labelled, texts)))
        labelled_nodes = _with_component(nodes, connected_components(edges))
        return labelled_nodes.select("digest", "row", "component")

    def _texts(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        rows = docs.select(
            self._row.alias("row"), sanitize_text(self.text_col).alias("text")
        )
        node_texts = join_narrow_table(
            rows, nodes.select("row", "node"), ["row"]
        ).select("node", "text")
        return materialize(deduplicate_by_key(node_texts, ["node"], ["node"]))

    def _pivot_links(self, pivot_pairs: DataFrame, texts: DataFrame) -> DataFrame:
        pairs = pivot_pairs.select("node", "pivot").distinct()
        with_texts = pairs.join(texts, "node").join(
            texts.toDF("pivot", "pivot_text"), "pivot"
        )
        is_match = apply_batched(
            self._test.linked_pairs, struct("text", "pivot_text"), "boolean"
        )
        return with_texts.filter(is_match).select("node", "pivot").toDF("left", "right")

    def _remaining_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find edges between each bucket's components, given (bucket, node, n_shingles, component)."""
        unresolved = materialize(self._unsettled(members))
        is_hot_bucket = col("total") > HOT_BUCKET_BLOCKS * self.block_shingles
        if not unresolved.filter(is_hot_bucket).isEmpty():
            shared_counts = self._shared_shingles(
                unresolved.filter(is_hot_bucket), texts
            )
            min_union_size = expr("n_shingles + greatest(smallest - n_shared, 0)")
            may_match = ~is_hot_bucket | self._test.reaches(
                col("n_shared"), min_union_size
            )
            candidates = lookup_join(unresolved, shared_counts, ["node"]).filter(
                may_match
            )
            unresolved = self._unsettled(
                materialize(candidates.select(members.columns))
            )
        verifier = self._test
        tiles = _replicate_to_tiles(unresolved.join(texts, "node"), self.block_shingles)
        return (
            tiles.select("bucket", "low", "high", "node", "component", "probe", "text")
            .groupBy("bucket", "low", "high")
            .applyInArrow(
                lambda tile: verifier.spanning_links(tile), "left long, right long"
            )
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components.

        Adds each bucket's ``total`` load, ``largest`` component and ``smallest`` shingle set size.
        """
        load = greatest("n_shingles", lit(self.block_shingles // MAX_TEXTS_PER_BLOCK))
        component_stats = members.groupBy("bucket", "component").agg(
            F.sum(load).alias("total"), F.min("n_shingles").alias("smallest")
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.sum("total").alias("total"),
            F.max(struct("total", "component")).alias("largest"),
            F.min("smallest").alias("smallest"),
        )
        multi_component_buckets = bucket_stats.filter(
            col("largest.total") < col("total")
        )
        return lookup_join(members, multi_component_buckets, ["bucket"], "inner")

    def _shared_shingles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Count each node's shingles that also occur in another component.

        The count gives an upper bound on similarity in linear time. It is used to prune hot buckets
        of texts that only share a passage and of copies that were edited too heavily to match.
        """
        shingles = apply_batched(self._test.listed_sets, col("text"), "array<long>")
        occurrences = (
            texts.join(members.select("node", "component").distinct(), "node")
            .select("node", "component", shingles.alias("shingles"))
            .select("node", "component", explode("shingles").alias("shingle"))
        )
        spans_components = F.min("component") < F.max("component")
        shingle_flags = occurrences.groupBy("shingle").agg(
            spans_components.alias("shared")
        )
        return (
            lookup_join(occurrences, shingle_flags.filter("shared"), ["shingle"])
            .groupBy("node")
            .agg(count("shared").alias("n_shared"))
        )


def _find_colliding_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. ``crowd`` is the total size of a node's buckets."""
    memberships = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    bucket_sizes = memberships.groupBy("bucket").count().filter(col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    colliding = lookup_join(memberships, bucket_sizes, ["bucket"], "inner")
    return materialize(
        colliding.select(
            "bucket", "node", "n_shingles", total_bucket_size.alias("crowd")
        )
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each non-pivot member with its bucket's pivot, the node with the highest ``crowd``.

    Among edited copies, the pivot is the least edited and so the most likely to match the others.
    """
    pivots = members.groupBy("bucket").agg(
        F.max(struct("crowd", "node"))["node"].alias("pivot")
    )
    with_pivots = lookup_join(members.drop("crowd"), pivots, ["bucket"], "inner")
    return materialize(with_pivots.filter(col("node") != col("pivot")))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _replicate_to_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each member to every tile that needs it. A tile is a (low, high) pair of blocks.

    A bucket's largest component needs no self-comparison, so its members go into separate build
    blocks. These are paired only with probe blocks, which hold all other members. A small bucket
    is a single block.
    """
    is_probe = col("component") != col("largest.component")
    build_load = when(col("total") > block_shingles, col("largest.total")).otherwise(0)
    n_probe_blocks = ceil((col("total") - build_load) / block_shingles)
    n_build_blocks = ceil(build_load / block_shingles)
    in_probe_block = is_probe | (build_load == 0)
    node_hash = xxhash64("node")
    block = when(in_probe_block, pmod(node_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(node_hash, n_build_blocks)
    )
    n_partners = when(in_probe_block, n_probe_blocks + n_build_blocks).otherwise(
        n_probe_blocks
    )
    return (
        members.withColumns({"probe": is_probe, "block": block})
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _first_row_per_component(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("component").agg(F.min("row").alias("first"))
