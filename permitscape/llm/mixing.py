"""Mixing sources to target weights by capped water-filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    nanvl,
    pmod,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from permitscape.llm.columns import (
    WORD_PATTERN,
    count_matches,
    unique_column_name,
    sanitize_text,
    with_replaced_columns,
)
from permitscape.operators.ranking import with_rank
from permitscape.runtime.scratch import materialize_and_clean_up, materialize

# Each pass of the sampling cutoff search splits a source's hash range into 2**8 buckets.
SLICE_BITS = 8


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_epochs`` times the corpus word count is split among the sources by
    ``weights``, a table of (``source_col``, weight). Each source's target is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed to the others by
    weight. If every source is capped, the mix falls short of the budget.

    Each document is included once per full epoch of its source. For the fractional epoch,
    documents are sampled in seeded hash order until the target is met, so a source misses it by
    at most half a document. The result is independent of partitioning, and texts are not shuffled
    as long as the per-source table is small enough for Spark to broadcast.

    Adds ``size`` (words), ``source_size``, ``target`` (per source) and ``copies``. Null is treated
    as a regular source. A source with no positive weight or no words gets no copies, and duplicate
    weight rows are summed. Rows with the same id and text are sampled together as one document.
    Null or blank text has size 0. All rows are preserved, as are all columns not named like an
    output column.
    """
    if total_epochs < 0 or max_epochs < 0:
        raise ValueError("total_epochs and max_epochs cannot be negative")
    size = count_matches(sanitize_text(text_col), WORD_PATTERN)
    sample_hash = xxhash64(lit(seed), id_col, sanitize_text(text_col))
    source = col(source_col).alias("source")
    doc_hashes = docs.select(source, size.alias("size"), sample_hash.alias("draw"))
    source_weights = weights.select(
        source, nanvl(col("weight"), lit(0.0)).alias("weight")
    )
    plans = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _build_sampling_plans(
            materialize(doc_hashes), source_weights, total_epochs, max_epochs
        ),
    )

    plan_col = unique_column_name(docs, "plan")
    plan = col(plan_col)
    is_sampled = coalesce(sample_hash <= plan["last_draw"], lit(False))
    join_condition = col(source_col).eqNullSafe(plan["source"])
    return with_replaced_columns(
        docs.join(plans.select(struct("*").alias(plan_col)), join_condition, "left"),
        size=size,
        source_size=plan["source_size"],
        target=plan["target"],
        copies=plan["epochs"] + is_sampled.cast("long"),
    ).drop(plan_col)


def _build_sampling_plans(
    doc_hashes: DataFrame, weights: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, full epoch count and fractional-epoch hash cutoff."""
    sources = materialize(
        doc_hashes.unionByName(weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
    )
    targets = allocate_targets(sources, total_epochs, max_epochs)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return _with_sampling_cutoff(targets.withColumn("epochs", epochs), doc_hashes)


def allocate_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Add ``target``, computed as min(cap, level * weight), to a table of (source_size, weight).

    Each water-filling pass clamps the sources that have reached their cap and redistributes the
    remaining budget over the others by weight. The level never decreases, and has converged once
    a pass clamps no additional source.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (try_divide(cap, weight) <= level)
        totals = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            F.sum("source_size").alias("size"),
            F.sum(when(is_clamped, col("source_size")).otherwise(0)).alias(
                "clamped_size"
            ),
            F.sum(when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if totals.n_clamped <= n_clamped or not totals.free_weight:
            return sources.withColumn(
                "target", when(is_clamped, cap).otherwise(weight * level)
            )
        n_clamped = totals.n_clamped
        level = (
            total_epochs * totals.size - max_epochs * totals.clamped_size
        ) / totals.free_weight


def _with_sampling_cutoff(plans: DataFrame, doc_hashes: DataFrame) -> DataFrame:
    """Add ``last_draw``, the inclusive hash cutoff for each source's fractional epoch, or null.

    Cumulative sizes of equal-width hash buckets identify the bucket containing the cutoff. That
    bucket is subdivided until it holds a single hash, so a source's documents are never sorted
    or collected.
    """
    key = struct("source").alias("key")
    remainder = col("target") - col("epochs") * col("source_size")
    cutoff_buckets = plans.select(key, remainder.alias("wanted"))
    candidates = doc_hashes.select(key, "draw", "size")
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("slice")
    ) - col("size")
    for shift in range(64 - SLICE_BITS, -1, -SLICE_BITS):
        bucketed = candidates.withColumn("slice", shiftright("draw", shift))
        cutoff_buckets = materialize(
            bucketed.groupBy("key", "slice")
            .agg(
                *map(
                    expr,
                    ("sum(size) AS size", "min(draw) AS first", "max(draw) AS draw"),
                )
            )
            .join(cutoff_buckets.select("key", "wanted"), "key")
            .withColumn("wanted", col("wanted") - preceding_size)
            .filter("wanted > 0 AND wanted <= size")
        )
        if cutoff_buckets.filter("first < draw").isEmpty():
            break
        candidates = materialize(
            bucketed.join(cutoff_buckets, ["key", "slice"], "semi")
        )
    exclude_last = (2 * col("wanted") < col("size")).cast("long")
    cutoffs = cutoff_buckets.select(
        "key", try_subtract("draw", exclude_last).alias("last_draw")
    )
    return plans.select("*", key).join(cutoffs, "key", "left").drop("key")


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows where it is 0 or null."""
    temp_col = unique_column_name(df, "copy")
    return df.withColumn(
        temp_col, explode(array_repeat(lit(0), copies.cast("int")))
    ).drop(temp_col)


def cycling_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select(col(source_col).alias("source")).distinct()
    ranked = with_rank(sources, [asc_nulls_last("source")])
    position = pmod(col("row_rank") - 1, lit(len(cycle))).cast("int")
    weight = get(lit([float(value) for value in cycle]), position)
    return ranked.select(col("source").alias(source_col), weight.alias("weight"))
