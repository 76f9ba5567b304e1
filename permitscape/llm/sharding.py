"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014), in Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from permitscape.llm.columns import unique_column_name, with_replaced_columns

# Multiplier of the algorithm's 64-bit linear congruential generator (LCG).
MULTIPLIER = 2862933555777941757
# A key takes about ln(shards) jumps. The probability of more than 128 is below 1e-50.
MAX_JUMPS = 128
SLICES_PER_PARTITION = 8

_LOW_32_BITS_MASK = 0xFFFFFFFF


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit integer key to a shard from 0 to ``n_shards`` - 1.

    Adding a shard moves 1 in ``n_shards`` + 1 keys to the new shard and leaves the rest in place.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError(f"n_shards must be a positive 32-bit integer, not {n_shards}")

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state["high"], state["low"])
        target = floor(
            (state["target"] + 1) * (lit(2.0**31) / (shiftright(high, 1) + 1))
        )
        next_state = build_state(high, low, state["target"], target)
        return when(state["target"] < n_shards, next_state).otherwise(state)

    key = key.cast("long")
    initial_state = build_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), lit(0), lit(0)
    )
    iterations = sequence(lit(1), lit(min(n_shards, MAX_JUMPS)))
    return aggregate(iterations, initial_state, jump)["shard"].cast("int")


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``x * MULTIPLIER + 1`` mod 2**64 on 32-bit halves, as ANSI mode raises on overflow."""
    multiplier_high = (MULTIPLIER + 2**31) >> 32
    multiplier_low = MULTIPLIER - (multiplier_high << 32)
    low_product = low * multiplier_low + 1
    high_sum = (
        (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK)
        + (low * multiplier_high).bitwiseAND(_LOW_32_BITS_MASK)
        + shiftright(low_product, 32)
    )
    return high_sum.bitwiseAND(_LOW_32_BITS_MASK), low_product.bitwiseAND(
        _LOW_32_BITS_MASK
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Map a key of any type to a shard. Keys are hashed as strings, so type widening moves no rows."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key_col: str = "doc_id", tie_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, determined only by the key and ``n_shards``, and a contiguous ``slot`` within it.

    Slots start at 0 and follow a deterministic pseudo-random order. That order is split into a few
    slices per shuffle partition, each numbered independently from a precomputed offset, so no task
    sorts a whole shard. Only the offsets are broadcast.

    Rows with equal keys, including nulls, share a shard but get different slots. ``tie_cols`` break
    ties between them and spread a hot key across slices. Duplicate rows get consecutive slots. All
    rows are preserved; existing columns with the same name as an output column are replaced.
    """
    hash_col, slice_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("draw", "part", "offset")
    )
    shard = shard_for_key(col(key_col), n_shards)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(1, SLICES_PER_PARTITION * n_partitions // n_shards).bit_length()
    slice_id = col("shard").cast("long") * 2**slice_bits + shiftrightunsigned(
        hash_col, 64 - slice_bits
    )
    hashed = df.withColumn(hash_col, xxhash64(lit("slot"), key_col, *tie_cols))
    sharded = with_replaced_columns(hashed, shard=shard).withColumn(slice_col, slice_id)

    cumulative_window = Window.partitionBy("shard").orderBy(slice_col)
    offsets = (
        sharded.groupBy("shard", slice_col)
        .count()
        .select(
            slice_col,
            (F.sum("count").over(cumulative_window) - col("count")).alias(offset_col),
        )
    )
    slice_window = Window.partitionBy(slice_col).orderBy(hash_col, key_col, *tie_cols)
    return (
        with_replaced_columns(sharded, slot=row_number().over(slice_window))
        .join(broadcast(offsets), slice_col)
        .withColumn("slot", col(offset_col) + col("slot") - 1)
        .drop(hash_col, slice_col, offset_col)
    )


def find_moved_rows(
    df: DataFrame, old_n_shards: int, new_n_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``old_shard`` and ``shard``."""
    key = col(key_col)
    with_shards = with_replaced_columns(
        df,
        old_shard=shard_for_key(key, old_n_shards),
        shard=shard_for_key(key, new_n_shards),
    )
    return with_shards.filter(col("old_shard") != col("shard"))


def write_shards(
    df: DataFrame, output_dir: str, n_shards: int, key_col: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``shard`` to ``output_dir``, which must not already exist.

    Adaptive query execution splits large shards across multiple tasks and files.
    """
    sharded = df.withColumn("shard", shard_for_key(col(key_col), n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
