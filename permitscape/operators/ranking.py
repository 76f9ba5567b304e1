"""Distributed ranking and running totals for data too large to sort in a single task.

Rows are range-partitioned into slices. Each slice is processed independently, then offset by the
totals of the preceding slices, so a window holds at most one slice or one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from permitscape.operators.relational import lookup_join
from permitscape.runtime.scratch import materialize

SLICE_COL = "_slice"

SortOrder = Sequence[Column | str]


def slice_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition rows evenly by ``order_by`` and add the partition ID as ``SLICE_COL``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COL, spark_partition_id())
    )


def with_running_total(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    ``sliced_df`` must have a ``SLICE_COL`` that is non-decreasing along ``order_by`` within a group.
    """
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_cumulative_offset(sliced_df, keys, F.sum(weight), origin=lit(0))
        .withColumn(name, col("_offset") + F.sum(weight).over(window))
        .drop("_part", "_offset", SLICE_COL)
    )


def with_rank(
    df: DataFrame, order_by: SortOrder, keys: Sequence[str] = (), name: str = "row_rank"
) -> DataFrame:
    """Add each row's 1-based rank within its group. ``order_by`` must not produce ties.

    Rows are numbered as each slice is sorted and materialized, so they are shuffled only once.
    """
    numbered_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {SLICE_COL: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    return (
        _with_cumulative_offset(numbered_df, keys, count("*"), origin=1 - F.min(name))
        .withColumn(name, col("_offset") + col(name))
        .drop("_part", "_offset", SLICE_COL)
    )


def report_rank(*order_by: Column | str) -> Column:
    """Return a global 1-based row number for fixed-size reports, e.g. one row per column or label."""
    return F.row_number().over(Window.orderBy(*order_by))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    name: str = "row_rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their rank.

    Spark applies the rank filter within each input partition before the shuffle (a partial
    ``WindowGroupLimit``), so even a skewed group shuffles at most ``limit`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False
) -> DataFrame:
    """Keep the first row per null-safe key by ``order_by``, in which only exact duplicates may tie.

    Any number of duplicates is collapsed before the shuffle, as in ``top_n_per_group``. For rows
    with string columns this is faster than a ``min_by`` aggregate, which also requires a sort.
    """
    direction = desc if descending else asc
    return top_n_per_group(
        df, keys, [direction(name) for name in order_by], 1, "_first"
    ).drop("_first")


def top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, *, unique: bool = False
) -> DataFrame:
    """Return the first ``limit`` rows with ``row_rank``. Only identical rows may tie in ``order_by``.

    Unless the rows are known to be ``unique``, duplicates are shuffled as a single row with a count.
    """
    if unique:
        ranked_df = with_rank(df, order_by).filter(col("row_rank") <= limit)
        return ranked_df.select("row_rank", *df.columns)
    distinct_df = slice_by_range(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")), order_by
    )
    first_rank = col("_last") - col("_copies") + 1
    last_rank = least("_last", lit(limit))
    return (
        with_running_total(distinct_df, [], order_by, col("_copies"), "_last")
        .filter(first_rank <= limit)
        .select(explode(sequence(first_rank, last_rank)).alias("row_rank"), *df.columns)
    )


def latest_n_rows(
    df: DataFrame,
    date_col: Column,
    tiebreakers: SortOrder,
    limit: int,
    *,
    unique: bool = False
) -> DataFrame:
    """Return the latest ``limit`` rows by ``date_col``, nulls last, with their ``row_rank``.

    Daily row counts determine a cutoff date, so older rows are filtered out before the sort.
    """
    dated_df = df.withColumn("_day", date_col)
    newest_first = desc_nulls_last("_day")
    cutoff_date = (
        dated_df.groupBy("_day")
        .count()
        .withColumn("_reached", F.sum("count").over(Window.orderBy(newest_first)))
        .agg(F.max(when(col("_reached") >= limit, col("_day"))))
        .first()[0]
    )
    if cutoff_date is not None:
        dated_df = materialize(dated_df.filter(col("_day") >= cutoff_date))
    return top_n_rows(
        dated_df, [newest_first, *tiebreakers], limit, unique=unique
    ).drop("_day")


def _with_cumulative_offset(
    sliced_df: DataFrame, keys: Sequence[str], total: Column, origin: Column
) -> DataFrame:
    """Add ``_offset``: the slice's ``origin`` plus the ``total`` of preceding slices in its group."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col("_origin") + coalesce(F.sum("_total").over(preceding_slices), lit(0))
    join_key = struct(*keys, SLICE_COL).alias("_part")
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COL)
        .agg(total.alias("_total"), origin.alias("_origin"))
        .select(join_key, offset.alias("_offset"))
    )
    return lookup_join(sliced_df.select("*", join_key), offsets_df, ["_part"], "inner")
