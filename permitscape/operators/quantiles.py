"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task, which only suits small groups.
For large groups, histogram passes first find a narrow bracket around the target rank. Clamping to
that bracket preserves the quantile while leaving few distinct values for ``percentile`` to buffer.

Inputs are scanned several times, so pass materialized DataFrames rather than expensive query plans.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from permitscape.functions.sql_text import double, quoted
from permitscape.operators.relational import lookup_join
from permitscape.runtime.scratch import materialize

MAX_COLLECTED_VALUES = 100_000
_SMALL_GROUP_COUNT = 128

# The first pass has no bracket yet and uses log-scale buckets (0.4% wide) to handle any value range.
# Each later pass splits the bracket into 4096 equal-width buckets.
_BUCKET_SQL = """
    CASE WHEN bracket IS NULL THEN rint(signum(value) * log1p(abs(value)) * 256)
         WHEN value = bracket.low THEN -1
         WHEN value = bracket.high THEN 4097
         ELSE rint((value - bracket.low) / (bracket.high - bracket.low) * 4096) END
"""
_NULL_BRACKETS_SQL = "CAST(NULL AS MAP<INT, STRUCT<low: DOUBLE, high: DOUBLE>>)"


class Quantile(NamedTuple):
    """The value at zero-based rank ``share * (n - 1)`` among a column's n non-null values."""

    column: str
    share: float


def median(column: str) -> Quantile:
    """Return the ``Quantile`` spec for the median of ``column``."""
    return Quantile(column, 0.5)


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *aggregates: Column,
    max_gathered: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Compute the named ``quantiles`` per group, followed by any additional ``aggregates``.

    No task collects more than ``max_gathered`` values per quantile and group.
    """
    specs = list(quantiles.values())
    keyed_df = df.withColumn("_group", struct(*keys))
    group_sizes = keyed_df.groupBy("_group").count()
    n_groups, min_size, max_size = group_sizes.agg(
        count("*"), F.min("count"), F.max("count")
    ).first()
    if n_groups == 0 or max_size <= max_gathered:
        partition_cols = list(keys)
        fractions = sorted({fraction for _, fraction in specs})
        fractions_sql = ", ".join(map(double, fractions))
        exprs = [
            f"percentile({quoted(column)}, array({fractions_sql}))[{fractions.index(fraction)}]"
            for column, fraction in specs
        ]
    else:
        large_groups_df = keyed_df
        if min_size <= max_gathered:
            large_groups_df = lookup_join(
                keyed_df,
                group_sizes.filter(f"count > {max_gathered}"),
                ["_group"],
                "semi",
            )
        keyed_df = keyed_df.join(
            _find_brackets(large_groups_df, specs, max_gathered), "_group", "left"
        )
        partition_cols = [*keys, when(isnotnull("_brackets"), spark_partition_id())]
        exprs = [
            f"percentile({_clamp_column_sql(column, slot)}, {double(fraction)})"
            for slot, (column, fraction) in enumerate(specs)
        ]
    if n_groups > _SMALL_GROUP_COUNT:
        # Partial percentile buffers cost far more to shuffle than rows, so repartition by key first
        # when there are many groups. Large groups are salted with their source partition ID.
        keyed_df = keyed_df.repartition(*partition_cols)
    quantile_cols = [F.expr(expr).alias(name) for name, expr in zip(quantiles, exprs)]
    return keyed_df.groupBy(*keys).agg(*quantile_cols, *aggregates)


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fraction: float,
    max_gathered: int = MAX_COLLECTED_VALUES,
) -> dict[str, float | None]:
    """Compute one quantile per column over all rows, or ``None`` if a column has no non-null values.

    Clamping makes most values in a large table identical. Pre-aggregating them into frequencies is
    much cheaper than passing each one to ``percentile``.
    """

    def unpivot(exprs: Sequence[str]) -> DataFrame:
        return df.selectExpr(
            f"posexplode(array({', '.join(exprs)})) AS (_group, value)"
        )

    exprs = [f"double({quoted(column)})" for column in columns]
    if df.count() <= max_gathered:
        value_counts = unpivot(exprs).withColumn("count", lit(1))
    else:
        brackets = _find_brackets(
            unpivot(exprs), [Quantile("value", fraction)], max_gathered
        )
        for idx, bounds in brackets.selectExpr("_group", "_brackets[0]").collect():
            exprs[idx] = _clamp_sql(exprs[idx], *map(double, bounds))
        value_counts = unpivot(exprs).groupBy("_group", "value").count()
    quantiles_df = value_counts.groupBy("_group").agg(
        F.expr(f"percentile(value, {double(fraction)}, count)")
    )
    return dict.fromkeys(columns) | {
        columns[idx]: value for idx, value in quantiles_df.collect()
    }


def _clamp_column_sql(column: str, slot: int) -> str:
    low = f"_brackets[{slot}].low"
    high = f"_brackets[{slot}].high"
    return _clamp_sql(f"double({quoted(column)})", low, high)


def _clamp_sql(value: str, low: str, high: str) -> str:
    return f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"


def _find_brackets(
    df: DataFrame, specs: Sequence[Quantile], max_gathered: int
) -> DataFrame:
    """Find a bracket containing at most ``max_gathered`` values for each group and quantile."""
    bracketed_df = df.withColumn("_brackets", F.expr(_NULL_BRACKETS_SQL))
    while True:
        brackets = materialize(_narrow_brackets(bracketed_df, specs))
        if brackets.filter(col("_undecided") > max_gathered).isEmpty():
            return brackets
        bracketed_df = df.join(brackets, "_group")


def _narrow_brackets(bracketed_df: DataFrame, specs: Sequence[Quantile]) -> DataFrame:
    """Narrow each bracket to the histogram bucket that contains the target rank.

    A rank between two buckets needs no further passes: it is interpolated from the lower bucket's
    max and the upper bucket's min.
    """
    structs_sql = ", ".join(
        f"struct({slot} AS slot, {_clamp_column_sql(column, slot)} AS value, _brackets[{slot}] AS bracket)"
        for slot, (column, _) in enumerate(specs)
    )
    histogram = (
        bracketed_df.selectExpr("_group", f"inline(array({structs_sql}))")
        .filter("value IS NOT NULL")
        .groupBy("_group", "slot", F.expr(_BUCKET_SQL).alias("bucket"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    window = Window.partitionBy("_group", "slot")
    fraction = lit([float(fraction) for _, fraction in specs])[col("slot")]
    target_buckets = histogram.withColumns(
        {
            "through": F.sum("n").over(window.orderBy("bucket")),
            "position": fraction * (F.sum("n").over(window) - 1),
        }
    ).filter("through > floor(position) AND through - n <= ceil(position)")
    return (
        target_buckets.groupBy("_group", "slot")
        .agg(
            F.expr("least(min(high), max(low)) AS low"),
            F.expr("greatest(min(high), max(low)) AS high"),
            F.expr("if(max(low) < min(high), sum(n), 0) AS undecided"),
        )
        .groupBy("_group")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(slot, struct(low, high)))) AS _brackets"
            ),
            F.max("undecided").alias("_undecided"),
        )
    )
