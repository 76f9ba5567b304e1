"""Feature scaling, encoding and partitioning for model training and clustering."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, when

from permitscape.functions.sql_text import double, quoted
from permitscape.operators.ranking import with_rank
from permitscape.runtime.scratch import materialize, checkpoint_partitions

_SMALL_TABLE_ROWS = 4_000
_MAX_ROWS_PER_TASK = 2_000_000


def z_scores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return each column's z-score using the population standard deviation, or 0 if constant.

    Statistics are computed over the rows with no nulls in ``columns``.
    """
    agg_exprs = [
        f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
        for name in map(quoted, columns)
    ]
    statistics = df.dropna(subset=list(columns)).selectExpr(*agg_exprs).first()
    return dict.fromkeys(columns, lit(0.0)) | {
        name: expr(f"({quoted(name)} - {double(mean)}) / {double(std)}")
        for name, (mean, std, has_variance) in zip(columns, statistics)
        if has_variance and std
    }


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with nulls in ``columns`` and replace those columns with their z-scores."""
    return df.dropna(subset=list(columns)).withColumns(z_scores(df, columns))


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``point``, an array of the row's z-scores, or null if any of ``columns`` is null.

    The result is materialized so Spark does not inline the scaling into every distance term.
    """
    is_complete = expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
    point = when(is_complete, array(*z_scores(df, columns).values()))
    return materialize(df.withColumn("point", point))


@dataclass(frozen=True)
class Categories:
    """Lookup table from a string column's ``size`` distinct values to their sorted ``position``."""

    table: DataFrame
    column: str
    size: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Categories":
        """Index the distinct non-null values of ``column``, with no limit on cardinality."""
        ranked_df = with_rank(df.select(column).dropna().distinct(), [column])
        lookup_df = materialize(
            ranked_df.select(column, expr("int(row_rank - 1) AS position"))
        )
        return cls(lookup_df, column, lookup_df.count())

    def values(self) -> list[str]:
        """Collect the values in index order, to label a fitted model's terms (one per value)."""
        return [
            value
            for _, value in sorted(self.table.select("position", self.column).collect())
        ]

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's category index. Null and unseen values get the index ``size``."""
        joined_df = df.join(
            self.table.withColumnRenamed("position", output_col), self.column, "left"
        )
        return joined_df.fillna(self.size, output_col)

    def one_hot(self, df: DataFrame, index_col: str, output_col: str) -> DataFrame:
        """One-hot encode ``index_col`` as a sparse vector, which is all zeros for unseen values."""
        # Declaring the cardinality in the column metadata lets the encoder skip a scan.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": max(self.size, 1)}}
        annotated_df = df.withMetadata(index_col, metadata)
        encoder = OneHotEncoder(
            inputCol=index_col, outputCol=output_col, handleInvalid="keep"
        )
        return encoder.fit(annotated_df).transform(annotated_df)


def spread_out(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition and checkpoint rows for iterative fitting, scaling parallelism with input size.

    Small inputs get few partitions because a fit incurs the per-task overhead hundreds of times.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return _materialize(df, keys, n_rows, min(cores, n_rows / _SMALL_TABLE_ROWS))


def lay_out_for_sampling(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Like ``spread_out``, but for tree ensembles, whose seeded sampling depends on partitioning.

    Partitioning and row order depend only on the rows and their unique keys, so training is
    reproducible across file layouts and clusters.
    """
    return _materialize(df, keys, n_rows, math.sqrt(n_rows / _SMALL_TABLE_ROWS))


def _materialize(
    df: DataFrame, keys: Sequence[str], n_rows: int, target_partitions: float
) -> DataFrame:
    n_partitions = math.ceil(max(1, target_partitions, n_rows / _MAX_ROWS_PER_TASK))
    checkpointed_df = checkpoint_partitions(
        df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )
    # This coalesce moves no data, but lets Spark aggregate a single partition without a shuffle.
    return checkpointed_df.coalesce(n_partitions)
