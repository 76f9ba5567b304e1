"""Column selection, union, unpivot and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from permitscape.functions.sql_text import quoted
from permitscape.runtime.scratch import materialize


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    return [column for column in columns if column in df.columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column summaries list every column even for empty input."""
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row_df, allowMissingColumns=True)


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: the ``keep`` columns, ``column_name`` and ``value``."""
    cast_exprs = [f"double({quoted(column)}) AS {quoted(column)}" for column in columns]
    wide_df = df.selectExpr(*map(quoted, keep), *cast_exprs)
    return wide_df.unpivot(list(keep), None, "column_name", "value")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a derived lookup table with one row per key.

    The lookup is materialized first, so Spark can broadcast it if its actual size allows. Otherwise
    both sides are plain shuffles, the only plan shape in which adaptive query execution splits
    skewed partitions; it would not split them in a direct join to an aggregate.
    """
    return df.join(materialize(lookup_df), list(keys), how)
