"""Time series operators for DataFrames with one row per group and period.

Windows are row-based and ignore gaps between periods. Each window partition holds one group's
periods, so its size is bounded by the date range rather than by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    last_day,
    lead,
    trunc,
    try_divide,
    when,
)


def time_ordered_window(keys: Sequence[str], period_col: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending ``period_col``."""
    return Window.partitionBy(*keys).orderBy(period_col)


def pct_change(column: str, window: WindowSpec) -> Column:
    """Return the relative change from the previous row; null on the first row and after a zero."""
    return try_divide(column, lag(column).over(window)) - 1


def moving_average(column: str, window: WindowSpec, rows: int) -> Column:
    """Return the mean of the current row and up to ``rows - 1`` preceding rows."""
    return avg(column).over(window.rowsBetween(1 - rows, 0))


def last_non_null(column: str, window: WindowSpec) -> Column:
    """Return the group's last non-null value for every row in the group."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return last(column, ignorenulls=True).over(unbounded_window)


def monthly_counts(
    df: DataFrame, date_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Count non-null ``value_col`` values per ``month_end``, zero-filling gaps between months."""
    monthly_df = (
        df.filter(col(date_col).isNotNull())
        .groupBy(trunc(date_col, "month").alias("_month"))
        .agg(count(value_col).alias(output_col))
    )
    gap_end = add_months(lead("_month").over(Window.orderBy("_month")), -1)
    return (
        monthly_df.withColumn("_until", coalesce(gap_end, "_month"))
        .withColumn(
            "_each", expr("explode(sequence(_month, _until, INTERVAL 1 MONTH))")
        )
        .select(
            last_day("_each").alias("month_end"),
            when(col("_each") == col("_month"), col(output_col))
            .otherwise(0)
            .alias(output_col),
        )
    )
