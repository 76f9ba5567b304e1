"""Column profiling: null counts, flag rates, distributions and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    map_from_entries,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
)

from permitscape.functions.sql_text import quoted
from permitscape.operators.quantiles import Quantile, group_quantiles
from permitscape.operators.relational import (
    unpivot_numeric_columns,
    lookup_join,
    append_null_row,
)


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null count and the DataFrame's shape."""
    counts_sql = ", ".join(f"count({quoted(column)})" for column in df.columns)
    names, dtypes = zip(*df.dtypes)
    return (
        df.selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS filled")
        .select("n_rows", posexplode("filled").alias("position", "n_filled"))
        .select(
            lit(list(names))[col("position")].alias("column_name"),
            lit(list(dtypes))[col("position")].alias("data_type"),
            "n_rows",
            lit(len(names)).alias("n_columns"),
            expr("n_rows - n_filled AS n_nulls"),
        )
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return each column's position, row count, non-null count and control total for reconciliation.

    The total sums string lengths, absolute numeric values, or absolute days from the Unix epoch.
    """
    numeric_converters = {"string": length, "date": unix_date}

    def summarize_column(column_no: int, name: str, dtype: str) -> Column:
        magnitude = F.abs(
            numeric_converters.get(dtype, col)(quoted(name)).cast("double")
        )
        return struct(
            lit(name).alias("column_name"),
            lit(column_no).alias("column_no"),
            count("*").alias("n_rows"),
            count(magnitude).alias("n_values"),
            coalesce(F.sum(magnitude), lit(0.0)).alias("control_total"),
        )

    summaries = [
        summarize_column(column_no, *field)
        for column_no, field in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def flag_rates(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Return the row count, flagged count and flagged fraction for each 0/1 column."""
    flag_counts = [count_if(col(flag) == 1).alias(flag) for flag in flag_cols]
    return (
        df.agg(count("*").alias("n_rows"), *flag_counts)
        .unpivot("n_rows", list(flag_cols), "flag", "n_flagged")
        .select(
            "flag",
            "n_rows",
            "n_flagged",
            try_divide("n_flagged", "n_rows").alias("share"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    quartiles = {
        f"p{percent}": Quantile("value", percent / 100) for percent in (25, 50, 75)
    }
    return group_quantiles(
        unpivot_numeric_columns(append_null_row(df.select(*columns)), columns),
        ["column_name"],
        quartiles,
        count("value").alias("n_values"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(
        "column_name", "n_values", "mean", "std", "min_value", *quartiles, "max_value"
    )


def correlations(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    last_only: bool = False,
) -> DataFrame:
    """Compute pairwise Pearson correlations per group; ``last_only`` keeps pairs with the last column.

    Each pair uses the rows where both columns are non-null. The result is null if either is constant,
    which is detected from min and max because a merged partial variance may not be exactly zero.

    Pairs are exploded within a single codegen loop, ahead of the partial aggregate. This is several
    times faster than aggregating separate columns for each pair, which is too wide for codegen.
    """
    values_sql = ", ".join(f"double({quoted(column)})" for column in columns)
    values_df = df.selectExpr(*map(quoted, keys), f"array({values_sql}) AS _values")
    last_idx = len(columns) - 1
    pairs_df = (
        (values_df if keys else append_null_row(values_df))
        .selectExpr(
            "*", f"explode(sequence({last_idx if last_only else 0}, {last_idx})) AS a"
        )
        .filter("a > 0")
        .selectExpr("*", "explode(sequence(0, a - 1)) AS b")
        .selectExpr(
            "*",
            "if(_values[b] IS NULL, NULL, _values[a]) AS x",
            "if(_values[a] IS NULL, NULL, _values[b]) AS y",
        )
    )
    correlation_sql = """
        CASE WHEN min(x) < max(x) AND min(y) < max(y)
             THEN try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) END
    """
    column_names = lit(list(columns))
    return (
        pairs_df.groupBy(*keys, "a", "b")
        .agg(count("x").alias("n_pairs"), expr(correlation_sql).alias("correlation"))
        .select(
            *keys,
            column_names[col("a")].alias("column_a"),
            column_names[col("b")].alias("column_b"),
            "n_pairs",
            "correlation",
        )
    )


def histogram(
    df: DataFrame, keys: Sequence[str], column: str, n_bins: int, output_col: str
) -> DataFrame:
    """Count values in equal-width bins over each group's range, including empty bins.

    The last bin includes its upper edge. A zero-width range is padded by 0.5 on each side.
    """
    values_df = df.select(*keys, col(column).alias("value")).dropna()
    padding_sql = "if(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(*keys).agg(
        expr(f"min(value) - {padding_sql} AS low"),
        expr(f"max(value) + {padding_sql} AS high"),
    )
    bin_no = expr(
        f"int(least(floor({n_bins} * (value - low) / (high - low)) + 1, {n_bins}))"
    )
    return (
        lookup_join(values_df, ranges_df, keys, "inner")
        .groupBy(*keys, "low", "high", bin_no.alias("bin_no"))
        .count()
        .groupBy(*keys, "low", "high")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
        .selectExpr("*", f"explode(sequence(1, {n_bins})) AS bin_no")
        .selectExpr(
            *map(quoted, keys),
            "bin_no",
            f"low + (bin_no - 1) * (high - low) / {n_bins} AS bin_low",
            f"low + bin_no * (high - low) / {n_bins} AS bin_high",
            f"coalesce(counts[bin_no], 0) AS {quoted(output_col)}",
        )
    )
