"""Data-quality reports: unparseable values, unmapped boroughs and nulls left by joins."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, inline, lit, struct

from permitscape.functions.labels import look_up
from permitscape.functions.parsing import PARSERS, read_text
from permitscape.operators.cleaning import fill_missing, finite_medians
from permitscape.operators.profiling import column_profile
from permitscape.operators.ranking import report_rank
from permitscape.operators.relational import union_all
from permitscape.plans.panel import IMPUTED_COLUMNS
from permitscape.sources.schemas import RawTable


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-table reports, adding a ``table_name`` column."""
    return union_all(
        report_df.select(lit(name).alias("table_name"), "*")
        for name, report_df in reports.items()
    )


def profile_field_validity(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Count the missing, valid and invalid values of each non-text field in a single scan."""
    field_counts = [
        struct(
            lit(name).alias("column_name"),
            lit(field_type).alias("kind"),
            count(read_text(name)).alias("n_present"),
            count(PARSERS[field_type](name)).alias("n_valid"),
        )
        for name, field_type in table.fields.items()
        if field_type != "text"
    ]
    return (
        raw_df.agg(count("*").alias("n_rows"), array(*field_counts).alias("tallies"))
        .select("n_rows", inline("tallies"))
        .selectExpr(
            "column_name",
            "kind",
            "n_rows - n_present AS n_missing",
            "n_valid",
            "n_present - n_valid AS n_invalid",
        )
    )


def count_unmapped_values(
    raw_df: DataFrame, column: str, parser: Callable[[str], Column]
) -> DataFrame:
    """Count the raw values that ``parser`` maps to null. Nulls are reported as empty strings."""
    return (
        raw_df.groupBy(coalesce(column, lit("")).alias(column))
        .agg(count("*").alias("n_rows"))
        .filter(parser(column).isNull())
        .withColumnRenamed(column, "raw_value")
    )


def summarize_column_types(df: DataFrame) -> DataFrame:
    """Report the column and null counts per data type, along with the table's row count."""
    return (
        column_profile(df)
        .groupBy("data_type", "n_rows")
        .agg(count("*").alias("n_columns"), F.sum("n_nulls").alias("n_nulls"))
    )


def panel_null_report(joined_df: DataFrame) -> DataFrame:
    """Report each panel column's fill value and null counts before and after median imputation."""
    medians = finite_medians(joined_df, IMPUTED_COLUMNS)
    unimputed_df = fill_missing(
        joined_df, {name: None for name, dtype in joined_df.dtypes if dtype == "double"}
    )
    before_df, after_df = (
        column_profile(df).select("column_name", col("n_nulls").alias(name))
        for name, df in (
            ("nulls_before", unimputed_df),
            ("nulls_after", fill_missing(joined_df, medians)),
        )
    )
    null_count_rank = report_rank(
        desc("nulls_after"), desc("nulls_before"), "column_name"
    )
    return (
        before_df.join(after_df, "column_name")
        .withColumn("fill_value", look_up(col("column_name"), medians).cast("double"))
        .withColumn("row_rank", null_count_rank)
        .withColumn("is_top_ten", col("row_rank") <= 10)
    )
