"""Building permits: cleaning, yearly activity, the development label and trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    month,
    percentile,
    struct,
    when,
)

from permitscape import city
from permitscape.functions.labels import normalize_borough
from permitscape.functions.numeric import clip_lower, indicator
from permitscape.operators.cleaning import build_audit_table
from permitscape.operators.ranking import deduplicate_by_key
from permitscape.operators.relational import lookup_join
from permitscape.operators.series import (
    pct_change,
    monthly_counts,
    moving_average,
    time_ordered_window,
)
from permitscape.runtime.scratch import materialize
from permitscape.sources.raw import parse_fields
from permitscape.sources.schemas import PERMITS

# Deduplication key. Records that match on these columns, including nulls, are duplicates.
PERMIT_KEY = ("bin", "filing_date", "permit_type")

# Sort columns that define the arrival order of records from the paginated permit API.
PAGE_ORDER = ("fetched_at", "page_id", "record_no")

ACTIVITY_COLUMNS = (
    "total_permits",
    "new_buildings",
    "major_alterations",
    "avg_approval_lag",
    "permit_growth_yoy",
    "permits_3yr_avg",
)

# Columns required by ``get_permits_as_of`` and district-level ``compute_yearly_activity``.
HISTORY_COLUMNS = (
    "borough",
    "community_board",
    "permit_year",
    "permit_type",
    "is_new_building",
    "issuance_date",
    "approval_lag_days",
)

LABEL = "high_development"
TOP_QUARTILE = 0.75


def parse_permits(raw_df: DataFrame) -> DataFrame:
    """Parse raw permit fields into typed columns and normalize the borough."""
    parsed_df = parse_fields(raw_df, PERMITS).withColumnRenamed("bin__", "bin")
    return parsed_df.withColumn("borough", normalize_borough("borough"))


def get_valid_permit_records(raw_df: DataFrame) -> DataFrame:
    """Return the parsed records that have a borough, including duplicates."""
    return parse_permits(raw_df.filter(col("borough") != ""))


def clean_permits(
    raw_df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Keep the first valid record per permit and add year, month, approval lag and type flag."""
    return deduplicate_permits(get_valid_permit_records(raw_df), order_by)


def deduplicate_permits(
    valid_df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate parsed records that have a borough and add the derived permit columns."""
    return deduplicate_by_key(valid_df, PERMIT_KEY, order_by).withColumns(
        {
            "permit_year": F.year("filing_date"),
            "permit_month": month("filing_date"),
            "approval_lag_days": clip_lower(
                datediff("issuance_date", "filing_date"), 0
            ),
            "is_new_building": indicator(col("permit_type") == city.NEW_BUILDING),
        }
    )


def get_permits_as_of(permits: DataFrame, year: int) -> DataFrame:
    """Return permits filed before ``year``, with a null approval lag if not issued by then."""
    approval_lag = when(F.year("issuance_date") < year, col("approval_lag_days"))
    return permits.filter(col("permit_year") < year).withColumn(
        "approval_lag_days", approval_lag
    )


def permit_keys(raw_df: DataFrame) -> DataFrame:
    """Return each clean permit's key and year. Duplicates share both, so no ranking is needed."""
    keys_df = get_valid_permit_records(raw_df).select(*PERMIT_KEY).distinct()
    return keys_df.withColumn("permit_year", F.year("filing_date"))


def audit_permit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Report row counts before and after the borough filter and deduplication."""
    permit_counts_df = (
        parse_permits(raw_df)
        .groupBy(*PERMIT_KEY)
        .agg(count("*").alias("records"), count("borough").alias("placed"))
    )
    totals_df = permit_counts_df.agg(
        F.sum("records"), F.sum("placed"), count_if(col("placed") > 0)
    )
    return build_audit_table(totals_df, ["borough", "duplicates"])


def summarize_duplicates(raw_df: DataFrame) -> DataFrame:
    """Report the retained row and the distinct value counts for each duplicated permit.

    Multiple distinct aggregations expand the input rows, so they run only on the few permits
    that a plain count identifies as duplicated.
    """
    key = struct(*PERMIT_KEY).alias("permit")
    detail_cols = ("row_id", "issuance_date", "community_board")
    records_df = materialize(get_valid_permit_records(raw_df).select(key, *detail_cols))
    duplicate_keys_df = records_df.groupBy("permit").count().filter("count > 1")
    return (
        lookup_join(records_df, duplicate_keys_df, ["permit"], "semi")
        .groupBy("permit")
        .agg(
            F.min("row_id").alias("kept_row_id"),
            count("*").alias("n_rows"),
            count_distinct("issuance_date").alias("n_issuance_dates"),
            count_distinct("community_board").alias("n_districts"),
        )
        .select("kept_row_id", "permit.*", "n_rows", "n_issuance_dates", "n_districts")
    )


def count_yearly_permits(
    permits: DataFrame, area_col: str = "community_board"
) -> DataFrame:
    """Count permits per borough, area and year. All but new buildings count as alterations."""
    group_cols = ["borough", area_col, "permit_year"]
    return (
        permits.dropna(subset=group_cols)
        .groupBy(group_cols)
        .agg(
            count("permit_type").alias("total_permits"),
            expr("count_if(is_new_building = 1) AS new_buildings"),
            expr("count_if(is_new_building = 0) AS major_alterations"),
            avg("approval_lag_days").alias("avg_approval_lag"),
        )
    )


def compute_yearly_activity(
    permits: DataFrame, area_col: str = "community_board"
) -> DataFrame:
    """Compute yearly counts, growth and a moving average over the last three years with data."""
    year_window = time_ordered_window(["borough", area_col], "permit_year")
    return count_yearly_permits(permits, area_col).withColumns(
        {
            "permit_growth_yoy": pct_change("total_permits", year_window),
            "permits_3yr_avg": moving_average("total_permits", year_window, rows=3),
        }
    )


def with_development_label(activity_df: DataFrame) -> DataFrame:
    """Add each year's upper-quartile ``threshold`` and flag the areas at or above it.

    Exact ``percentile`` is safe without narrowing the value range first: counts that sum to n have
    fewer than sqrt(2n) + 1 distinct values. The thresholds, one per year, are safe to broadcast.
    """
    activity_df = materialize(activity_df)
    thresholds_df = activity_df.groupBy("permit_year").agg(
        percentile("total_permits", TOP_QUARTILE).alias("threshold")
    )
    return activity_df.join(broadcast(thresholds_df), "permit_year").select(
        *activity_df.columns,
        "threshold",
        indicator(col("total_permits") >= col("threshold")).alias(LABEL),
    )


def get_top_quartile_districts(activity_df: DataFrame) -> DataFrame:
    """Return the high-development district-years with their threshold and trend metrics."""
    return (
        with_development_label(activity_df)
        .filter(col(LABEL) == 1)
        .select(
            "borough",
            "community_board",
            "permit_year",
            "total_permits",
            "threshold",
            "permit_growth_yoy",
            "permits_3yr_avg",
        )
    )


def monthly_volume(permits: DataFrame) -> DataFrame:
    """Count permits with a non-null type per filing month, filling gaps in the monthly series."""
    return monthly_counts(permits, "filing_date", "permit_type", "n_permits")


def annual_by_borough(permits: DataFrame) -> DataFrame:
    """Count permits per borough and year, including those with a null district or type."""
    return _count_permits(permits, "borough", "permit_year")


def annual_by_type(permits: DataFrame) -> DataFrame:
    """Count permits per year and exact permit type."""
    return _count_permits(permits, "permit_year", "permit_type")


def _count_permits(permits: DataFrame, *group_cols: str) -> DataFrame:
    return (
        permits.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("n_permits"))
    )
