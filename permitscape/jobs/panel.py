"""Reports on the district panel, plus a finer-grained panel of city blocks."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.inputs import CityData, load_or_build_panel
from permitscape.plans import panel, panel_reports, permits
from permitscape.runtime.concurrency import run_concurrently
from permitscape.sources.layers import Layers


def describe_panel(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return descriptive statistics for every numeric panel column."""
    stats_df = panel_reports.describe_panel(load_or_build_panel(spark, source))
    return Layers.outside("explore", spark, output).write_report(
        "describe_panel", stats_df
    )


def class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of low- and high-development district-years."""
    return panel_reports.class_balance(CityData(spark, source).labels())


def target_rate_by_borough(spark: SparkSession, source: str) -> DataFrame:
    """Rank boroughs by the high-development rate of their districts."""
    return panel_reports.target_rate_by_borough(CityData(spark, source).labels())


def target_rate_by_transit(spark: SparkSession, source: str) -> DataFrame:
    """Compare the high-development rate of transit-oriented districts with all others."""
    return panel_reports.target_rate_by_transit(load_or_build_panel(spark, source))


def borough_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Rank boroughs by permits, vacancy, assessed value and transit access."""
    return panel_reports.borough_comparison(load_or_build_panel(spark, source))


def permits_by_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean yearly district permit counts by distance to the subway."""
    return panel_reports.permits_by_distance(load_or_build_panel(spark, source))


def scatter_series(spark: SparkSession, source: str) -> DataFrame:
    """Return scatter plot data for permit activity vs. station distance and price appreciation."""
    return panel_reports.scatter_series(load_or_build_panel(spark, source))


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations among sixteen panel features and the label."""
    return panel_reports.correlation_matrix(load_or_build_panel(spark, source))


def target_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Return the five features most negatively and most positively correlated with the label."""
    correlations_df = panel_reports.compute_label_correlations(
        load_or_build_panel(spark, source)
    )
    return panel_reports.target_correlations(correlations_df)


def block_year_panel(spark: SparkSession, source: str) -> DataFrame:
    """Build a panel of labelled permit activity and mean lot measures per city block and year."""
    data = CityData(spark, source)
    labels_df, lots_df = run_concurrently(
        spark,
        lambda: permits.with_development_label(
            permits.compute_yearly_activity(data.permits(), "block")
        ),
        data.located_lots,
    )
    return panel.build_block_panel(labels_df, lots_df)
