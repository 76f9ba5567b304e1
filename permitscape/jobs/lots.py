"""Lot reports: land use, summary statistics and spatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.inputs import CityData
from permitscape.operators.profiling import correlations, describe
from permitscape.plans import lots, panel, sites
from permitscape.runtime.scratch import materialize


def top_land_uses(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most common land uses."""
    return lots.top_land_uses(CityData(spark, source).uncapped_lots())


def vacancy_by_borough(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of vacant lots in each borough."""
    return lots.vacancy_by_borough(CityData(spark, source).uncapped_lots())


def district_lot_profile(spark: SparkSession, source: str) -> DataFrame:
    """Average the lots' built-environment and transit-access measures by district."""
    return panel.district_profile(CityData(spark, source).located_lots())


def describe_lots(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact descriptive statistics for the ten lot measures."""
    measures_df = materialize(
        CityData(spark, source).located_lots().select(*panel.LOT_MEASURES)
    )
    return describe(measures_df, panel.LOT_MEASURES)


def approx_lot_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quartiles and outlier thresholds of the long-tailed measures in a single scan."""
    return lots.estimate_quantiles(CityData(spark, source).uncapped_lots())


def lot_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute correlations between lot measures within each borough, without imputation."""
    lots_df = CityData(spark, source).located_lots().dropna(subset="borough")
    return correlations(lots_df, panel.LOT_MEASURES, keys=["borough"])


def impute_lot_medians(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing lot measures with citywide medians so that every lot can be modelled."""
    return lots.impute_measures(CityData(spark, source).lots())


def project_lots(spark: SparkSession, source: str) -> DataFrame:
    """Project each lot to planar coordinates in feet for distance calculations."""
    return sites.project_lot_coordinates(CityData(spark, source).uncapped_lots())


def nearest_vacant_lot(spark: SparkSession, source: str) -> DataFrame:
    """Find each lot's exact nearest vacant lot, excluding itself, with no distance limit."""
    return sites.nearest_vacant_lot(CityData(spark, source).uncapped_lots())
