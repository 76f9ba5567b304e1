"""Reports that depend only on the permits table."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.inputs import CityData
from permitscape.plans import permits


def monthly_permits(spark: SparkSession, source: str) -> DataFrame:
    """Count citywide permits per month, filling missing months with zero."""
    return permits.monthly_volume(CityData(spark, source).permit_keys())


def annual_by_borough(spark: SparkSession, source: str) -> DataFrame:
    """Count permits by borough and year."""
    return permits.annual_by_borough(CityData(spark, source).permits())


def annual_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Count permits by year and type, to compare new buildings with alterations."""
    return permits.annual_by_type(CityData(spark, source).permit_keys())


def top_quartile_districts(spark: SparkSession, source: str) -> DataFrame:
    """Return each year's top quartile of districts by permit count, with their growth rates."""
    return permits.get_top_quartile_districts(
        permits.compute_yearly_activity(CityData(spark, source).permits())
    )
