"""Reports on sale prices."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.inputs import CityData
from permitscape.plans import sales


def borough_sales(spark: SparkSession, source: str) -> DataFrame:
    """Roll up neighborhood prices to borough and year, with each borough's latest values."""
    return CityData(spark, source).borough_prices()


def median_price_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median transaction price per borough and year."""
    return sales.median_price_trend(CityData(spark, source).sale_prices())


def price_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a price-per-square-foot histogram per borough, excluding the top 5% citywide."""
    return sales.price_histogram(CityData(spark, source).sale_prices())


def approx_sales_medians(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median prices per neighborhood and year, with at most 1% rank error."""
    return sales.estimate_neighborhood_prices(CityData(spark, source).sale_prices())
