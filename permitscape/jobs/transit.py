"""Reports on lots, permits and prices by subway proximity."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.inputs import CityData
from permitscape.plans import sites, transit
from permitscape.runtime.concurrency import run_concurrently
from permitscape.settings import PrepareSettings


def station_catchments(
    spark: SparkSession, source: str, settings: PrepareSettings = PrepareSettings()
) -> DataFrame:
    """Summarize lots, vacant land and building density within walking distance of each station."""
    data = CityData(spark, source, settings)
    return transit.station_catchments(data.lots(), data.stations(), settings.radius_m)


def permit_trend_by_transit(spark: SparkSession, source: str) -> DataFrame:
    """Count permits by year and by their lot's subway distance band."""
    data = CityData(spark, source)
    return transit.permit_trend_by_band(data.permits(), data.located_lots(capped=False))


def sale_prices_by_transit(spark: SparkSession, source: str) -> DataFrame:
    """Compute median sale prices by borough and by the lot's subway distance band."""
    data = CityData(spark, source)
    sales_df, lots_df = run_concurrently(
        spark,
        lambda: data.sale_prices("block", "lot"),
        lambda: data.located_lots(capped=False),
    )
    return transit.prices_by_band(sales_df, lots_df)


def vacant_sites_near_transit(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten largest vacant lots near a station per current high-development district."""
    data = CityData(spark, source)
    lots_df, labels_df = run_concurrently(
        spark, lambda: data.located_lots(capped=False), data.labels
    )
    return sites.shortlist_vacant_sites(lots_df, labels_df)
