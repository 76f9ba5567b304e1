"""Streaming jobs. Each processes all available data in its raw table and returns its output table.

Rerunning a job with the same ``output`` resumes from its checkpoint and processes only new data. To
watch a directory continuously, start its feed from ``permitscape.streaming.feeds`` with a polling
interval.
"""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.inputs import CityData
from permitscape.settings import PrepareSettings
from permitscape.sources.layers import Layers
from permitscape.streaming import feeds
from permitscape.streaming.backfill import backfill


def stream_clean_permits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned, deduplicated permits table as records arrive."""
    return backfill(feeds.CleanPermitsFeed(Layers.at(spark, output)), source)


def stream_monthly_permits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update permit counts by month and type, ignoring duplicate records."""
    return backfill(feeds.MonthlyPermitsFeed(Layers.at(spark, output)), source)


def stream_district_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update permit counts by district and year as API response pages arrive."""
    return backfill(feeds.DistrictCountsFeed(Layers.at(spark, output)), source)


def stream_lot_proximity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: PrepareSettings = PrepareSettings(),
) -> DataFrame:
    """Enrich each incoming lot update with its nearest-station distance."""
    stations_df = CityData(spark, source).stations()
    return backfill(
        feeds.LotProximityFeed(Layers.at(spark, output), stations_df, settings), source
    )
