"""Subway stations: lot-to-station distances, catchments and metrics by distance band."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    element_at,
    isnotnull,
    lit,
    min_by,
    try_divide,
)

from permitscape import city
from permitscape.functions.numeric import band_number, indicator
from permitscape.functions.projection import (
    METRES_PER_FOOT,
    plane_coordinates,
    project_point,
)
from permitscape.operators.cleaning import RowValidator
from permitscape.operators.quantiles import group_quantiles
from permitscape.operators.ranking import deduplicate_by_key
from permitscape.operators.relational import lookup_join
from permitscape.operators.spatial import (
    BoundingBox,
    with_nearest_distance,
    radius_join,
)
from permitscape.plans.sales import PRICE_MEDIANS
from permitscape.runtime.scratch import materialize
from permitscape.sources.raw import parse_fields
from permitscape.sources.schemas import STATIONS

# Join key from permits and sales to lots.
SITE_KEY = ("borough", "block", "lot")

UNKNOWN_BAND = "unknown"


def validate_stations(raw_df: DataFrame) -> RowValidator:
    """Parse raw stations and return a validator that requires both coordinates to be non-null."""
    parsed_df = parse_fields(raw_df, STATIONS).withColumnsRenamed(
        {
            "stop_name": "name",
            "gtfs_latitude": "latitude",
            "gtfs_longitude": "longitude",
        }
    )
    return RowValidator(
        parsed_df, {"coordinates": isnotnull("latitude") & isnotnull("longitude")}
    )


def project_station_coordinates(stations_df: DataFrame) -> DataFrame:
    """Keep the stations with an in-range latitude and longitude and add projected coordinates."""
    valid_df = stations_df.filter("abs(latitude) < 90 AND abs(longitude) <= 180")
    return valid_df.withColumns(plane_coordinates())


def with_station_distance(
    points_df: DataFrame, stations_df: DataFrame, radius_m: float
) -> DataFrame:
    """Replace ``x`` and ``y`` with the nearest-station distance in metres and a walkability flag.

    The flag's column name is the same for any radius, which keeps downstream schemas stable.
    """
    return (
        with_nearest_distance(
            points_df, project_station_coordinates(stations_df), _city_bounding_box()
        )
        .withColumn("dist_to_subway_m", col("distance") * METRES_PER_FOOT)
        .withColumn(
            "within_800m_subway", indicator(col("dist_to_subway_m") <= radius_m)
        )
        .drop("x", "y", "distance")
    )


def with_lot_station_distance(
    lots_df: DataFrame, stations_df: DataFrame, radius_m: float
) -> DataFrame:
    """Add each lot's station distance and flag, using the first row's coordinates per ``bbl``.

    Only the few duplicated keys are joined back, which usually avoids shuffling the lots table.
    """
    duplicate_keys_df = (
        lots_df.groupBy("bbl")
        .agg(
            min_by("latitude", "row_id").alias("_latitude"),
            min_by("longitude", "row_id").alias("_longitude"),
            count("*").alias("_rows"),
        )
        .filter("_rows > 1")
    )
    projected_df = (
        lookup_join(lots_df, duplicate_keys_df, ["bbl"])
        .withColumn("_latitude", coalesce("_latitude", "latitude"))
        .withColumn("_longitude", coalesce("_longitude", "longitude"))
        .withColumns(plane_coordinates("_latitude", "_longitude"))
        .select(*lots_df.columns, "x", "y")
    )
    return with_station_distance(projected_df, stations_df, radius_m)


def station_catchments(
    lots_df: DataFrame, stations_df: DataFrame, radius_m: float
) -> DataFrame:
    """Aggregate lots, vacant land and floor area ratio around each station. Catchments overlap."""
    centres_df = (
        project_station_coordinates(stations_df)
        .groupBy("latitude", "longitude", "x", "y")
        .agg(count("*").alias("n_stations"))
    )
    projected_lots_df = lots_df.withColumns(plane_coordinates()).drop(
        "latitude", "longitude"
    )
    totals_df = (
        radius_join(
            projected_lots_df, centres_df.drop("n_stations"), radius_m / METRES_PER_FOOT
        )
        .groupBy("latitude", "longitude")
        .agg(
            count("*").alias("n_lots"),
            F.sum("is_vacant").alias("vacant_lots"),
            F.sum(col("lotarea") * col("is_vacant")).alias("vacant_area"),
            avg("far_proxy").alias("avg_far_proxy"),
        )
    )
    return (
        centres_df.drop("x", "y")
        .join(totals_df, ["latitude", "longitude"], "left")
        .fillna(0, ["n_lots", "vacant_lots", "vacant_area"])
    )


def distance_band_number(column: str) -> Column:
    """Return the walking-distance band number for a distance in metres."""
    return band_number(col(column), city.DISTANCE_BANDS.values())


def permit_trend_by_band(
    permits_df: DataFrame, lot_distances_df: DataFrame
) -> DataFrame:
    """Aggregate permits by year and the distance band of their lot.

    Permits are pre-aggregated by lot and year so that lots with many permits cannot skew the join.
    """
    site_totals_df = (
        permits_df.dropna(subset="permit_year")
        .groupBy(*SITE_KEY, "permit_year")
        .agg(
            count("*").alias("n_permits"),
            F.sum("is_new_building").alias("new_buildings"),
            F.sum("approval_lag_days").alias("lag_days"),
            count("approval_lag_days").alias("lags"),
        )
    )
    return (
        _with_site_band(site_totals_df, lot_distances_df)
        .groupBy("permit_year", "band")
        .agg(
            F.sum("n_permits").alias("n_permits"),
            F.sum("new_buildings").alias("new_buildings"),
            try_divide(F.sum("lag_days"), F.sum("lags")).alias("avg_approval_lag"),
        )
    )


def prices_by_band(sales_df: DataFrame, lot_distances_df: DataFrame) -> DataFrame:
    """Compute exact median prices per borough and distance band of the lot sold."""
    banded_df = _with_site_band(sales_df, lot_distances_df)
    prices_df = materialize(
        banded_df.select("borough", "band", "sale_price", "price_per_sqft")
    )
    return group_quantiles(
        prices_df, ["borough", "band"], PRICE_MEDIANS, count("*").alias("num_sales")
    ).select("borough", "band", "num_sales", *PRICE_MEDIANS)


def _with_site_band(df: DataFrame, lot_distances_df: DataFrame) -> DataFrame:
    distances_df = lot_distances_df.dropna(subset=SITE_KEY).select(
        *SITE_KEY, "row_id", "dist_to_subway_m"
    )
    band_label = element_at(
        lit(list(city.DISTANCE_BANDS)), distance_band_number("dist_to_subway_m")
    )
    bands_df = deduplicate_by_key(distances_df, SITE_KEY, ["row_id"]).select(
        *SITE_KEY, band_label.alias("band")
    )
    return lookup_join(df, bands_df, SITE_KEY).fillna(UNKNOWN_BAND, "band")


def _city_bounding_box() -> BoundingBox:
    """Return the city's projected bounding box, padded because its edges curve when projected."""
    margin_ft = 500
    xs, ys = zip(
        *(
            project_point(lat, lon)
            for lat in city.LATITUDE_RANGE
            for lon in city.LONGITUDE_RANGE
        )
    )
    return BoundingBox(
        min(xs) - margin_ft,
        min(ys) - margin_ft,
        max(xs) + margin_ft,
        max(ys) + margin_ft,
    )
