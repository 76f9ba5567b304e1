"""Vacant land analysis: nearest vacant lots and a shortlist of candidate development sites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, max_by

from permitscape.functions.labels import district_key
from permitscape.functions.projection import METRES_PER_FOOT, plane_coordinates
from permitscape.operators.ranking import deduplicate_by_key, top_n_per_group
from permitscape.operators.spatial import nearest_neighbor_join
from permitscape.plans.panel import DISTRICT_KEY
from permitscape.plans.permits import LABEL
from permitscape.runtime.scratch import materialize


def project_lot_coordinates(lots_df: DataFrame) -> DataFrame:
    """Return each lot row's projected coordinates as ``x_ft`` and ``y_ft``."""
    projected_df = lots_df.withColumns(plane_coordinates())
    return projected_df.selectExpr("row_id", "bbl", "x AS x_ft", "y AS y_ft")


def nearest_vacant_lot(lots_df: DataFrame) -> DataFrame:
    """Find the nearest other vacant lot for each ``bbl`` and its distance in metres."""
    locations_df = lots_df.select("row_id", "bbl", "is_vacant", "latitude", "longitude")
    deduplicated_df = deduplicate_by_key(locations_df, ["bbl"], ["row_id"]).withColumns(
        plane_coordinates()
    )
    points_df = materialize(deduplicated_df.select("bbl", "is_vacant", "x", "y"))
    vacant_df = points_df.filter("is_vacant = 1").selectExpr(
        "x", "y", "bbl AS target_id"
    )
    # Narrow rows fit in few files, but each needs a costly search, so repartition for parallelism.
    parallelism = lots_df.sparkSession.sparkContext.defaultParallelism
    if len(points_df.inputFiles()) < parallelism:
        points_df = points_df.repartition(parallelism)
    return nearest_neighbor_join(points_df, vacant_df, own_id="bbl").select(
        "bbl",
        col("target_id").alias("vacant_bbl"),
        (col("distance") * METRES_PER_FOOT).alias("dist_to_vacant_m"),
    )


def shortlist_vacant_sites(
    lot_distances_df: DataFrame, labels_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the largest walkable vacant lots per district last labelled high development."""
    high_development_df = (
        labels_df.groupBy(*DISTRICT_KEY)
        .agg(max_by(LABEL, "permit_year").alias(LABEL))
        .filter(col(LABEL) == 1)
    )
    candidates_df = (
        deduplicate_by_key(lot_distances_df, ["bbl"], ["row_id"])
        .filter("is_vacant = 1 AND within_800m_subway = 1")
        .withColumn("community_board", district_key("cd"))
    )
    return (
        top_n_per_group(candidates_df, DISTRICT_KEY, [desc("lotarea"), "bbl"], limit)
        .join(high_development_df, list(DISTRICT_KEY), "semi")
        .select(*DISTRICT_KEY, "row_rank", "bbl", "lotarea", "dist_to_subway_m")
    )
