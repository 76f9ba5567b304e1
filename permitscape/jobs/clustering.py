"""Clustering jobs for district-years and lots. District-year jobs only require a saved panel."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.inputs import CityData, load_or_build_panel
from permitscape.plans import archetypes, panel_reports
from permitscape.plans.panel import PANEL_KEY
from permitscape.runtime.concurrency import run_concurrently
from permitscape.runtime.scratch import materialize
from permitscape.settings import ExploreSettings
from permitscape.sources.layers import Layers

DEFAULTS = ExploreSettings()


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Scale the nine clustering features of complete panel rows to zero mean and unit variance."""
    return archetypes.standardized_features(load_or_build_panel(spark, source))


def cluster_districts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExploreSettings = DEFAULTS,
) -> DataFrame:
    """Assign each district-year to a cluster and write the cluster profiles."""
    clustered_df = _load_district_clusters(spark, source, settings)
    save_profiles(clustered_df, Layers.outside("explore", spark, output), settings)
    return clustered_df.select(*PANEL_KEY, "cluster", "sq_distance")


def cluster_map(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExploreSettings = DEFAULTS,
) -> DataFrame:
    """Write and return each district-year's cluster and first two principal component scores.

    Also writes the cluster profiles and borough mix from the same clustering.
    """
    clustered_df = materialize(_load_district_clusters(spark, source, settings))
    layers = Layers.outside("explore", spark, output)
    scores_df, *_ = run_concurrently(
        spark,
        lambda: layers.write_report(
            "cluster_map", archetypes.projection(clustered_df, "cluster")
        ),
        lambda: layers.write_report(
            "cluster_borough_mix", archetypes.borough_mix(clustered_df)
        ),
        lambda: save_profiles(clustered_df, layers, settings),
    )
    return scores_df


def cluster_profiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExploreSettings = DEFAULTS,
) -> DataFrame:
    """Write and return each cluster's feature means and high-development rate."""
    clustered_df = _load_district_clusters(spark, source, settings)
    return save_profiles(
        clustered_df, Layers.outside("explore", spark, output), settings
    )


def cluster_borough_mix(
    spark: SparkSession, source: str, settings: ExploreSettings = DEFAULTS
) -> DataFrame:
    """Count district-years by cluster and borough."""
    return archetypes.borough_mix(_load_district_clusters(spark, source, settings))


def target_rate_by_cluster(
    spark: SparkSession, source: str, settings: ExploreSettings = DEFAULTS
) -> DataFrame:
    """Compute the high-development rate of the district-years in each cluster."""
    clustered_df = _load_district_clusters(spark, source, settings).dropna(
        subset="cluster"
    )
    return panel_reports.compute_target_rate(clustered_df, "cluster")


def kmeans_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compute inertia and silhouette for k = 2 to 8, to help choose the number of clusters."""
    vectors_df = _load_district_points(spark, source)
    return archetypes.sweep_report(vectors_df, archetypes.sweep_clusterings(vectors_df))


def borough_silhouette(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact silhouette of district-years by borough, as a baseline for clustering."""
    return archetypes.borough_silhouette(_load_district_points(spark, source))


def pca_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project district-years onto their first two principal components for plotting."""
    return archetypes.projection(_load_district_points(spark, source))


def cluster_lots(
    spark: SparkSession, source: str, settings: ExploreSettings = DEFAULTS
) -> DataFrame:
    """Assign each lot to a cluster, fitting on individual lots rather than district means."""
    return archetypes.cluster_lots(_load_lot_points(spark, source), settings.clusters)


def approx_lot_silhouette(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the mean silhouette of all lots grouped by land use, to within 0.02."""
    return archetypes.land_use_silhouette(_load_lot_points(spark, source))


def save_profiles(
    clustered_df: DataFrame, layers: Layers, settings: ExploreSettings
) -> DataFrame:
    """Write the cluster profiles both as rows and pivoted to one column per cluster."""
    profiles_df = layers.write_report(
        "cluster_profiles", archetypes.cluster_profiles(clustered_df)
    )
    pivoted_df = archetypes.pivot_cluster_profiles(profiles_df, settings.clusters)
    layers.write_report("cluster_profile_table", pivoted_df)
    return profiles_df


def _load_district_points(spark: SparkSession, source: str) -> DataFrame:
    return archetypes.build_district_vectors(load_or_build_panel(spark, source))


def _load_lot_points(spark: SparkSession, source: str) -> DataFrame:
    lots_df = CityData(spark, source).located_lots(
        without=("block", "lot", "cd", "zonedist1")
    )
    return archetypes.build_lot_vectors(lots_df)


def _load_district_clusters(
    spark: SparkSession, source: str, settings: ExploreSettings
) -> DataFrame:
    return archetypes.cluster_districts(
        _load_district_points(spark, source), settings.clusters
    )
