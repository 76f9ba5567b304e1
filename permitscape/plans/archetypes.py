"""Development archetypes: k-means clustering of district-years and lots, with quality metrics."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
)

from permitscape.functions.numeric import round_half_even
from permitscape.ml.features import standardize, with_feature_vector
from permitscape.ml.kmeans import Clustering, fit_kmeans
from permitscape.ml.pca import principal_components
from permitscape.ml.silhouette import mean_silhouettes, silhouettes
from permitscape.operators.relational import existing_columns
from permitscape.plans.panel import PANEL_KEY
from permitscape.plans.permits import LABEL
from permitscape.runtime.scratch import materialize
from permitscape.settings import SWEEP_K_VALUES, ExploreSettings
from permitscape.sources.tables import create_literal_df

DEFAULT_NUM_CLUSTERS = ExploreSettings().clusters

# Panel features used to cluster district-years.
DISTRICT_FEATURES = (
    "total_permits",
    "pct_vacant",
    "avg_assessed_value",
    "avg_dist_to_subway_m",
    "pct_within_800m_subway",
    "avg_building_age",
    "avg_floors",
    "permits_3yr_avg",
    "borough_median_price",
)

# Lot-level counterparts of the district features.
LOT_FEATURES = (
    "is_vacant",
    "assesstot",
    "dist_to_subway_m",
    "within_800m_subway",
    "building_age",
    "numfloors",
)


def standardized_features(panel: DataFrame) -> DataFrame:
    """Return z-scores of the clustering features for panel rows with no missing features."""
    features = existing_columns(panel, DISTRICT_FEATURES)
    return standardize(panel.select(*PANEL_KEY, *features), features)


def build_district_vectors(panel: DataFrame) -> DataFrame:
    """Add a ``point`` feature vector built from the clustering columns present in the panel."""
    return with_feature_vector(panel, existing_columns(panel, DISTRICT_FEATURES))


def cluster_districts(points: DataFrame, k: int = DEFAULT_NUM_CLUSTERS) -> DataFrame:
    """Add each district-year's ``cluster`` and ``sq_distance``; both are null if ``point`` is null."""
    return fit_kmeans(points, PANEL_KEY, [k])[k].assign(points)


def sweep_clusterings(
    points: DataFrame, k_values: Iterable[int] = SWEEP_K_VALUES
) -> dict[int, Clustering]:
    """Fit k-means on the district-years for each value of k."""
    return fit_kmeans(points, PANEL_KEY, k_values)


def sweep_report(points: DataFrame, clusterings: Mapping[int, Clustering]) -> DataFrame:
    """Report inertia and silhouette score for each k below the number of distinct points."""
    n_distinct = points.agg(count_distinct("point")).first()[0]
    models = {k: clustering for k, clustering in clusterings.items() if k < n_distinct}
    cluster_cols = {f"k{k}": clustering.cluster() for k, clustering in models.items()}
    scores = (
        mean_silhouettes(points.withColumns(cluster_cols), list(cluster_cols))
        if models
        else {}
    )
    return create_literal_df(
        points.sparkSession,
        [
            (k, int(model.sizes.sum()), model.inertia, scores[f"k{k}"])
            for k, model in models.items()
        ],
        "k int, n_points bigint, inertia double, silhouette double",
    )


def projection(points: DataFrame, *kept: str) -> DataFrame:
    """Project district-years onto the first two principal components, retaining ``kept`` columns."""
    projected = principal_components(
        points, len(existing_columns(points, DISTRICT_FEATURES))
    )
    return projected.select(*PANEL_KEY, *kept, "pc1", "pc2", "pc1_ratio", "pc2_ratio")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return the unscaled mean per cluster and feature, with cluster size and positive label rate."""
    features = existing_columns(clustered, [*DISTRICT_FEATURES, LABEL])
    return (
        clustered.dropna(subset="cluster")
        .groupBy("cluster")
        .agg(
            count("*").alias("n_rows"),
            (100 * avg(LABEL)).alias("pct_high"),
            *[avg(feature).alias(feature) for feature in features],
        )
        .unpivot(["cluster", "n_rows", "pct_high"], features, "feature", "mean_value")
        .withColumn("rounded_value", round_half_even(col("mean_value"), 2))
        .select(
            "cluster", "feature", "n_rows", "mean_value", "rounded_value", "pct_high"
        )
    )


def pivot_cluster_profiles(
    profiles: DataFrame, k: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Pivot cluster profiles to one row per feature and one column per cluster."""
    return (
        profiles.groupBy("feature")
        .pivot("cluster", list(range(k)))
        .max("rounded_value")
    )


def borough_mix(clustered: DataFrame) -> DataFrame:
    """Count district-years per cluster and borough, filling missing combinations with zero."""
    counts = materialize(
        clustered.dropna(subset="cluster").groupBy("borough", "cluster").count()
    )
    clusters = counts.agg(collect_set("cluster")).scalar()
    return (
        counts.groupBy("borough")
        .agg(map_from_entries(collect_list(struct("cluster", "count"))).alias("counts"))
        .withColumn("clusters", clusters)
        .withColumn("cluster", explode("clusters"))
        .selectExpr("cluster", "borough", "coalesce(counts[cluster], 0) AS n_rows")
    )


def borough_silhouette(points: DataFrame) -> DataFrame:
    """Compute exact mean silhouettes, per borough and overall, treating boroughs as clusters."""
    means = materialize(
        silhouettes(points, "borough")
        .groupBy(col("group").alias("borough"))
        .agg(
            F.sum("n_points").alias("n_points"),
            expr("sum(n_points * silhouette) / sum(n_points) AS mean_silhouette"),
        )
    )
    overall_mean = means.selectExpr(
        "sum(n_points * mean_silhouette) / sum(n_points)"
    ).scalar()
    return means.withColumn("overall_silhouette", overall_mean)


def build_lot_vectors(located_lots: DataFrame) -> DataFrame:
    """Return the IDs, land use and ``point`` feature vector of each lot row."""
    passthrough_cols = ["row_id", "bbl", "landuse_desc"]
    lot_features = materialize(located_lots.select(*passthrough_cols, *LOT_FEATURES))
    return with_feature_vector(lot_features, LOT_FEATURES).select(
        *passthrough_cols, "point"
    )


def cluster_lots(points: DataFrame, k: int = DEFAULT_NUM_CLUSTERS) -> DataFrame:
    """Return each lot row's ``cluster`` and ``sq_distance``; both are null if ``point`` is null."""
    clustered = fit_kmeans(points, ["row_id"], [k])[k].assign(points)
    return clustered.select("row_id", "bbl", "cluster", "sq_distance")


def land_use_silhouette(points: DataFrame) -> DataFrame:
    """Return one row with the lot count, land-use count and mean silhouette (accurate to 0.02)."""
    estimate = mean_silhouettes(points, ["landuse_desc"])["landuse_desc"]
    return (
        points.filter("point IS NOT NULL")
        .selectExpr(
            "count(*) AS n_points", "int(count(DISTINCT landuse_desc)) AS n_groups"
        )
        .withColumn("silhouette", lit(estimate).cast("double"))
    )
