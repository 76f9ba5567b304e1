"""Panel dataset with one labelled row of permit, lot and price features per district and year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, expr

from permitscape.functions.labels import district_key
from permitscape.operators.cleaning import impute_medians
from permitscape.plans.permits import ACTIVITY_COLUMNS, LABEL, with_development_label
from permitscape.plans.sales import BOROUGH_MEASURES
from permitscape.runtime.scratch import materialize

DISTRICT_KEY = ("borough", "community_board")
PANEL_KEY = (*DISTRICT_KEY, "permit_year")

# Maps each lot measure to the column name of its per-area mean.
LOT_MEANS = {
    "lotarea": "avg_lot_area",
    "bldgarea": "avg_bldg_area",
    "numfloors": "avg_floors",
    "building_age": "avg_building_age",
    "is_vacant": "pct_vacant",
    "assesstot": "avg_assessed_value",
    "value_per_sqft": "avg_value_per_sqft",
    "far_proxy": "avg_far_proxy",
    "dist_to_subway_m": "avg_dist_to_subway_m",
    "within_800m_subway": "pct_within_800m_subway",
}
LOT_MEASURES = tuple(LOT_MEANS)

# Columns imputed with medians. Prices are excluded, so they stay null for a borough with no sales.
IMPUTED_COLUMNS = (*ACTIVITY_COLUMNS, *LOT_MEANS.values(), "num_lots")
PANEL_COLUMNS = (*PANEL_KEY, *IMPUTED_COLUMNS, *BOROUGH_MEASURES, LABEL)


def build_lot_profile(located_lots: DataFrame, area_col: str) -> DataFrame:
    """Compute the lot count and the mean of each lot measure per borough and ``area_col``."""
    mean_exprs = [
        expr(f"avg({measure}) AS {alias}") for measure, alias in LOT_MEANS.items()
    ]
    return (
        located_lots.dropna(subset=["borough", area_col])
        .groupBy("borough", area_col)
        .agg(*mean_exprs, count("*").alias("num_lots"))
    )


def district_profile(located_lots: DataFrame) -> DataFrame:
    """Return the lot profile of each district, keyed by the panel's district join key."""
    profile = build_lot_profile(located_lots, "cd").withColumn("cd", district_key("cd"))
    return profile.withColumnRenamed("cd", "community_board")


def build_district_labels(activity: DataFrame) -> DataFrame:
    """Build the panel's base rows with only the permit-derived columns, including the label."""
    labelled = with_development_label(activity).drop("threshold")
    return labelled.withColumn("community_board", district_key("community_board"))


def join_panel(
    labels: DataFrame, profile: DataFrame, borough_prices: DataFrame
) -> DataFrame:
    """Join labels, lot profiles and prices into the materialized panel, before imputation.

    A missing price measure falls back to the borough's latest available value, which may come from
    a later year. Prices have one row per known borough and calendar year, so they are broadcast.
    """
    yearly_prices = borough_prices.selectExpr(
        "borough", "sale_year AS permit_year", *BOROUGH_MEASURES
    )
    latest_prices = borough_prices.select(
        "borough", *BOROUGH_MEASURES.values()
    ).distinct()
    return materialize(
        labels.join(profile, list(DISTRICT_KEY), "left")
        .join(broadcast(yearly_prices), ["borough", "permit_year"], "left")
        .join(broadcast(latest_prices), "borough", "left")
        .withColumns(
            {
                name: coalesce(name, fallback)
                for name, fallback in BOROUGH_MEASURES.items()
            }
        )
        .withColumn("num_lots", col("num_lots").cast("double"))
        .selectExpr(*PANEL_COLUMNS)
    )


def impute_panel(joined: DataFrame) -> DataFrame:
    """Return the final panel, with missing permit and lot features imputed with panel-wide medians."""
    return impute_medians(joined, IMPUTED_COLUMNS)


def build_block_panel(block_labels: DataFrame, located_lots: DataFrame) -> DataFrame:
    """Join each block's labelled yearly activity to its lot profile, without imputation."""
    return (
        block_labels.join(
            build_lot_profile(located_lots, "block"), ["borough", "block"], "left"
        )
        .fillna(0, "num_lots")
        .selectExpr("borough", "block", "permit_year", *IMPUTED_COLUMNS, LABEL)
    )


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Return one row with the panel's shape, class balance, year range, boroughs and null count."""
    null_count_sql = " + ".join(
        f"count_if({column} IS NULL)" for column in panel.columns
    )
    return panel.selectExpr(
        "count(*) AS n_rows",
        f"{len(panel.columns)} AS n_columns",
        f"count_if({LABEL} = 1) AS high_rows",
        f"count_if({LABEL} = 0) AS low_rows",
        "min(permit_year) AS first_year",
        "max(permit_year) AS last_year",
        "array_join(sort_array(collect_set(borough)), '|') AS boroughs",
        f"{null_count_sql} AS remaining_nulls",
    )
