"""Exploratory reports on the panel. Each report provides the data for one chart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from permitscape import city
from permitscape.functions.labels import look_up
from permitscape.functions.numeric import indicator
from permitscape.operators.profiling import correlations, describe
from permitscape.operators.ranking import top_n_per_group, with_rank
from permitscape.operators.relational import existing_columns
from permitscape.plans.panel import PANEL_KEY
from permitscape.plans.permits import LABEL
from permitscape.plans.transit import distance_band_number
from permitscape.sources.tables import create_literal_df

# Features included in the correlation matrix, in matrix order.
CORRELATED_FEATURES = (
    "total_permits",
    "new_buildings",
    "major_alterations",
    "permit_growth_yoy",
    "permits_3yr_avg",
    "avg_lot_area",
    "avg_bldg_area",
    "avg_floors",
    "avg_building_age",
    "pct_vacant",
    "avg_assessed_value",
    "avg_value_per_sqft",
    "avg_dist_to_subway_m",
    "pct_within_800m_subway",
    "borough_median_price",
    "borough_price_appreciation",
)

# Features used to compare boroughs.
BOROUGH_METRICS = (
    "total_permits",
    "pct_vacant",
    "avg_assessed_value",
    "pct_within_800m_subway",
)


def with_transit_flag(panel: DataFrame) -> DataFrame:
    """Flag districts where more than half of the lots are within 800 m of a subway station."""
    return panel.withColumn(
        "within_800m_subway", indicator(col("pct_within_800m_subway") > 0.5)
    )


def describe_panel(panel: DataFrame) -> DataFrame:
    """Compute descriptive statistics for the transit flag and every column except ``borough``."""
    numeric_df = with_transit_flag(panel).drop("borough")
    return describe(numeric_df, numeric_df.columns)


def class_balance(panel: DataFrame) -> DataFrame:
    """Return the row count and percentage for each label present in the panel."""
    return (
        panel.selectExpr(
            "count(*) AS total",
            f"array(count_if({LABEL} = 0), count_if({LABEL} = 1)) AS counts",
        )
        .select("total", posexplode("counts").alias(LABEL, "n_rows"))
        .filter("n_rows > 0")
        .select(
            LABEL,
            _development_label().alias("label"),
            "n_rows",
            expr("100 * n_rows / total AS pct_rows"),
        )
    )


def compute_target_rate(df: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's row count and its count and percentage of high-development rows."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"), F.sum(LABEL).alias("n_high"))
        .withColumn("pct_high", expr("100 * n_high / n_rows"))
    )


def target_rate_by_borough(panel: DataFrame) -> DataFrame:
    """Rank boroughs by their share of high-development district-years."""
    ranked = with_rank(
        compute_target_rate(panel, "borough"), [desc("pct_high"), "borough"]
    )
    return ranked.withColumn("row_rank", col("row_rank").cast("int"))


def target_rate_by_transit(panel: DataFrame) -> DataFrame:
    """Compute the high-development rate for transit-oriented districts and for all others."""
    transit_label = look_up(col("within_800m_subway"), city.TRANSIT_LABELS)
    flagged = with_transit_flag(panel).withColumn("label", transit_label)
    return compute_target_rate(flagged, "within_800m_subway", "label")


def borough_comparison(panel: DataFrame) -> DataFrame:
    """Rank boroughs by the mean of each feature in ``BOROUGH_METRICS``.

    Means are compared in single precision so that floating-point noise does not affect the ranks.
    """
    means = (
        panel.groupBy("borough")
        .agg(*[avg(metric).alias(metric) for metric in BOROUGH_METRICS])
        .unpivot("borough", None, "metric", "mean_value")
    )
    mean_desc = col("mean_value").cast("float").desc_nulls_last()
    ranked = with_rank(means, [mean_desc, "borough"], keys=["metric"])
    return ranked.selectExpr(
        "metric", "borough", "mean_value", "int(row_rank) AS row_rank"
    )


def permits_by_distance(panel: DataFrame) -> DataFrame:
    """Compute mean yearly permits per band of mean station distance, including empty bands."""
    bands = create_literal_df(
        panel.sparkSession,
        enumerate(city.DISTANCE_BANDS, 1),
        "band_no int, band string",
    )
    band_stats = (
        panel.filter("avg_dist_to_subway_m > 0")
        .groupBy(distance_band_number("avg_dist_to_subway_m").alias("band_no"))
        .agg(count("*").alias("n_rows"), avg("total_permits").alias("avg_permits"))
    )
    return bands.join(band_stats, "band_no", "left").fillna(0, "n_rows")


def scatter_series(panel: DataFrame) -> DataFrame:
    """Build scatter data for permits vs. station distance (by borough) and appreciation (by label)."""

    def build_chart_data(
        name: str, df: DataFrame, series: Column, x_col: str
    ) -> DataFrame:
        return df.dropna(subset=x_col).select(
            lit(name).alias("chart"),
            *PANEL_KEY,
            series.alias("series"),
            col(x_col).alias("x"),
            col("total_permits").alias("y"),
        )

    known_borough_df = panel.filter(col("borough").isin(*city.BOROUGHS.values()))
    return build_chart_data(
        "distance", known_borough_df, col("borough"), "avg_dist_to_subway_m"
    ).unionByName(
        build_chart_data(
            "appreciation", panel, _development_label(), "borough_price_appreciation"
        )
    )


def correlation_matrix(panel: DataFrame) -> DataFrame:
    """Compute the lower triangle of the correlation matrix for the available features and the label."""
    return correlations(panel, existing_columns(panel, [*CORRELATED_FEATURES, LABEL]))


def compute_label_correlations(panel: DataFrame) -> DataFrame:
    """Compute only the label's row of the correlation matrix."""
    return correlations(
        panel, [*existing_columns(panel, CORRELATED_FEATURES), LABEL], last_only=True
    )


def target_correlations(matrix: DataFrame, per_side: int = 5) -> DataFrame:
    """Select the features in ``matrix`` with the lowest and highest correlation with the label."""
    label_correlations = (
        matrix.filter((col("column_a") == LABEL) & isnotnull("correlation"))
        .withColumnRenamed("column_b", "feature")
        .selectExpr(
            "*", "explode(map('lowest', 1, 'highest', -1)) AS (side, direction)"
        )
    )
    order_by = [expr("direction * correlation"), "feature"]
    top_features = top_n_per_group(label_correlations, ["side"], order_by, per_side)
    return top_features.select("side", "row_rank", "feature", "correlation")


def _development_label() -> Column:
    return look_up(col(LABEL), city.DEVELOPMENT_LABELS)
