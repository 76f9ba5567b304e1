"""Tax lots: cleaning, outlier capping, imputation and land-use reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from permitscape import city
from permitscape.functions.labels import land_use_label, normalize_borough
from permitscape.functions.numeric import (
    clip_lower,
    finite_or_null,
    indicator,
    safe_divide,
)
from permitscape.functions.parsing import read_text, read_whole
from permitscape.operators.cleaning import (
    RowValidator,
    clip_columns,
    fill_missing,
    finite_medians,
)
from permitscape.operators.quantiles import column_quantiles
from permitscape.operators.ranking import report_rank
from permitscape.operators.relational import unpivot_numeric_columns, append_null_row
from permitscape.runtime.scratch import materialize
from permitscape.settings import PrepareSettings
from permitscape.sources.raw import parse_fields
from permitscape.sources.schemas import LOTS

# Long-tailed measures and the quantile at which they are capped.
CAPPED_MEASURES = ("assesstot", "value_per_sqft", "bldgarea", "far_proxy")
CAP_QUANTILE = 0.99

# Measures that may still be missing after cleaning.
OPTIONAL_MEASURES = (
    "bldgarea",
    "numfloors",
    "assesstot",
    "value_per_sqft",
    "far_proxy",
)


def parse_lots(raw: DataFrame) -> DataFrame:
    """Parse raw lots into typed columns. ``landuse`` stays a string until it is mapped to a label."""
    parsed = parse_fields(
        raw, LOTS.only(*(name for name in LOTS.fields if name != "landuse"))
    )
    return parsed.withColumns(
        {"borough": normalize_borough("borough"), "landuse": read_text("landuse")}
    )


def validate_lots(parsed: DataFrame, settings: PrepareSettings) -> RowValidator:
    """Return a validator with the data quality rules for parsed lots."""
    return RowValidator(
        parsed,
        {
            "year_built": col("yearbuilt") > settings.built_after,
            "lot_area": col("lotarea") > 0,
            "required": isnotnull("latitude")
            & isnotnull("longitude")
            & isnotnull("bbl"),
            "bounding_box": col("latitude").between(*city.LATITUDE_RANGE)
            & col("longitude").between(*city.LONGITUDE_RANGE),
        },
    )


def uncapped_lots(parsed: DataFrame, settings: PrepareSettings) -> DataFrame:
    """Return valid lots with their land-use label, building age and ratios, before outlier capping."""
    land_use_code = read_whole("landuse")
    derived_cols = {
        "landuse_desc": land_use_label(land_use_code),
        "is_vacant": indicator(land_use_code == city.VACANT_LAND),
        "building_age": clip_lower(settings.as_of_year - col("yearbuilt"), 0),
        "value_per_sqft": safe_divide("assesstot", "lotarea"),
        "far_proxy": safe_divide("bldgarea", "lotarea"),
    }
    return validate_lots(parsed, settings).passed().withColumns(derived_cols)


def compute_cap_thresholds(uncapped: DataFrame) -> dict[str, float | None]:
    """Compute the exact quantile at which each long-tailed measure is capped."""
    return column_quantiles(uncapped, CAPPED_MEASURES, CAP_QUANTILE)


def clean_lots(raw: DataFrame, settings: PrepareSettings) -> DataFrame:
    """Return valid lots with derived columns and capped outliers, parsing the input only once."""
    uncapped = uncapped_lots(materialize(parse_lots(raw)), settings)
    return clip_columns(uncapped, compute_cap_thresholds(uncapped))


def build_cap_report(
    uncapped: DataFrame, thresholds: Mapping[str, float | None]
) -> DataFrame:
    """Report each capped measure's threshold, count of values above it and maximum before capping."""

    def summarize_column(name: str) -> Column:
        threshold = lit(thresholds.get(name)).cast("double")
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            threshold.alias("threshold"),
            count_if(col(name) > threshold).alias("n_capped"),
            F.max(name).alias("max_before"),
        )

    summaries = array(*map(summarize_column, CAPPED_MEASURES))
    return uncapped.agg(summaries.alias("summaries")).select(inline("summaries"))


def estimate_quantiles(
    uncapped: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of the long-tailed measures in a single pass.

    Each estimate's rank is off by at most ``rank_error`` times the column's non-null count.
    """
    approx_quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], round(2 / rank_error)
    )
    return (
        _unpivot_capped_measures(uncapped)
        .groupBy("column_name")
        .agg(count("value").alias("n_values"), approx_quantiles.alias("estimates"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .selectExpr("column_name", "pct", "n_values", "estimates[position] AS estimate")
    )


def impute_measures(lots: DataFrame) -> DataFrame:
    """Impute missing optional measures with medians and count the imputed values per lot."""
    medians = finite_medians(lots, OPTIONAL_MEASURES)
    missing_flags = [
        indicator(finite_or_null(name).isNull())
        for name, median in medians.items()
        if median is not None
    ]
    n_filled = sum(missing_flags, lit(0)).alias("n_filled")
    return fill_missing(
        lots.select("row_id", "bbl", *OPTIONAL_MEASURES, n_filled), medians
    )


def top_land_uses(lots: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most common land uses, ranked by lot count."""
    return (
        lots.groupBy("landuse_desc")
        .agg(count("*").alias("n_lots"))
        .withColumn("row_rank", report_rank(desc("n_lots"), "landuse_desc"))
        .filter(col("row_rank") <= limit)
    )


def vacancy_by_borough(lots: DataFrame) -> DataFrame:
    """Return the count and fraction of vacant lots per borough."""
    return (
        lots.dropna(subset="borough")
        .groupBy("borough")
        .agg(
            count("*").alias("n_lots"),
            F.sum("is_vacant").alias("vacant_count"),
            avg("is_vacant").alias("vacant_pct"),
        )
    )


def _unpivot_capped_measures(uncapped: DataFrame) -> DataFrame:
    return unpivot_numeric_columns(
        append_null_row(uncapped.select(*CAPPED_MEASURES)), CAPPED_MEASURES
    )
