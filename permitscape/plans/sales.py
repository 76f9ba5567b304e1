"""Property sales: cleaning, neighborhood and borough prices, and price reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    quarter,
    year,
)

from permitscape.functions.labels import decoded_borough
from permitscape.functions.numeric import safe_divide
from permitscape.operators.cleaning import RowValidator, raise_on_violations
from permitscape.operators.profiling import histogram
from permitscape.operators.quantiles import column_quantiles, group_quantiles, median
from permitscape.operators.series import pct_change, last_non_null, time_ordered_window
from permitscape.runtime.scratch import materialize
from permitscape.sources.raw import parse_fields
from permitscape.sources.schemas import SALES

# Prices at or below this value indicate non-market transfers, such as gifts within a family.
NOMINAL_PRICE = 1
TRIM_QUANTILE = 0.99

# Raw fields required for price statistics.
PRICE_FIELDS = (
    "borough",
    "neighborhood",
    "gross_square_feet",
    "sale_price",
    "sale_date",
)

NEIGHBORHOOD_YEAR_KEY = ("borough", "neighborhood", "sale_year")
PRICE_MEDIANS = {
    "median_sale_price": median("sale_price"),
    "median_price_per_sqft": median("price_per_sqft"),
}

# Maps each borough-year measure to the column that holds its forward-filled value.
BOROUGH_MEASURES = {
    "borough_median_price": "latest_price",
    "borough_price_appreciation": "latest_appreciation",
    "borough_num_sales": "latest_num_sales",
}


def screen_sales(raw: DataFrame, strict: bool = False) -> RowValidator:
    """Parse raw sales and return a validator with the sales validation rules.

    The price cutoff is computed over all market sales, before incomplete rows are dropped. The
    raw borough value is preserved in ``borough_code``. With ``strict``, a sale that fails only
    the borough rule raises ``InvalidValuesError``.
    """
    return validate_parsed_sales(parse_sales(raw), strict)


def parse_sales(raw: DataFrame) -> DataFrame:
    """Parse raw sale fields, decode the borough and materialize the result."""
    return materialize(
        parse_fields(raw, SALES).withColumns(
            {"borough": decoded_borough("borough"), "borough_code": col("borough")}
        )
    )


def validate_parsed_sales(parsed_df: DataFrame, strict: bool = False) -> RowValidator:
    """Build the validator for already parsed sales. See ``screen_sales`` for details."""
    is_market_sale = col("sale_price") > NOMINAL_PRICE
    price_cutoff = column_quantiles(
        parsed_df.filter(is_market_sale), ["sale_price"], TRIM_QUANTILE
    )["sale_price"]
    validator = RowValidator(
        parsed_df,
        {
            "market_price": is_market_sale,
            "top_percent": col("sale_price") <= lit(price_cutoff),
            "required": isnotnull("neighborhood") & isnotnull("sale_date"),
            "borough": isnotnull("borough"),
        },
    )
    if strict:
        raise_on_violations(
            validator.stopped_by("borough"), "borough_code", "boroughs in sales"
        )
    return validator


def clean_sales(validator: RowValidator) -> DataFrame:
    """Return the valid sales with their year, quarter and price per square foot."""
    derived_cols = {
        "sale_year": year("sale_date"),
        "sale_quarter": quarter("sale_date"),
        "price_per_sqft": safe_divide("sale_price", "gross_square_feet"),
    }
    return validator.passed().drop("borough_code").withColumns(derived_cols)


def compute_neighborhood_prices(sales: DataFrame) -> DataFrame:
    """Compute exact median prices per neighborhood-year and the change from the last year with data."""
    medians_df = group_quantiles(
        sales, NEIGHBORHOOD_YEAR_KEY, PRICE_MEDIANS, count("*").alias("num_sales")
    )
    year_window = time_ordered_window(["borough", "neighborhood"], "sale_year")
    return medians_df.withColumn(
        "price_appreciation_yoy", pct_change("median_sale_price", year_window)
    )


def estimate_neighborhood_prices(
    sales: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Compute approximate median prices per neighborhood and year in a single pass.

    Each estimate's rank error is at most ``relative_error`` times the group's value count.
    """
    accuracy = round(10 / relative_error)
    return sales.groupBy(*NEIGHBORHOOD_YEAR_KEY).agg(
        count("*").alias("num_sales"),
        percentile_approx("sale_price", 0.5, accuracy).alias("approx_median_price"),
        percentile_approx("price_per_sqft", 0.5, accuracy).alias(
            "approx_median_price_per_sqft"
        ),
    )


def borough_prices(neighborhood_prices_df: DataFrame) -> DataFrame:
    """Aggregate neighborhood prices by borough and year, adding forward-filled measures.

    Neighborhoods are weighted equally: the borough price is a median of medians.
    """
    borough_prices_df = group_quantiles(
        materialize(neighborhood_prices_df),
        ["borough", "sale_year"],
        {"borough_median_price": median("median_sale_price")},
        avg("price_appreciation_yoy").alias("borough_price_appreciation"),
        F.sum("num_sales").alias("borough_num_sales"),
    )
    year_window = time_ordered_window(["borough"], "sale_year")
    return borough_prices_df.withColumns(
        {
            latest_col: last_non_null(measure, year_window)
            for measure, latest_col in BOROUGH_MEASURES.items()
        }
    )


def median_price_trend(sales: DataFrame) -> DataFrame:
    """Compute the exact median transaction price per borough and year."""
    return group_quantiles(
        sales,
        ["borough", "sale_year"],
        {"median_sale_price": median("sale_price")},
        count("*").alias("num_sales"),
    ).selectExpr(
        "borough",
        "sale_year",
        "num_sales",
        "median_sale_price",
        "median_sale_price / 1e6 AS median_millions",
    )


def price_histogram(
    sales: DataFrame, bins: int = 40, kept_share: float = 0.95
) -> DataFrame:
    """Bin each borough's prices per square foot, from $1 to the citywide ``kept_share`` quantile."""
    price_cutoff = column_quantiles(sales, ["price_per_sqft"], kept_share)[
        "price_per_sqft"
    ]
    trimmed_df = sales.filter(col("price_per_sqft").between(1, lit(price_cutoff)))
    return histogram(trimmed_df, ["borough"], "price_per_sqft", bins, "n_sales")
