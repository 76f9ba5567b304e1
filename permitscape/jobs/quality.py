"""Data quality reports for the raw tables, the cleaning rules and the panel."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.functions.labels import decoded_borough, known_borough
from permitscape.jobs.inputs import CityData
from permitscape.operators.profiling import column_profile, flag_rates
from permitscape.plans import lots, permits, quality, sales, transit
from permitscape.runtime.concurrency import run_concurrently
from permitscape.runtime.scratch import materialize
from permitscape.sources.raw import read_raw
from permitscape.sources.schemas import LOTS, PERMITS, SALES, SOURCE_TABLES, STATIONS


def validate_raw_fields(spark: SparkSession, source: str) -> DataFrame:
    """Count missing, parseable and unparseable values in each raw column that needs a cast."""
    return quality.union_table_reports(
        {
            table.name: quality.profile_field_validity(
                read_raw(spark, source, table), table
            )
            for table in SOURCE_TABLES
        }
    )


def unmapped_boroughs(spark: SparkSession, source: str) -> DataFrame:
    """Count unmapped raw borough values, which would split groups or fail a strict run."""
    borough_parsers = [
        (PERMITS, known_borough),
        (LOTS, known_borough),
        (SALES, decoded_borough),
    ]
    return quality.union_table_reports(
        {
            table.name: quality.count_unmapped_values(
                read_raw(spark, source, table), "borough", parser
            )
            for table, parser in borough_parsers
        }
    )


def cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows dropped by each cleaning rule, attributing each to the first rule it fails."""
    data = CityData(spark, source)
    return quality.union_table_reports(
        {
            PERMITS.name: permits.audit_permit_cleaning(data.raw(PERMITS)),
            LOTS.name: lots.validate_lots(
                lots.parse_lots(data.raw(LOTS)), data.settings
            ).audit(),
            STATIONS.name: transit.validate_stations(data.raw(STATIONS)).audit(),
            SALES.name: sales.screen_sales(
                data.raw(SALES.only(*sales.PRICE_FIELDS))
            ).audit(),
        }
    )


def duplicate_permit_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate permits and whether the duplicates have conflicting values."""
    return permits.summarize_duplicates(read_raw(spark, source, PERMITS))


def lot_cap_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each capped lot measure's outlier threshold and the number of values above it."""
    uncapped_df = materialize(
        CityData(spark, source).uncapped_lots().select(*lots.CAPPED_MEASURES)
    )
    return lots.build_cap_report(uncapped_df, lots.compute_cap_thresholds(uncapped_df))


def clean_table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the shape, column types and null counts of the four cleaned tables.

    Outlier capping affects none of these, so the lots are profiled uncapped.
    """
    data = CityData(spark, source)
    tables = {
        "clean_permits": data.permits(),
        "clean_lots": data.uncapped_lots(),
        "clean_stations": data.stations(),
        "clean_sales": sales.clean_sales(sales.screen_sales(data.raw(SALES))),
    }
    return quality.union_table_reports(
        {name: column_profile(df) for name, df in tables.items()}
    )


def panel_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Report the panel's row count, and its column and null counts by data type."""
    return quality.summarize_column_types(CityData(spark, source).panel())


def panel_null_report(spark: SparkSession, source: str) -> DataFrame:
    """Rank panel columns by null count, before and after imputation, to detect broken joins."""
    return quality.panel_null_report(CityData(spark, source).joined_panel())


def flag_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report counts and shares of vacant lots, walkable lots and high-development district-years."""
    data = CityData(spark, source)
    lots_df, labels_df = run_concurrently(
        spark, lambda: data.located_lots(capped=False), data.labels
    )
    lot_rates_df = flag_rates(lots_df, ["is_vacant", "within_800m_subway"])
    return lot_rates_df.unionByName(flag_rates(labels_df, [permits.LABEL]))
