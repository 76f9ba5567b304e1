"""Selection of source records for the landing layer. Values pass through unparsed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit

from permitscape.functions.parsing import read_date
from permitscape.operators.ranking import top_n_rows, latest_n_rows
from permitscape.sources.raw import blanks_to_null
from permitscape.sources.schemas import LOTS, PERMITS, SALES, STATIONS, RawTable


def filter_permits(
    raw: DataFrame, filed_since: date, permit_types: Sequence[str]
) -> DataFrame:
    """Keep exact ``permit_types`` matches with a parseable filing date on or after ``filed_since``."""
    return raw.filter(
        col("permit_type").isin(*permit_types)
        & (read_date("filing_date") >= filed_since)
    )


def newest_permits(raw: DataFrame, limit: int) -> DataFrame:
    """Return the most recently filed permits, ranked, breaking ties by earliest arrival."""
    permits = blanks_to_null(raw, PERMITS)
    return latest_n_rows(
        permits, read_date("filing_date"), ["row_id"], limit, unique=True
    )


def newest_sales(raw: DataFrame, limit: int) -> DataFrame:
    """Return the latest sales, ranked. Sales have no key, so all raw fields act as tiebreakers."""
    tiebreakers = [asc_nulls_last(name) for name in SALES.fields]
    return latest_n_rows(
        blanks_to_null(raw, SALES), read_date("sale_date"), tiebreakers, limit
    )


def first_lots(raw: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` lots in source order, ranked."""
    return top_n_rows(blanks_to_null(raw, LOTS), ["row_id"], limit, unique=True)


def first_stations(raw: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` stations, ranked by name and then by the remaining columns."""
    order_by = [asc_nulls_last(name) for name in STATIONS.fields]
    return top_n_rows(blanks_to_null(raw, STATIONS), order_by, limit)


def landing_summary(landed: DataFrame, table: RawTable) -> DataFrame:
    """Return one row of reconciliation counts for verifying that a table landed without data loss."""
    n_values = " + ".join(f"count({name})" for name in table.fields)
    n_chars = " + ".join(f"coalesce(sum(length({name})), 0)" for name in table.fields)
    return landed.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(table.fields)).alias("n_columns"),
        expr(n_values).alias("n_values"),
        expr(n_chars).alias("n_chars"),
    )
