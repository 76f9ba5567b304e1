"""Row transformations for the incrementally merged permit and lot tables, with provenance columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from permitscape.functions.parsing import read_text, read_whole
from permitscape.operators.ranking import deduplicate_by_key
from permitscape.plans.permits import PAGE_ORDER, clean_permits
from permitscape.sources.schemas import LOT_UPDATES, LOTS

# The latest record per lot by these columns is kept. Both are null for base table rows, so updates
# always take precedence.
RELEASE_ORDER = ("released_at", "update_id")


def with_table_provenance(permits: DataFrame) -> DataFrame:
    """Add provenance columns that mark cleaned permits as coming from the base table."""
    return permits.selectExpr(
        "'table' AS origin",
        "row_id AS origin_id",
        "0 AS record_no",
        "* EXCEPT (row_id)",
    )


def clean_page_records(records: DataFrame) -> DataFrame:
    """Clean raw page records and add their page ID and position as provenance columns."""
    return clean_permits(records, PAGE_ORDER).selectExpr(
        "'page' AS origin",
        "page_id AS origin_id",
        "record_no",
        "* EXCEPT (fetched_at, page_id, record_no)",
    )


def to_clean_permit_schema(merged: DataFrame) -> DataFrame:
    """Convert merged permits to the clean table schema. ``row_id`` is null for page records."""
    return merged.selectExpr(
        "if(origin = 'table', origin_id, NULL) AS row_id",
        "* EXCEPT (origin, origin_id, record_no)",
    )


def deduplicate_raw_lots(raw_lots: DataFrame) -> DataFrame:
    """Deduplicate raw lots by ``bbl``, keeping the first record in source order."""
    return deduplicate_by_key(_key_lots_by_bbl(raw_lots), ["bbl"], ["row_id"])


def get_latest_lot_updates(updates: DataFrame) -> DataFrame:
    """Return the latest raw update record for each lot."""
    return deduplicate_by_key(
        _key_lots_by_bbl(updates), ["bbl"], RELEASE_ORDER, descending=True
    )


def get_lots_with_invalid_bbl(raw: DataFrame) -> DataFrame:
    """Return lot records or updates whose merge key, ``bbl``, is missing or unparseable."""
    return raw.filter(read_whole("bbl").isNull())


def to_raw_lot_schema(merged: DataFrame) -> DataFrame:
    """Convert merged lots to the raw table schema. ``row_id`` is null for update records."""
    return merged.withColumn("bbl", col("bbl").cast("string")).select(*LOTS.types)


def _key_lots_by_bbl(raw: DataFrame) -> DataFrame:
    provenance_cols = [
        col(name) if name in raw.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in {**LOT_UPDATES.identifiers, **LOTS.identifiers}.items()
    ]
    string_cols = [read_text(name).alias(name) for name in LOTS.fields if name != "bbl"]
    return raw.select(
        read_whole("bbl").alias("bbl"), *provenance_cols, *string_cols
    ).dropna(subset="bbl")
