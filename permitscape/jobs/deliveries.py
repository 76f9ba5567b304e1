"""Ingest incremental deliveries of permits, lots and sales, and refresh the panel.

All merges are keyed and idempotent, so it is safe to replay a delivery or resume an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.extract import apply_collect_filters
from permitscape.jobs.prepare import (
    Step,
    make_sales_validation_step,
    prepare,
    save_layers,
    save_lots,
    save_sales,
    load_prepare_settings,
)
from permitscape.plans import merges
from permitscape.plans.permits import PERMIT_KEY, clean_permits
from permitscape.runtime.concurrency import run_concurrently
from permitscape.settings import PrepareSettings
from permitscape.sources.deliveries import parse_permit_pages, parse_sale_files
from permitscape.sources.keyed_table import KeyedTable
from permitscape.sources.layers import Layers
from permitscape.sources.raw import read_raw
from permitscape.sources.schemas import (
    LOT_UPDATES,
    LOTS,
    PERMIT_PAGES,
    PERMITS,
    SALE_FILES,
    SALES,
)


def ingest_permit_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the permit service's JSON pages into the raw layer and quarantine malformed pages."""
    layers = Layers.at(spark, output)
    return layers.write_raw(
        "delivered_permits", _ingest_permit_records(source, layers).drop("fetched_at")
    )


def ingest_sale_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest sales CSVs with varying schemas into the raw layer and quarantine malformed input."""
    layers = Layers.at(spark, output)
    records_df = _ingest_sale_records(source, layers).drop("fetched_at", "record_no")
    return layers.write_raw("delivered_sales", records_df)


def merge_permit_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge new permits from the pages into the stored clean permits and return the full table.

    ``origin``, ``origin_id`` and ``record_no`` identify each permit's source row or page record.
    If ``output`` was collected with type and date filters, they apply to both sides of the merge.
    """
    layers = Layers.at(spark, output)

    def load_initial_permits() -> DataFrame:
        return clean_permits(
            apply_collect_filters(read_raw(spark, source, PERMITS), layers)
        )

    return _upsert_permits(load_initial_permits, source, layers)


def upsert_lot_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert lot updates into the stored raw lots and return the latest record for each lot."""
    return _upsert_lots(source, source, Layers.at(spark, output)).drop(
        "row_id", "released_at"
    )


def refresh_panel(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: PrepareSettings | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Apply incremental deliveries to the layers in ``output`` and return the refreshed panel.

    If needed, the layers are first prepared from the raw tables in ``source``. Permit pages, lot
    updates and sales files are read from ``deliveries``, which defaults to ``source``. Caps,
    thresholds and medians depend on all rows, so everything downstream of the merges is recomputed.
    ``settings`` defaults to the settings the layers were prepared with, and replaces them if given.
    """
    layers, deliveries = Layers.at(spark, output), deliveries or source
    settings = settings or load_prepare_settings(layers)
    if not layers.can_amend("prepare"):
        prepare(source, layers, settings)
    merged_permits, merged_lots, raw_sales = run_concurrently(
        spark,
        lambda: _upsert_permits(
            lambda: layers.read_processed("permits"), deliveries, layers
        ),
        lambda: _upsert_lots(source, deliveries, layers),
        lambda: _merge_sales(source, deliveries, layers),
    )
    permits = merges.to_clean_permit_schema(merged_permits)
    raw_lots = merges.to_raw_lot_schema(merged_lots)
    validate_sales = make_sales_validation_step(raw_sales, settings)
    with layers.amending("prepare", settings):
        return save_layers(
            layers,
            settings,
            saved_permits=lambda: layers.write_processed("permits", permits),
            saved_lots=lambda: save_lots(raw_lots, layers, settings),
            saved_stations=lambda: layers.read_processed("stations"),
            saved_sales=lambda: save_sales(validate_sales(), layers),
        )


def _ingest_permit_records(deliveries: str, layers: Layers) -> DataFrame:
    parsed_pages = parse_permit_pages(read_raw(layers.spark, deliveries, PERMIT_PAGES))
    layers.add_to_quarantine(PERMIT_PAGES.name, parsed_pages.rejected, ["page_id"])
    return parsed_pages.records


def _ingest_sale_records(deliveries: str, layers: Layers) -> DataFrame:
    parsed_files = parse_sale_files(read_raw(layers.spark, deliveries, SALE_FILES))
    layers.add_to_quarantine(
        SALE_FILES.name, parsed_files.rejected, ["file_id", "record_no"]
    )
    return parsed_files.records


def _upsert_permits(initial: Step, deliveries: str, layers: Layers) -> DataFrame:
    """Merge pages into the permits table and return it, seeding it from ``initial`` if missing."""
    table = KeyedTable(layers.spark, layers.current("permits"), PERMIT_KEY)

    def seed_table() -> None:
        if not table.exists():
            table.merge(merges.with_table_provenance(initial()))

    _, records_df = run_concurrently(
        layers.spark, seed_table, lambda: _ingest_permit_records(deliveries, layers)
    )
    table.merge(merges.clean_page_records(apply_collect_filters(records_df, layers)))
    return table.read()


def _upsert_lots(source: str, deliveries: str, layers: Layers) -> DataFrame:
    """Upsert updates into the raw lots table and return it, seeding it from ``source`` if missing."""
    spark = layers.spark
    path = layers.current("lots")
    table = KeyedTable(spark, path, ["bbl"], merges.RELEASE_ORDER, descending=True)
    if not table.exists():
        raw_lots = read_raw(spark, source, LOTS)
        layers.quarantine(LOTS.name, merges.get_lots_with_invalid_bbl(raw_lots))
        table.merge(merges.deduplicate_raw_lots(raw_lots))
    updates_df = read_raw(spark, deliveries, LOT_UPDATES)
    layers.add_to_quarantine(
        LOT_UPDATES.name, merges.get_lots_with_invalid_bbl(updates_df), ["update_id"]
    )
    table.merge(merges.get_latest_lot_updates(updates_df))
    return table.read()


def _merge_sales(source: str, deliveries: str, layers: Layers) -> DataFrame:
    """Union the raw sales with the records of all files delivered so far, counting each file once."""
    table = KeyedTable(layers.spark, layers.current("sales"), ["file_id", "record_no"])
    table.merge(_ingest_sale_records(deliveries, layers))
    return read_raw(layers.spark, source, SALES).unionByName(
        table.read().select(*SALES.fields)
    )
