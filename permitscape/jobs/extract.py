"""The collect stage: write unmodified source records to the raw layer as CSV."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from permitscape.operators.relational import union_all
from permitscape.plans import extracts
from permitscape.runtime.concurrency import run_concurrently
from permitscape.runtime.files import qualify_path
from permitscape.settings import ExtractSettings
from permitscape.sources.layers import Layers, build_stage_lineage
from permitscape.sources.raw import blanks_to_null, read_raw, source_fingerprint
from permitscape.sources.schemas import (
    LOTS,
    PERMITS,
    SALES,
    SOURCE_TABLES,
    STATIONS,
    RawTable,
)


def extract_permits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExtractSettings = ExtractSettings(permit_limit=300_000),
) -> DataFrame:
    """Extract the latest permits matching the type and date filters and return them ranked."""
    return _write_extract(
        PERMITS, source, _get_output_layers(spark, source, output), settings
    )


def extract_lots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExtractSettings = ExtractSettings(),
) -> DataFrame:
    """Extract the tax lots to the raw layer and return them."""
    return _write_extract(
        LOTS, source, _get_output_layers(spark, source, output), settings
    )


def extract_stations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExtractSettings = ExtractSettings(),
) -> DataFrame:
    """Extract the stations to the raw layer and return them."""
    return _write_extract(
        STATIONS, source, _get_output_layers(spark, source, output), settings
    )


def extract_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExtractSettings = ExtractSettings(sale_limit=250_000),
) -> DataFrame:
    """Extract the latest sale records to the raw layer and return them ranked."""
    return _write_extract(
        SALES, source, _get_output_layers(spark, source, output), settings
    )


def collect_raw_layer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExtractSettings = ExtractSettings(),
) -> DataFrame:
    """Extract all four sources and return per-table counts computed from the written files."""
    layers = _get_output_layers(spark, source, output)
    with layers.running("collect", get_collect_inputs(spark, source, settings)):
        extracted_dfs = run_concurrently(
            spark,
            *[
                partial(_write_extract, table, source, layers, settings)
                for table in SOURCE_TABLES
            ],
        )
    return union_all(map(extracts.landing_summary, extracted_dfs, SOURCE_TABLES))


def get_collect_inputs(
    spark: SparkSession, source: str, settings: ExtractSettings
) -> dict:
    """Return the raw layer's lineage. The layer can be reused while its lineage is unchanged."""
    fingerprints = {
        table.name: source_fingerprint(spark, source, table) for table in SOURCE_TABLES
    }
    return build_stage_lineage(fingerprints, settings)


def apply_collect_filters(raw_permits: DataFrame, layers: Layers) -> DataFrame:
    """Apply the type and date filters that the layers were collected with to raw permits.

    Layers prepared directly from source tables have no such filters, so all rows are kept.
    """
    prepare_run = layers.last_run("prepare")
    if not (prepare_run and "collect" in prepare_run["inputs"]["from"]):
        return raw_permits
    collect_settings = prepare_run["inputs"]["from"]["collect"]["settings"]
    filed_since = date.fromisoformat(collect_settings["filed_since"])
    return extracts.filter_permits(
        raw_permits, filed_since, collect_settings["permit_types"]
    )


def _get_output_layers(spark: SparkSession, source: str, output: str | None) -> Layers:
    if output and qualify_path(spark, source) == qualify_path(
        spark, Layers.at(spark, output).raw
    ):
        raise ValueError(f"landing into {output} would overwrite the source itself")
    return Layers.outside("collect", spark, output)


def _write_extract(
    table: RawTable, source: str, layers: Layers, settings: ExtractSettings
) -> DataFrame:
    """Write one table's extract, including a ``row_rank`` column if a row limit is set."""
    raw_df = read_raw(layers.spark, source, table)
    if table is PERMITS:
        raw_df = extracts.filter_permits(
            raw_df, settings.filed_since, settings.permit_types
        )
    select_top_n, limit = {
        PERMITS.name: (extracts.newest_permits, settings.permit_limit),
        LOTS.name: (extracts.first_lots, settings.lot_limit),
        STATIONS.name: (extracts.first_stations, settings.station_limit),
        SALES.name: (extracts.newest_sales, settings.sale_limit),
    }[table.name]
    extract_df = (
        blanks_to_null(raw_df, table) if limit is None else select_top_n(raw_df, limit)
    )
    return layers.write_raw(table.name, extract_df)
