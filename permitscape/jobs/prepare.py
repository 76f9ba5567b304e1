"""The prepare stage: clean the raw tables, write the processed layer and build the panel.

Every step logs what it dropped, capped or could not match.
"""

import logging
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from permitscape.jobs.inputs import CityData
from permitscape.operators.cleaning import RowValidator, clip_columns
from permitscape.operators.profiling import column_profile, flag_rates
from permitscape.plans import lots, panel, permits, sales, transit
from permitscape.runtime.concurrency import run_concurrently
from permitscape.runtime.scratch import materialize
from permitscape.runtime.session import create_observation_session
from permitscape.settings import PrepareSettings
from permitscape.sources.layers import Layers, build_stage_lineage
from permitscape.sources.raw import read_raw
from permitscape.sources.schemas import LOTS, PERMITS, SALES, STATIONS

log = logging.getLogger(__name__)

Step = Callable[[], DataFrame]


def clean_permits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save the parsed, deduplicated permits with their year, month, approval lag and type flag."""
    return checked_permits(source, _get_output_layers(spark, output))()


def clean_lots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: PrepareSettings = PrepareSettings(),
) -> DataFrame:
    """Save the valid lots with land-use labels, ages, ratios and capped outliers."""
    return save_lots(
        read_raw(spark, source, LOTS), _get_output_layers(spark, output), settings
    )


def clean_stations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save the stations that have coordinates, with columns cast and renamed."""
    return save_stations(
        read_raw(spark, source, STATIONS), _get_output_layers(spark, output)
    )


def clean_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: PrepareSettings = PrepareSettings(),
) -> DataFrame:
    """Save market sales, excluding the top 1% by price; quarantine rows with an unknown borough."""
    validator = sales.screen_sales(read_raw(spark, source, SALES), settings.strict)
    return save_sales(validator, _get_output_layers(spark, output))


def transit_proximity(
    spark: SparkSession, source: str, settings: PrepareSettings = PrepareSettings()
) -> DataFrame:
    """Return the cleaned lots with nearest-station distance and a walking-distance flag."""
    lots_df = materialize(CityData(spark, source, settings).located_lots())
    _log_flags("lots", lots_df, ["within_800m_subway"])
    return lots_df


def aggregate_permits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save permit counts per district and year, with their growth and moving average."""
    return _save_permit_aggregates(
        CityData(spark, source).permits(), _get_output_layers(spark, output)
    )


def aggregate_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save median prices, sale counts and appreciation per neighborhood and year."""
    return _save_sale_aggregates(
        CityData(spark, source).sale_prices(), _get_output_layers(spark, output)
    )


def build_panel(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: PrepareSettings = PrepareSettings(),
) -> DataFrame:
    """Save the labelled district-by-year panel, without saving the intermediate tables."""
    return _save_panel(
        CityData(spark, source, settings).joined_panel(),
        _get_output_layers(spark, output),
    )


def prepare_layers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: PrepareSettings = PrepareSettings(),
) -> DataFrame:
    """Save the six processed tables and the panel, and return a one-row summary of the panel."""
    layers = Layers.at(spark, output)
    return panel.summarize_panel(prepare(source, layers, settings))


def load_or_prepare_layers(spark: SparkSession, source: str) -> Layers:
    """Return the layers saved in ``source``, or prepare its raw tables in scratch space."""
    layers = Layers.at(spark, source)
    if layers.last_run("prepare") is None:
        layers = Layers.at(spark, None)
        prepare(source, layers, PrepareSettings())
    return layers


def load_prepare_settings(layers: Layers) -> PrepareSettings:
    """Return the settings of the last prepare run, or the defaults if there was none."""
    last_run = layers.last_run("prepare")
    return (
        PrepareSettings(**last_run["inputs"]["settings"])
        if last_run
        else PrepareSettings()
    )


def prepare(
    source: str, layers: Layers, settings: PrepareSettings, inputs: dict | None = None
) -> DataFrame:
    """Run the stage and return the saved panel. Input is validated before anything is written."""
    permits_step, raw_lots_df, raw_stations_df, raw_sales_df = run_concurrently(
        layers.spark,
        partial(checked_permits, source, layers),
        *[
            partial(read_raw, layers.spark, source, table)
            for table in (LOTS, STATIONS, SALES)
        ],
    )
    validate_sales = make_sales_validation_step(raw_sales_df, settings)
    with layers.running(
        "prepare", inputs or build_stage_lineage({"source": source}, settings)
    ):
        return save_layers(
            layers,
            settings,
            saved_permits=permits_step,
            saved_lots=lambda: save_lots(raw_lots_df, layers, settings),
            saved_stations=lambda: save_stations(raw_stations_df, layers),
            saved_sales=lambda: save_sales(validate_sales(), layers),
        )


def make_sales_validation_step(
    raw: DataFrame, settings: PrepareSettings
) -> Callable[[], RowValidator]:
    """Return a memoized sales validation step. Strict mode runs it eagerly, before any write."""
    step = cache(partial(sales.screen_sales, raw, settings.strict))
    if settings.strict:
        step()
    return step


def save_layers(
    layers: Layers,
    settings: PrepareSettings,
    *,
    saved_permits: Step,
    saved_lots: Step,
    saved_stations: Step,
    saved_sales: Step,
) -> DataFrame:
    """Run the steps that save the cleaned tables concurrently, then save the downstream tables."""

    def build_labels() -> DataFrame:
        return panel.build_district_labels(
            _save_permit_aggregates(saved_permits(), layers)
        )

    def build_profile() -> DataFrame:
        lots_df, stations_df = run_concurrently(
            layers.spark, saved_lots, saved_stations
        )
        with_distance_df = transit.with_lot_station_distance(
            lots_df, stations_df, settings.radius_m
        )
        return materialize(panel.district_profile(with_distance_df))

    def build_prices() -> DataFrame:
        return materialize(
            sales.borough_prices(_save_sale_aggregates(saved_sales(), layers))
        )

    joined_df = panel.join_panel(
        *run_concurrently(layers.spark, build_labels, build_profile, build_prices)
    )
    return _save_panel(joined_df, layers)


def checked_permits(source: str, layers: Layers) -> Step:
    """Validate the permit columns eagerly and return a step that cleans and saves the permits."""
    raw_df = read_raw(create_observation_session(layers.spark), source, PERMITS)
    return partial(_save_permits, raw_df, layers)


def save_lots(raw: DataFrame, layers: Layers, settings: PrepareSettings) -> DataFrame:
    """Clean the raw lots and write them to the processed layer."""
    parsed_df = materialize(lots.parse_lots(raw))
    uncapped_df = lots.uncapped_lots(parsed_df, settings)
    thresholds = lots.compute_cap_thresholds(uncapped_df)
    saved_df, cap_report, *_ = run_concurrently(
        layers.spark,
        lambda: layers.write_processed("lots", clip_columns(uncapped_df, thresholds)),
        lots.build_cap_report(uncapped_df, thresholds).collect,
        lambda: _log_audit("lots", lots.validate_lots(parsed_df, settings)),
        lambda: _log_flags("lots", uncapped_df, ["is_vacant"]),
    )
    for row in cap_report:
        log.info(
            "lots: %d values of %s capped at %s",
            row.n_capped,
            row.column_name,
            row.threshold,
        )
    return saved_df


def save_stations(raw: DataFrame, layers: Layers) -> DataFrame:
    """Clean the raw stations and write them to the processed layer."""
    validator = transit.validate_stations(raw)
    _log_audit("stations", validator)
    return layers.write_processed("stations", validator.passed())


def save_sales(validator: RowValidator, layers: Layers) -> DataFrame:
    """Write valid sales to the processed layer and quarantine rows with an unknown borough."""
    saved_df, *_ = run_concurrently(
        layers.spark,
        lambda: layers.write_processed("sales", sales.clean_sales(validator)),
        lambda: layers.quarantine(
            "sales", validator.stopped_by("borough").drop("borough")
        ),
        lambda: _log_audit("sales", validator),
    )
    return saved_df


def _get_output_layers(spark: SparkSession, output: str | None) -> Layers:
    return Layers.outside("prepare", spark, output)


def _save_permits(raw: DataFrame, layers: Layers) -> DataFrame:
    """Save permits, observing counts during the write so the largest table is parsed only once."""
    parsed_df = permits.parse_permits(raw)
    observation = Observation()
    count_exprs = [
        count(column) for column in ("*", "borough", "filing_date", "issuance_date")
    ]
    with_borough_df = parsed_df.observe(observation, *count_exprs).dropna(
        subset="borough"
    )
    layers.write_processed("permits", permits.deduplicate_permits(with_borough_df))
    saved_df = layers.read_processed("permits")
    n_saved = saved_df.count()
    # Spark prunes a scan that yields no rows from the final plan, along with its observed metrics.
    n_rows, n_with_borough, n_filed, n_issued = (
        observation.get.values() if n_saved else parsed_df.agg(*count_exprs).first()
    )
    log.info(
        "permits: null dates: %d filing, %d issuance",
        n_rows - n_filed,
        n_rows - n_issued,
    )
    _log_rule("permits", "borough", n_rows, n_with_borough)
    _log_rule("permits", "duplicates", n_with_borough, n_saved)
    return saved_df


def _save_permit_aggregates(permits_df: DataFrame, layers: Layers) -> DataFrame:
    return layers.write_processed(
        "permit_aggregates", permits.compute_yearly_activity(permits_df)
    )


def _save_sale_aggregates(sales_df: DataFrame, layers: Layers) -> DataFrame:
    return layers.write_processed(
        "sale_aggregates", sales.compute_neighborhood_prices(sales_df)
    )


def _save_panel(joined_df: DataFrame, layers: Layers) -> DataFrame:
    saved_df, null_counts, _ = run_concurrently(
        layers.spark,
        lambda: layers.write_panel(panel.impute_panel(joined_df)),
        lambda: column_profile(joined_df).filter("n_nulls > 0").collect(),
        lambda: _log_flags("panel", joined_df, [permits.LABEL]),
    )
    if null_counts:
        null_summary = ", ".join(
            f"{row.column_name} {row.n_nulls}" for row in null_counts
        )
        log.warning(
            "panel: nulls left by the joins, before imputation: %s", null_summary
        )
    return saved_df


def _log_rule(table: str, rule: str, rows_before: int, rows_after: int) -> None:
    log.info(
        "%s: rule %s dropped %d of %d rows",
        table,
        rule,
        rows_before - rows_after,
        rows_before,
    )


def _log_audit(table: str, validator: RowValidator) -> None:
    for row in validator.audit().collect():
        _log_rule(table, row.rule_name, row.rows_before, row.rows_after)


def _log_flags(table: str, rows: DataFrame, flags: Sequence[str]) -> None:
    for flag, n_rows, n_flagged, share in flag_rates(rows, flags).collect():
        percent = 100 * (share or 0)
        log.info(
            "%s: %s on %d of %d rows (%.1f%%)", table, flag, n_flagged, n_rows, percent
        )
