"""Job input DataFrames, derived from a directory of raw tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitscape.operators.cleaning import clip_columns
from permitscape.plans import lots, panel, permits, sales, transit
from permitscape.runtime.concurrency import run_concurrently
from permitscape.runtime.scratch import materialize_and_clean_up, materialize
from permitscape.settings import PrepareSettings
from permitscape.sources.panels import read_panel
from permitscape.sources.raw import locate_table, read_raw
from permitscape.sources.schemas import LOTS, PERMITS, SALES, STATIONS, RawTable


@dataclass(frozen=True)
class CityData:
    """Recomputes each table from the raw tables in ``source``, without writing output layers."""

    spark: SparkSession
    source: str
    settings: PrepareSettings = PrepareSettings()

    def raw(self, table: RawTable) -> DataFrame:
        """Read the columns declared in a raw table's schema."""
        return read_raw(self.spark, self.source, table)

    def permits(self) -> DataFrame:
        """Return the cleaned permits."""
        return permits.clean_permits(self.raw(PERMITS))

    def permit_keys(self) -> DataFrame:
        """Return each cleaned permit's building, filing date, year and type, avoiding a sort."""
        return permits.permit_keys(self.raw(PERMITS))

    def labels(self) -> DataFrame:
        """Return the panel rows with permit columns and the label, computed from permits only."""
        return panel.build_district_labels(
            permits.compute_yearly_activity(self.permits())
        )

    def uncapped_lots(self) -> DataFrame:
        """Return the cleaned lots in a single scan, for jobs that don't need outlier capping."""
        return lots.uncapped_lots(lots.parse_lots(self.raw(LOTS)), self.settings)

    def lots(self) -> DataFrame:
        """Return the cleaned lots."""
        return lots.clean_lots(self.raw(LOTS), self.settings)

    def stations(self) -> DataFrame:
        """Return the cleaned stations."""
        return transit.validate_stations(self.raw(STATIONS)).passed()

    def located_lots(
        self, capped: bool = True, without: Sequence[str] = ()
    ) -> DataFrame:
        """Return the cleaned lots with nearest-station distance and a walking-distance flag.

        Pass ``capped=False`` to skip computing outlier thresholds when no capped measure is used.
        Columns listed in ``without`` are pruned, so they are neither read nor materialized.
        """
        parsed_df = materialize(lots.parse_lots(self.raw(LOTS)).drop(*without))
        uncapped_df = lots.uncapped_lots(parsed_df, self.settings)
        lots_df, thresholds = run_concurrently(
            self.spark,
            lambda: transit.with_lot_station_distance(
                uncapped_df, self.stations(), self.settings.radius_m
            ),
            lambda: lots.compute_cap_thresholds(uncapped_df) if capped else {},
        )
        return clip_columns(lots_df, thresholds)

    def district_profile(self) -> DataFrame:
        """Compute and materialize the lot profile of each district."""
        load_lots = partial(self.located_lots, without=("block", "lot", "zonedist1"))
        return materialize_and_clean_up(
            self.spark, lambda: panel.district_profile(load_lots())
        )

    def sale_prices(self, *extra_columns: str) -> DataFrame:
        """Return the cleaned sales, reading only the price fields and ``extra_columns``."""
        raw_df = self.raw(SALES.only(*sales.PRICE_FIELDS, *extra_columns))
        return sales.clean_sales(sales.screen_sales(raw_df, self.settings.strict))

    def borough_prices(self) -> DataFrame:
        """Aggregate sale prices by borough and year."""
        return sales.borough_prices(
            sales.compute_neighborhood_prices(self.sale_prices())
        )

    def joined_panel(self) -> DataFrame:
        """Return the panel before imputation, computing its three inputs concurrently."""
        return panel.join_panel(
            *run_concurrently(
                self.spark,
                self.labels,
                self.district_profile,
                lambda: materialize_and_clean_up(self.spark, self.borough_prices),
            )
        )

    def panel(self) -> DataFrame:
        """Return the final, imputed panel."""
        return panel.impute_panel(self.joined_panel())

    def history(self) -> tuple[DataFrame, Callable[[int], DataFrame]]:
        """Return the ``labels`` and a function that builds a point-in-time panel for a year.

        To prevent leakage, permits filed or issued and sales made in or after that year are
        excluded, including from the price ceiling, the price fallback and the medians. Lots and
        stations come from a single undated snapshot and are the same for every year.
        """
        permits_df, profile_df, parsed_sales_df = run_concurrently(
            self.spark,
            lambda: materialize(self.permits().select(*permits.HISTORY_COLUMNS)),
            self.district_profile,
            lambda: sales.parse_sales(self.raw(SALES.only(*sales.PRICE_FIELDS))),
        )

        def build_labels(df: DataFrame) -> DataFrame:
            return panel.build_district_labels(permits.compute_yearly_activity(df))

        def compute_prices_as_of(year: int) -> DataFrame:
            prior_sales_df = parsed_sales_df.filter(F.year("sale_date") < year)
            clean_sales_df = sales.clean_sales(
                sales.validate_parsed_sales(prior_sales_df)
            )
            return sales.borough_prices(
                sales.compute_neighborhood_prices(clean_sales_df)
            )

        def build_panel_as_of(year: int) -> DataFrame:
            labels_df = build_labels(permits.get_permits_as_of(permits_df, year))
            prices_df = materialize_and_clean_up(
                self.spark, partial(compute_prices_as_of, year)
            )
            return panel.impute_panel(
                panel.join_panel(labels_df, profile_df, prices_df)
            )

        return build_labels(permits_df), build_panel_as_of


def load_or_build_panel(spark: SparkSession, location: str) -> DataFrame:
    """Build the panel from raw tables at ``location``, or fall back to ``read_panel``."""
    try:
        locate_table(spark, location, PERMITS)
    except FileNotFoundError:
        return read_panel(spark, location)
    return CityData(spark, location).panel()
