"""Streaming feeds, each of which consumes one raw table and maintains an output table.

Records can arrive years late and duplicates can be arbitrarily far apart, so no watermark could
safely evict streaming state. The stored table serves as the deduplication state instead. Each
micro-batch is reduced to one row per key and upserted idempotently, so the result is the same
regardless of batch order or replays after a restart.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import last_day, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from permitscape.functions.projection import plane_coordinates
from permitscape.plans.lots import validate_lots, parse_lots
from permitscape.plans.permits import PAGE_ORDER, PERMIT_KEY, clean_permits, permit_keys
from permitscape.plans.transit import with_station_distance
from permitscape.runtime.files import Journal
from permitscape.runtime.scratch import materialize, scratch_scope
from permitscape.settings import PrepareSettings
from permitscape.sources.deliveries import parse_permit_pages
from permitscape.sources.keyed_table import KeyedTable
from permitscape.sources.layers import Layers
from permitscape.sources.schemas import LOT_UPDATES, PERMIT_PAGES, PERMITS, RawTable


class Feed(ABC):
    """Base class for a stream that consumes ``source`` records and maintains an output table."""

    name: ClassVar[str]
    source: ClassVar[RawTable]

    def __init__(self, layers: Layers):
        self.layers = layers
        self._generations = Journal(
            layers.spark, f"{layers.root}/streams/{self.name}/_generations"
        )
        self._tables: dict[str, KeyedTable] = {}
        self._generation = (self._generations.latest() or {"number": 1})["number"]

    @property
    def folder(self) -> str:
        """Path of the feed's checkpoint and tables."""
        return f"{self.layers.root}/streams/{self.name}/{self._generation}"

    def start_over(self) -> None:
        """Reset the feed's state by switching to a new folder. The old folder is not deleted."""
        self._generation += 1
        self._generations.append({"number": self._generation})

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw records into the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last merged batch."""

    def start(
        self,
        landing_path: str,
        files_per_batch: int,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files in ``landing_path``, resuming from the checkpoint.

        The query stops after processing all available files unless ``trigger_interval`` is set.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.layers.spark.readStream.schema(self.source.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            # By default Spark skips files a week older than the newest, such as restored ones.
            .option("maxFileAge", "36500d")
            .parquet(landing_path)
            .writeStream.foreachBatch(scratch_scope()(self.absorb))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _table(self, name: str, keys: Sequence[str], **table_options) -> KeyedTable:
        path = f"{self.folder}/{name}"
        return self._tables.setdefault(
            path, KeyedTable(self.layers.spark, path, keys, **table_options)
        )


class AggregatingFeed(Feed):
    """A feed that incrementally totals ``sums``, SQL expressions over permit rows, per group.

    Each total stores the ID of the batch that last updated it, and the first write for a batch ID
    wins. Totals are committed before the batch's permits, so a batch replayed after a restart is
    counted exactly once.
    """

    groups: ClassVar[tuple[str, ...]]
    sums: ClassVar[Mapping[str, str]]

    @property
    def _totals(self) -> KeyedTable:
        return self._table("counts", self.groups, order=["batch_id"], descending=True)

    def _count(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Update the totals, adding permits with ``sign`` 1 and subtracting those with -1."""
        batch_id_col = lit(batch_id).cast("long").alias("batch_id")
        agg_exprs = [
            F.expr(f"sum(sign * {expr}) AS {name}") for name, expr in self.sums.items()
        ]
        grouped_deltas = deltas_df.dropna(subset=self.groups).groupBy(*self.groups)
        changes_df = materialize(grouped_deltas.agg(*agg_exprs, batch_id_col))
        grouped_totals = changes_df.unionByName(
            self._totals.look_up(changes_df)
        ).groupBy(*self.groups)
        self._totals.merge(
            grouped_totals.agg(
                *[F.sum(name).alias(name) for name in self.sums], batch_id_col
            )
        )


class CleanPermitsFeed(Feed):
    """Maintains the clean permit table, keeping the lowest ``row_id`` per key even if it is late."""

    name = "clean_permits"
    source = PERMITS

    @property
    def _permits(self) -> KeyedTable:
        return self._table("permits", PERMIT_KEY, order=["row_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._permits.merge(clean_permits(batch_df))

    def read(self) -> DataFrame:
        return self._permits.read()


class MonthlyPermitsFeed(AggregatingFeed):
    """Counts distinct permits per filing month and permit type."""

    name = "monthly_permits"
    source = PERMITS
    groups = ("month_end", "permit_type")
    sums: ClassVar = {"n_permits": "1"}

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = self._table("seen", PERMIT_KEY, day="filing_date")
        keys_df = (
            permit_keys(batch_df)
            .select(*PERMIT_KEY)
            .dropna(subset=["filing_date", "permit_type"])
        )
        keys_df = materialize(keys_df)
        deltas_df = _to_signed_deltas(
            added=keys_df, removed=seen_table.look_up(keys_df)
        )
        self._count(
            deltas_df.withColumn("month_end", last_day("filing_date")), batch_id
        )
        seen_table.merge(keys_df)

    def read(self) -> DataFrame:
        return self._totals.read().drop("batch_id")


class DistrictCountsFeed(AggregatingFeed):
    """Counts permits per district and year from service pages, quarantining malformed pages.

    A late-arriving duplicate that sorts earlier replaces the stored record, which may move the
    permit to another district.
    """

    name = "district_counts"
    source = PERMIT_PAGES
    groups = ("borough", "community_board", "permit_year")
    sums: ClassVar = {
        "total_permits": "int(permit_type IS NOT NULL)",
        "new_buildings": "is_new_building",
        "major_alterations": "(1 - is_new_building)",
        "lag_days": "coalesce(approval_lag_days, 0)",
        "n_lags": "int(approval_lag_days IS NOT NULL)",
    }

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_pages = parse_permit_pages(batch_df)
        self.layers.add_to_quarantine(
            "streamed_permit_pages", parsed_pages.rejected, ["page_id"]
        )
        permits_table = self._table(
            "permits", PERMIT_KEY, order=PAGE_ORDER, day="filing_date"
        )
        incoming_df = materialize(clean_permits(parsed_pages.records, PAGE_ORDER))
        existing_df = materialize(permits_table.look_up(incoming_df))
        self._count(
            _to_signed_deltas(
                added=permits_table.winners(existing_df, incoming_df),
                removed=existing_df,
            ),
            batch_id,
        )
        permits_table.merge(incoming_df)

    def read(self) -> DataFrame:
        return (
            self._totals.read()
            .filter("new_buildings + major_alterations > 0")
            .withColumn("avg_approval_lag", try_divide("lag_days", "n_lags"))
            .drop("lag_days", "n_lags", "batch_id")
        )


class LotProximityFeed(Feed):
    """Computes the station distance for each valid lot update from that update's coordinates."""

    name = "lot_proximity"
    source = LOT_UPDATES

    def __init__(self, layers: Layers, stations: DataFrame, settings: PrepareSettings):
        super().__init__(layers)
        self._stations = stations
        self._settings = settings

    @property
    def _distances(self) -> KeyedTable:
        return self._table("distances", ["update_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        points_df = (
            validate_lots(parse_lots(batch_df), self._settings)
            .passed()
            .withColumns(plane_coordinates())
            .select("update_id", "bbl", "x", "y")
            .dropDuplicates(["update_id"])
        )
        distances_df = with_station_distance(
            points_df, self._stations, self._settings.radius_m
        )
        self._distances.merge(distances_df)

    def read(self) -> DataFrame:
        return self._distances.read()


def _to_signed_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.withColumn("sign", lit(1)).unionByName(
        removed.withColumn("sign", lit(-1))
    )
