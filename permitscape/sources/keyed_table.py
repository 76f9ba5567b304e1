"""A merge-on-read Parquet table with one row per key, for upserts from deliveries and streams."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    collect_set,
    desc,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from permitscape.operators.ranking import top_n_per_group
from permitscape.operators.relational import union_all
from permitscape.runtime.files import Journal, ManagedFolders, total_size

# The newest data folders are compacted once the folder count exceeds this limit.
MAX_DATA_FOLDERS = 8

_POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored under ``path`` that is unique on ``keys``, with nulls comparing equal.

    For each key, the first row by ``order`` is kept and ties go to the earliest merge, so merges
    are idempotent. A merge writes its rows to a new folder without reading existing data; keys are
    deduplicated on read. A folder becomes visible only once it is committed to the journal, so an
    interrupted write leaves the previous table intact. Concurrent writers are not supported.

    ``day`` optionally names a date key column. Files are sorted by it so that lookups can skip
    other dates.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    descending: bool = False
    day: str | None = None
    _written: ManagedFolders = field(default_factory=ManagedFolders, init=False)

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self._journal.latest() is not None

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have unique keys.

        Compaction includes an older folder only if it is at most twice the total size of the newer
        ones, so a large table is rewritten only after merges totaling about half its size.
        Superseded folders written by this run are deleted on its next merge; those written by
        earlier runs are retained.
        """
        folders = (self._journal.latest() or {"folders": []})["folders"]
        self._written.keep_only(self.spark, map(self._location, folders))
        folders = self._commit(folders, updates_df)
        if len(folders) > MAX_DATA_FOLDERS:
            sizes = [
                total_size(self.spark, self._location(folder)) for folder in folders
            ]
            compact_from = len(folders) - 2
            while compact_from and sizes[compact_from - 1] <= 2 * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            self._commit(
                folders[:compact_from], self.winners(*self._parts()[compact_from:])
            )

    def read(self) -> DataFrame:
        """Return the current rows. The base folder is not shuffled while the deltas are small."""
        base_df, *delta_dfs = self._parts()
        if not delta_dfs:
            return base_df
        updates_df = union_all(delta_dfs)
        merged_df = self.winners(
            self._matching(base_df, updates_df, "semi"), *delta_dfs
        )
        return self._matching(base_df, updates_df, "anti").unionByName(merged_df)

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``.

        ``lookup_df`` must be materialized and have the same columns as the table.
        """
        if not self.exists():
            return lookup_df.limit(0)
        stored_df = self._stacked(self._parts())
        if self.day:
            dates, has_null_date = lookup_df.agg(
                collect_set(self.day), bool_or(isnull(self.day))
            ).first()
            date_filter = col(self.day).isin(dates)
            stored_df = stored_df.filter(
                date_filter | isnull(self.day) if has_null_date else date_filter
            )
        return self._resolved(self._matching(stored_df, lookup_df, "semi"))

    def winners(self, *dfs: DataFrame) -> DataFrame:
        """Deduplicate ``dfs`` by key, as if they were merged in order into an empty table."""
        return self._resolved(self._stacked(dfs))

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_journal")

    def _location(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def _parts(self) -> list[DataFrame]:
        snapshot = self._journal.latest()
        if snapshot is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(snapshot["schema"]))
        return [
            reader.parquet(self._location(folder)) for folder in snapshot["folders"]
        ]

    def _commit(self, existing_folders: list[str], df: DataFrame) -> list[str]:
        folders = [*existing_folders, uuid.uuid4().hex]
        if self.day:
            df = df.hint("rebalance", self.day).sortWithinPartitions(self.day)
        self._written.write(df, self._location(folders[-1]))
        self._journal.append({"schema": df.schema.jsonValue(), "folders": folders})
        return folders

    def _matching(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        join_key = struct(*self.keys).alias("_key")
        return (
            left_df.select("*", join_key)
            .join(right_df.select(join_key), "_key", how)
            .drop("_key")
        )

    @staticmethod
    def _stacked(dfs: Sequence[DataFrame]) -> DataFrame:
        return union_all(
            df.withColumn(_POSITION_COLUMN, lit(i)) for i, df in enumerate(dfs)
        )

    def _resolved(self, union_df: DataFrame) -> DataFrame:
        order_by = [
            *map(desc if self.descending else asc, self.order),
            _POSITION_COLUMN,
        ]
        return top_n_per_group(union_df, self.keys, order_by, 1, "_rank").drop(
            "_rank", _POSITION_COLUMN
        )
