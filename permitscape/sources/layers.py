"""Output folder layout and tracking of pipeline stage completion."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from permitscape.runtime.files import Journal, exists
from permitscape.runtime.scratch import create_scratch_folder, scratch_scope
from permitscape.sources.tables import write_csv, write_table


class StageNotFinishedError(RuntimeError):
    """Raised when a required stage never ran, was interrupted or had its output overwritten."""


def build_stage_lineage(upstream: object, settings: object) -> dict:
    """Return a stage's upstream inputs and settings as a JSON-compatible dict for its journal."""
    return json.loads(
        json.dumps({"from": upstream, "settings": asdict(settings)}, default=str)
    )


@dataclass(frozen=True)
class Layers:
    """The data layers of an output folder.

    ``raw`` holds landed CSV, ``processed`` and ``final`` Parquet tables, ``csv`` exports of those,
    ``reports`` CSV reports, ``models`` saved models, ``quarantine`` rejected input and ``current``
    the tables that deliveries are upserted into.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Layers":
        """Return the layers rooted at ``output_dir``, or at a scratch folder if none is given."""
        return cls(
            spark,
            output_dir.rstrip("/") if output_dir else create_scratch_folder(spark),
        )

    @classmethod
    def outside(
        cls, stage: str, spark: SparkSession, output_dir: str | None
    ) -> "Layers":
        """Like ``at``, but for a standalone job that overwrites part of the output of ``stage``.

        The stage is marked as unfinished, so a later run recomputes it instead of building on
        mixed output from two runs.
        """
        layers = cls.at(spark, output_dir)
        if output_dir and layers.can_amend(stage):
            run_record = layers.last_run(stage)
            layers._journal(stage).append(
                run_record | {"finished": False, "written_over": True}
            )
        return layers

    @property
    def raw(self) -> str:
        """Path of the landed source tables."""
        return f"{self.root}/raw"

    @property
    def panel(self) -> str:
        """Path of the final panel."""
        return f"{self.root}/final/panel"

    def write_raw(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a raw table and read it back."""
        return write_csv(df, f"{self.raw}/{name}")

    def write_processed(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a processed table and read it back."""
        return write_table(df, f"{self.root}/processed/{name}")

    def read_processed(self, name: str) -> DataFrame:
        """Read a processed table with its stored schema."""
        return self.spark.read.parquet(f"{self.root}/processed/{name}")

    def write_panel(self, panel_df: DataFrame) -> DataFrame:
        """Overwrite the final panel and read it back."""
        return write_table(panel_df, self.panel)

    def read_panel(self) -> DataFrame:
        """Read the final panel with its stored schema."""
        return self.spark.read.parquet(self.panel)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and read it back."""
        return write_csv(df, f"{self.root}/reports/{name}")

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the quarantined rows for a whole table and read them back."""
        return write_table(df, f"{self.root}/quarantine/{name}")

    def add_to_quarantine(
        self, name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> None:
        """Append a delivery's rejected rows to the quarantine, deduplicated on ``key_cols``."""
        folder = f"{self.root}/quarantine/{name}"
        new_df = df.dropDuplicates(list(key_cols))
        if exists(self.spark, folder):
            new_df = new_df.join(
                self.spark.read.schema(df.schema).parquet(folder),
                list(key_cols),
                "anti",
            )
        new_df.select(df.columns).write.parquet(folder, mode="append")

    def current(self, name: str) -> str:
        """Return the path of an incremental table. Each full prepare run starts a new table."""
        prepare_run = self.last_run("prepare") or {}
        return f"{self.root}/current/{prepare_run.get('base', 'standalone')}/{name}"

    def last_run(self, stage: str) -> dict | None:
        """Return the journal record of the stage's latest run, finished or not."""
        return self._journal(stage).latest()

    def finished_run(self, stage: str) -> dict:
        """Like ``last_run``, but raise unless the stage's output is complete."""
        run_record = self.last_run(stage)
        if not (run_record and run_record["finished"]):
            raise StageNotFinishedError(
                f"the {stage} stage has not finished in {self.root}"
            )
        return run_record

    def inputs_from(self, stage: str, settings: object) -> dict:
        """Return the lineage of a job that runs with ``settings`` on a finished stage's output."""
        run_record = self.finished_run(stage)
        upstream = {
            "run": run_record["run"],
            "settings": run_record["inputs"]["settings"],
        }
        return build_stage_lineage({stage: upstream}, settings)

    def running(self, stage: str, lineage: dict) -> AbstractContextManager[None]:
        """Mark a stage as unfinished until the block succeeds, and clean up its scratch tables."""
        run_id = uuid.uuid4().hex
        return self._attempt(stage, {"run": run_id, "base": run_id, "inputs": lineage})

    def can_amend(self, stage: str) -> bool:
        """Return whether the stage's last full run finished and has not been overwritten.

        The outcome of later incremental updates is ignored.
        """
        run_record = self.last_run(stage)
        if not run_record or run_record.get("written_over"):
            return False
        return run_record["finished"] or run_record["run"] != run_record["base"]

    def amending(self, stage: str, settings: object) -> AbstractContextManager[None]:
        """Like ``running``, but for an incremental update to the last full run, with ``settings``."""
        run_record = self.last_run(stage)
        lineage = build_stage_lineage(run_record["inputs"]["from"], settings)
        return self._attempt(
            stage, run_record | {"run": uuid.uuid4().hex, "inputs": lineage}
        )

    @contextmanager
    def _attempt(self, stage: str, run_record: dict) -> Iterator[None]:
        self._journal(stage).append({**run_record, "finished": False})
        with scratch_scope():
            yield
        self._journal(stage).append({**run_record, "finished": True})

    def _journal(self, stage: str) -> Journal:
        return Journal(self.spark, f"{self.root}/_stages/{stage}")
