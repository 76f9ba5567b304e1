"""Read a saved panel without requiring its upstream layers."""

from pyspark.sql import DataFrame, SparkSession

from permitscape.operators.relational import union_all
from permitscape.runtime import files
from permitscape.sources.layers import Layers, StageNotFinishedError
from permitscape.sources.raw import MissingColumnsError
from permitscape.sources.schemas import PANEL_TYPES
from permitscape.sources.tables import read_csv, group_files_by_header


def read_panel(spark: SparkSession, location: str) -> DataFrame:
    """Read the panel from an output folder or a Parquet or CSV path, cast to the panel schema."""
    layers = Layers.at(spark, location)
    prepare_run = layers.last_run("prepare")
    if prepare_run and not (prepare_run["finished"] or prepare_run.get("written_over")):
        raise StageNotFinishedError(f"the prepare stage has not finished in {location}")
    if files.exists(spark, layers.panel):
        location = layers.panel

    paths = sorted(files.list_data_files(spark, location))
    if any(".csv" in path.rpartition("/")[2] for path in paths):
        dfs = [read_csv(spark, group) for group in group_files_by_header(spark, paths)]
    else:
        dfs = [spark.read.parquet(location)]
    if missing_cols := {
        name for df in dfs for name in PANEL_TYPES if name not in df.columns
    }:
        raise MissingColumnsError(
            f"{location} lacks the columns {', '.join(sorted(missing_cols))}"
        )
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in PANEL_TYPES.items()
    ]
    return union_all(df.selectExpr(*cast_exprs) for df in dfs)
