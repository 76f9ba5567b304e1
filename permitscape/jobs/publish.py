"""CSV export of the prepared tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from permitscape.jobs.prepare import load_or_prepare_layers
from permitscape.operators.profiling import control_totals
from permitscape.operators.relational import union_all
from permitscape.runtime.concurrency import run_concurrently
from permitscape.sources.layers import Layers
from permitscape.sources.tables import write_csv

# Each processed table is published under the name of the job that computes it.
PUBLISHED_NAMES = {
    "permits": "clean_permits",
    "lots": "clean_lots",
    "stations": "clean_stations",
    "sales": "clean_sales",
    "permit_aggregates": "aggregate_permits",
    "sale_aggregates": "aggregate_sales",
}


def publish_csv_layers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the processed tables and the panel to ``csv/`` and return their control totals.

    ``source`` is a directory of prepared layers, which are not modified, or of raw tables, which
    are prepared first. Totals are computed from the written files, so consumers can recompute
    them to check for data loss.
    """
    layers = load_or_prepare_layers(spark, source)
    csv_dir = f"{Layers.at(spark, output).root}/csv"
    layers.finished_run("prepare")

    def publish_table(name: str, reader) -> DataFrame:
        totals_df = control_totals(write_csv(reader(), f"{csv_dir}/{name}"))
        return totals_df.select(lit(name).alias("table_name"), "*")

    readers = {
        name: partial(layers.read_processed, table)
        for table, name in PUBLISHED_NAMES.items()
    }
    readers["build_panel"] = layers.read_panel
    return union_all(
        run_concurrently(
            spark, *[partial(publish_table, *item) for item in readers.items()]
        )
    )
