"""The explore stage: build all report tables from the saved layers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.clustering import save_profiles
from permitscape.jobs.prepare import load_or_prepare_layers
from permitscape.plans import archetypes, lots, panel_reports, permits, sales
from permitscape.runtime.concurrency import run_concurrently
from permitscape.settings import ExploreSettings
from permitscape.sources.layers import Layers
from permitscape.sources.tables import create_literal_df

Report = Callable[[DataFrame], DataFrame]

# Reports built from a single saved table, as report name -> (input table, transform).
SINGLE_TABLE_REPORTS: dict[str, tuple[str, Report]] = {
    "describe_panel": ("panel", panel_reports.describe_panel),
    "class_balance": ("panel", panel_reports.class_balance),
    "target_rate_by_borough": ("panel", panel_reports.target_rate_by_borough),
    "monthly_permits": ("permits", permits.monthly_volume),
    "annual_by_borough": ("permits", permits.annual_by_borough),
    "annual_by_type": ("permits", permits.annual_by_type),
    "borough_comparison": ("panel", panel_reports.borough_comparison),
    "top_land_uses": ("lots", lots.top_land_uses),
    "vacancy_by_borough": ("lots", lots.vacancy_by_borough),
    "permits_by_distance": ("panel", panel_reports.permits_by_distance),
    "target_rate_by_transit": ("panel", panel_reports.target_rate_by_transit),
    "scatter_series": ("panel", panel_reports.scatter_series),
    "median_price_trend": ("sales", sales.median_price_trend),
    "price_histogram": ("sales", sales.price_histogram),
}


def explore_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ExploreSettings = ExploreSettings(),
) -> DataFrame:
    """Write all twenty reports as CSV and return the row count read back from each.

    ``source`` is a directory of prepared layers or raw tables. Raw tables are prepared first.
    """
    return explore(
        load_or_prepare_layers(spark, source), Layers.at(spark, output), settings
    )


def explore(
    input_layers: Layers, output: Layers, settings: ExploreSettings
) -> DataFrame:
    """Run the explore stage on ``input_layers`` without modifying them."""
    inputs = input_layers.inputs_from("prepare", settings)
    tables = {
        name: input_layers.read_processed(name) for name in ("permits", "lots", "sales")
    }
    tables["panel"] = input_layers.read_panel()

    def write_single_table_report(
        name: str, table_name: str, transform: Report
    ) -> dict[str, int]:
        return {name: output.write_report(name, transform(tables[table_name])).count()}

    with output.running("explore", inputs):
        row_counts = run_concurrently(
            input_layers.spark,
            partial(_write_archetypes, tables["panel"], output, settings),
            partial(_write_correlations, tables["panel"], output),
            *[
                partial(write_single_table_report, name, *spec)
                for name, spec in SINGLE_TABLE_REPORTS.items()
            ],
        )
    summary_rows = sorted(entry for counts in row_counts for entry in counts.items())
    return create_literal_df(
        input_layers.spark, summary_rows, "report string, n_rows bigint"
    )


def _write_correlations(panel: DataFrame, output: Layers) -> dict[str, int]:
    matrix_df = output.write_report(
        "correlation_matrix", panel_reports.correlation_matrix(panel)
    )
    target_corr_df = output.write_report(
        "target_correlations", panel_reports.target_correlations(matrix_df)
    )
    return {
        "correlation_matrix": matrix_df.count(),
        "target_correlations": target_corr_df.count(),
    }


def _write_archetypes(
    panel: DataFrame, output: Layers, settings: ExploreSettings
) -> dict[str, int]:
    """Write the clustering reports. The profiles and borough mix reuse a model from the sweep."""
    vectors_df = archetypes.build_district_vectors(panel)
    models_by_k = archetypes.sweep_clusterings(vectors_df)
    clustered_df = models_by_k[settings.clusters].assign(vectors_df)

    def write_and_count(
        name: str, transform: Callable[..., DataFrame], *args
    ) -> tuple[str, int]:
        return name, output.write_report(name, transform(*args)).count()

    return dict(
        run_concurrently(
            output.spark,
            partial(
                write_and_count,
                "kmeans_sweep",
                archetypes.sweep_report,
                vectors_df,
                models_by_k,
            ),
            partial(
                write_and_count, "pca_projection", archetypes.projection, vectors_df
            ),
            partial(
                write_and_count,
                "cluster_borough_mix",
                archetypes.borough_mix,
                clustered_df,
            ),
            lambda: (
                "cluster_profiles",
                save_profiles(clustered_df, output, settings).count(),
            ),
        )
    )
