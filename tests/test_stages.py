"""Tests for pipeline stages: their outputs, resuming runs, and refreshing saved layers."""

import logging

import pandas as pd
import pyarrow as pa
import pytest

from permitscape.cli import main
from permitscape.jobs import prepare, sql
from permitscape.jobs.deliveries import merge_permit_pages, refresh_panel
from permitscape.jobs.explore import explore_reports
from permitscape.jobs.extract import extract_lots, extract_permits
from permitscape.jobs.publish import publish_csv_layers
from permitscape.jobs.stages import run_all_stages, run_stages
from permitscape.operators.cleaning import InvalidValuesError
from permitscape.settings import ExtractSettings, PrepareSettings
from permitscape.sources.layers import Layers, StageNotFinishedError
from permitscape.sources.panels import read_panel
from permitscape.sources.raw import read_raw
from permitscape.sources.schemas import SALES
from permitscape.sources.tables import read_csv
from tests.helpers import (
    assert_same_table,
    column,
    page,
    write_source,
)


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


def crash_before_panel_write(monkeypatch, run_job):
    def raise_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Layers, "write_panel", raise_crash)
        run_job()


def replace_tables(connection, **queries):
    """Replace each named raw table with a view of its query's result."""
    results = {
        name: connection.sql(query).to_arrow_table() for name, query in queries.items()
    }
    for name, arrow_table in results.items():
        connection.from_arrow(arrow_table).create_view(name)


def test_extract_refuses_to_overwrite_source(spark, tmp_path):
    write_source(tmp_path / "raw", tax_lots=[{}])
    with pytest.raises(ValueError, match="overwrite the source"):
        extract_lots(spark, f"file:{tmp_path}/raw/", str(tmp_path))


def test_strict_mode_writes_nothing_on_invalid_values(spark, source, tmp_path):
    with pytest.raises(InvalidValuesError):
        prepare.prepare_layers(
            spark, source, str(tmp_path), PrepareSettings(strict=True)
        )
    assert list(tmp_path.iterdir()) == []


def test_merge_permit_pages_applies_extract_filters(spark, tmp_path):
    records = [{"bin__": "2"}, {"filing_date": "2014-12-31"}, {"permit_type": "DM"}]
    pages = [{"body": page(*records)}]
    permits = [{"bin__": "1"}, {"bin__": "9", "permit_type": "DM"}]
    source = write_source(tmp_path / "in", building_permits=permits, permit_pages=pages)
    layers = Layers.at(spark, str(tmp_path / "out"))
    run_stages(source, layers, ["collect", "prepare"])
    assert column(merge_permit_pages(spark, source, layers.root), "bin", "bin") == [
        1,
        2,
    ]


def test_stage_reruns_after_single_job_overwrites_its_output(spark, tmp_path):
    source = write_source(tmp_path / "in", building_permits=[{}] * 5)
    layers = Layers.at(spark, str(tmp_path / "out"))
    stages = ["collect", "prepare"]
    run_stages(source, layers, ["collect"])
    extract_permits(spark, source, layers.root, ExtractSettings(permit_limit=2))
    assert run_stages(source, layers, stages) == stages
    assert column(layers.read_panel(), "total_permits") == [5]

    prepare.clean_stations(spark, source, layers.root)
    with pytest.raises(StageNotFinishedError):
        explore_reports(spark, layers.root)
    assert run_stages(source, layers, stages) == ["prepare"]


def test_refresh_reuses_saved_settings_and_persists_overrides(spark, tmp_path):
    source = write_source(tmp_path / "in", building_permits=[{}], tax_lots=[{}])
    layers = Layers.at(spark, str(tmp_path / "out"))
    prepare.prepare_layers(spark, source, layers.root, PrepareSettings(as_of_year=2100))
    assert column(refresh_panel(spark, source, layers.root), "avg_building_age") == [
        150
    ]
    main(
        ["refresh", "--source", source, "--output", layers.root, "--radius-m", "5"],
        spark,
    )
    assert prepare.load_prepare_settings(layers) == PrepareSettings(
        as_of_year=2100, radius_m=5
    )


def test_prepare_logs_dropped_capped_and_unmatched_counts(spark, tmp_path, caplog):
    source = write_source(
        tmp_path,
        building_permits=[
            {"bin__": "1"},
            {"bin__": "1"},
            {"borough": ""},
            {"filing_date": "soon"},
        ],
        tax_lots=[{"landuse": "11"}, {"assesstot": "200000"}, {"lotarea": "0"}],
        subway_stations=[{}, {"gtfs_latitude": None}],
        property_sales=[{}, {"sale_price": "1"}, {"borough": "6"}],
    )
    with caplog.at_level(logging.INFO, "permitscape"):
        prepare.prepare_layers(spark, source)
        prepare.transit_proximity(spark, source)
    assert {
        "permits: null dates: 1 filing, 0 issuance",
        "permits: rule borough dropped 1 of 4 rows",
        "permits: rule duplicates dropped 1 of 3 rows",
        "lots: rule lot_area dropped 1 of 3 rows",
        "lots: 1 values of assesstot capped at 199000.0",
        "lots: is_vacant on 1 of 2 rows (50.0%)",
        "lots: within_800m_subway on 2 of 2 rows (100.0%)",
        "stations: rule coordinates dropped 1 of 2 rows",
        "sales: rule market_price dropped 1 of 3 rows",
        "sales: rule borough dropped 1 of 2 rows",
        "panel: high_development on 1 of 1 rows (100.0%)",
    } <= set(caplog.messages)
    [warning] = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert (
        "permit_growth_yoy 1" in warning and "borough_price_appreciation 1" in warning
    )


def test_clean_permits_scans_raw_input_once_for_write_and_counts(
    spark, tmp_path, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def read_raw_and_count(*args):
        raw_df = read_raw(*args)
        return raw_df.mapInArrow(count_rows, raw_df.schema)

    monkeypatch.setattr(prepare, "read_raw", read_raw_and_count)
    clean_df = prepare.clean_permits(
        spark, write_source(tmp_path, building_permits=[{}] * 3)
    )
    assert rows_scanned.value == 3 and clean_df.sparkSession is spark


def test_explore_returns_row_count_per_report(spark, layers, tmp_path):
    counts = dict(explore_reports(spark, layers.root, str(tmp_path)).collect())
    assert (
        len(counts) == 20
        and counts["cluster_profiles"] == 40
        and counts["kmeans_sweep"] == 7
    )
    for name, n_rows in counts.items():
        part_files = tmp_path.glob(f"reports/{name}/*.csv")
        assert sum(len(pd.read_csv(path)) for path in part_files) == n_rows


def test_published_panel_round_trips_through_csv(spark, layers, tmp_path):
    publish_csv_layers(spark, layers.root, str(tmp_path))
    assert len(list(tmp_path.glob("csv/*"))) == 7
    published_df = read_panel(spark, f"{tmp_path}/csv/build_panel")
    assert_same_table(
        published_df.toArrow(), layers.read_panel().toArrow(), tolerance=0
    )


def test_cli_passes_settings_and_reruns_stage_when_they_change(spark, tmp_path):
    permits = [{"filing_date": f"{year}-06-01"} for year in (2014, 2021, 2016)]
    source = write_source(
        tmp_path / "in",
        building_permits=permits,
        tax_lots=[{}] * 3,
        subway_stations=[{}] * 3,
    )
    command = [
        "run",
        "--stage",
        "collect",
        "--source",
        source,
        "--output",
        str(tmp_path),
    ]

    def read_raw_column(table, col_name):
        return column(read_csv(spark, f"{tmp_path}/raw/{table}"), col_name, col_name)

    main(command, spark)
    assert read_raw_column("building_permits", "row_id") == ["2", "3"]
    main(
        [*command, "--permit-limit", "1", "--lot-limit", "2", "--station-limit", "2"],
        spark,
    )
    assert read_raw_column("building_permits", "row_id") == ["2"]
    assert (
        read_raw_column("tax_lots", "row_id")
        == read_raw_column("subway_stations", "row_rank")
        == ["1", "2"]
    )


def test_cli_lists_and_runs_single_jobs(spark, source, tmp_path, capsys):
    main(["list"])
    assert "nearest_vacant_lot" in capsys.readouterr().out
    main(["job", "top_land_uses", "--source", source, "--csv", str(tmp_path)], spark)
    assert "One/Two Family" in capsys.readouterr().out
    assert list(tmp_path.glob("top_land_uses/*.csv"))
    with pytest.raises(SystemExit, match="no setting seed"):
        main(["job", "clean_lots", "--source", source, "--seed", "1"], spark)
