"""Tests for streaming feeds across restarts, with late, out-of-order and duplicate records."""

from datetime import date
from pathlib import Path

import pyarrow.csv as pa_csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from permitscape.jobs import streams
from permitscape.plans.transit import validate_stations
from permitscape.settings import PrepareSettings
from permitscape.sources.keyed_table import KeyedTable
from permitscape.sources.layers import Layers
from permitscape.sources.schemas import PERMITS, STATIONS
from permitscape.streaming import feeds
from tests.helpers import (
    assert_same_rows,
    day,
    page,
    make_raw_arrow_table,
    make_raw_df,
)


@pytest.fixture
def output(spark, tmp_path):
    return Layers.at(spark, str(tmp_path / "out"))


@pytest.fixture
def deliver(tmp_path):
    """Write each batch as a file, fail the stream right after merging it, then restart it."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_feed(feed, *batches):
        original_absorb = feed.absorb

        def merge_then_fail(batch_df, batch_id):
            original_absorb(batch_df, batch_id)
            raise RuntimeError("stopped")

        for i, rows in enumerate(batches):
            pq.write_table(
                make_raw_arrow_table(feed.source, rows), landing_dir / f"{i}.parquet"
            )
            feed.absorb = merge_then_fail
            with pytest.raises(StreamingQueryException, match="stopped"):
                feed.start(str(landing_dir), files_per_batch=1).awaitTermination()
            feed.absorb = original_absorb
            feed.start(str(landing_dir), files_per_batch=1).awaitTermination()
        return feed.read()

    return run_feed


def test_deduplication_keeps_earliest_valid_record_regardless_of_arrival_order(
    output, deliver
):
    null_keys = {"bin__": None, "filing_date": None}
    result_df = deliver(
        feeds.CleanPermitsFeed(output),
        [
            {"row_id": 9, "bin__": "1"},
            {"row_id": 4, "bin__": "2"},
            {"row_id": 8, **null_keys},
        ],
        [
            {"row_id": 2, "bin__": "1"},
            {"row_id": 1, "bin__": "2", "borough": ""},
            {"row_id": 3, **null_keys},
        ],
    )
    assert_same_rows(
        result_df.select("row_id", "bin").collect(), [(2, 1), (4, 2), (3, None)]
    )


def test_monthly_counts_include_late_records_and_exclude_duplicates(output, deliver):
    result_df = deliver(
        feeds.MonthlyPermitsFeed(output),
        [{"bin__": "1"}, {"bin__": None}],
        [
            {"bin__": "1.0"},
            {"bin__": "?"},
            {"filing_date": "1996-02-03"},
            {"permit_type": None},
        ],
    )
    assert_same_rows(
        result_df.collect(),
        [(date(2020, 4, 30), "NB", 2), (date(1996, 2, 29), "NB", 1)],
    )


def test_earlier_page_retracts_permit_from_district_counts(output, deliver):
    other_permit = {
        "bin__": "2",
        "filing_date": "2021-01-01",
        "issuance_date": "2021-01-04",
    }
    later = {
        "page_id": 1,
        "fetched_at": day(9),
        "body": page({"bin__": "1"}, other_permit),
    }
    earlier = {"page_id": 2, "body": page({"bin__": "1", "community_board": None})}
    # Page 3 simulates a malformed response.
    result_df = deliver(
        feeds.DistrictCountsFeed(output),
        [later],
        [earlier, later, {"page_id": 3, "body": "[{"}],
    )
    assert_same_rows(result_df.collect(), [("Brooklyn", 301, 2021, 1, 1, 0, 3.0)])
    assert pq.read_table(f"{output.root}/quarantine/streamed_permit_pages")[
        "page_id"
    ].to_pylist() == [3]


def test_lot_proximity_deduplicates_updates_and_uses_their_coordinates(
    spark, output, deliver
):
    stations_df = validate_stations(make_raw_df(spark, STATIONS, {})).passed()
    near = {"update_id": 1, "bbl": "7"}
    far = {"update_id": 2, "bbl": "7", "latitude": "40.9"}
    result_df = deliver(
        feeds.LotProximityFeed(output, stations_df, PrepareSettings()),
        [near, near],
        [far, near, {"update_id": 3, "lotarea": "0"}],
    )
    rows = result_df.select("update_id", "bbl", "within_800m_subway").collect()
    assert_same_rows(rows, [(1, 7, 1), (2, 7, 0)])


def test_csv_stream_ingests_new_files_and_reprocesses_when_row_ids_shift(
    spark, tmp_path
):
    csv_dir = tmp_path / PERMITS.name
    csv_dir.mkdir()

    def add_file_and_stream(file_name, *bins):
        arrow_table = make_raw_arrow_table(
            PERMITS, [{"bin__": bin_id} for bin_id in bins]
        ).drop_columns("row_id")
        pa_csv.write_csv(arrow_table, csv_dir / file_name)
        result_df = streams.stream_clean_permits(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        n_checkpoints = len(list(tmp_path.glob("out/streams/*/*/checkpoint")))
        return dict(result_df.select("bin", "row_id").collect()), n_checkpoints

    assert add_file_and_stream("b.csv", "7") == ({7: 1}, 1)
    assert add_file_and_stream("c.csv", "7", "8") == ({7: 1, 8: 3}, 1)
    assert add_file_and_stream("a.csv", "8") == ({7: 2, 8: 1}, 2)


def test_late_permit_updates_one_count_and_filters_lookup_to_one_day(
    spark, output, monkeypatch
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(output.root).rglob("*.parquet")
        )

    feed = feeds.MonthlyPermitsFeed(output)
    full_year_permits = [
        {"filing_date": f"2020-{month:02}-01"} for month in range(1, 13)
    ] * 5
    feed.absorb(make_raw_df(spark, PERMITS, *full_year_permits), 0)
    rows_before = count_stored_rows()
    lookup_dfs = []
    original_look_up = KeyedTable.look_up

    def spy_look_up(table, df):
        lookup_dfs.append(original_look_up(table, df))
        return lookup_dfs[-1]

    monkeypatch.setattr(KeyedTable, "look_up", spy_look_up)
    feed.absorb(
        make_raw_df(spark, PERMITS, {"bin__": "99", "filing_date": "2020-03-01"}), 1
    )
    assert count_stored_rows() == rows_before + 2
    assert feed.read().filter("n_permits != 5").collect() == [
        (date(2020, 3, 31), "NB", 6)
    ]
    assert (
        "= 2020-03-01" in lookup_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    )
