"""Tests for reading raw tables in each format, CSV round trips and KeyedTable merges."""

import gzip
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from permitscape.sources.keyed_table import MAX_DATA_FOLDERS, KeyedTable
from permitscape.sources.raw import SINGLE_LINE_CSV_KEY, MissingColumnsError, read_raw
from permitscape.sources.schemas import PERMITS, STATIONS
from permitscape.sources.tables import write_csv
from tests.helpers import assert_same_rows, column, make_df


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Build random strings from characters that CSV writers and readers tend to corrupt.
    tokens = [
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "0",
        "a",
        "é",
        "庭",
        "🏗",
        "null",
    ]
    tokens += ["\x00", "\ufeff", "\u2028", '""']
    rng = random.Random(3)

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 4))) or None

    rows = [(random_text(), random_text(), random_text()) for _ in range(3000)] + [
        ("x" * 100_000, None, None)
    ]
    df = make_df(spark, "a string, b string, c string", rows)
    assert_same_rows(write_csv(df, str(tmp_path / "out")).collect(), rows)


def test_empty_csv_output_includes_header(spark, tmp_path):
    write_csv(make_df(spark, STATIONS.schema, []), str(tmp_path / STATIONS.name))
    assert read_raw(spark, str(tmp_path), STATIONS).count() == 0


def test_csv_columns_are_resolved_by_name_and_row_ids_follow_file_order(
    spark, tmp_path
):
    columns = [name for name in reversed(PERMITS.fields) if name != "permit_subtype"]
    folder = tmp_path / PERMITS.name
    folder.mkdir()
    for file_name, boroughs in {
        "a.csv": ["1st"],
        "b.csv": ["2nd", "3rd", "4th"],
    }.items():
        lines = [
            ",".join(["extra", *columns]),
            *("007," * len(columns) + name for name in boroughs),
        ]
        (folder / file_name).write_bytes("\r\n".join(lines).encode())
    raw_df = read_raw(spark, str(tmp_path), PERMITS)
    assert dict(raw_df.dtypes) == PERMITS.types
    expected = [
        (n, name, "007", None) for n, name in enumerate(["1st", "2nd", "3rd", "4th"], 1)
    ]
    assert_same_rows(
        raw_df.select("row_id", "borough", "block", "permit_subtype").collect(),
        expected,
    )


@pytest.mark.parametrize("suffix", ["json", "jsonl"])
def test_missing_json_keys_are_read_as_null(spark, tmp_path, suffix):
    records = [dict.fromkeys(STATIONS.fields, "x"), {"gtfs_latitude": 40.5}]
    text = (
        json.dumps(records, indent=2)
        if suffix == "json"
        else "\n".join(map(json.dumps, records))
    )
    (tmp_path / f"{STATIONS.name}.{suffix}").write_text(text)
    expected = [("x",) * 5, (None, None, None, "40.5", None)]
    assert_same_rows(read_raw(spark, str(tmp_path), STATIONS).collect(), expected)


def test_missing_tables_and_columns_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=STATIONS.name):
        read_raw(spark, str(tmp_path), STATIONS)
    (tmp_path / f"{STATIONS.name}.csv").touch()
    with pytest.raises(MissingColumnsError, match="no header"):
        read_raw(spark, str(tmp_path), STATIONS)
    (tmp_path / f"{STATIONS.name}.csv").write_text("stop_name,line,borough\n")
    with pytest.raises(MissingColumnsError, match="gtfs_latitude, gtfs_longitude"):
        read_raw(spark, str(tmp_path), STATIONS)


def test_reads_csv_files_with_different_column_orders(spark, tmp_path):
    folder = tmp_path / PERMITS.name
    folder.mkdir()
    (folder / "empty.csv").touch()
    for file_number in range(1, 5):
        columns = random.Random(file_number % 2).sample(
            list(PERMITS.fields), len(PERMITS.fields)
        )
        csv_bytes = f"\n{','.join(columns)}\n{','.join(f'{name}{file_number}' for name in columns)}\n".encode()
        suffix, content = (
            (".gz", gzip.compress(csv_bytes)) if file_number == 3 else ("", csv_bytes)
        )
        (folder / f"{file_number}.csv{suffix}").write_bytes(content)
    result_df = read_raw(spark, str(tmp_path), PERMITS).select("row_id", "block", "lot")
    assert_same_rows(
        result_df.collect(), [(n, f"block{n}", f"lot{n}") for n in range(1, 5)]
    )


def test_single_line_csv_is_split_across_partitions(spark, tmp_path, configure):
    (tmp_path / STATIONS.name).mkdir()
    lines = [",".join(STATIONS.fields), *(f'"stop, {n}",A,M,1,2' for n in range(3000))]
    (tmp_path / STATIONS.name / "all.csv").write_text("\n".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": "16k"})

    def read_partition_ids():
        stations_df = read_raw(spark, str(tmp_path), STATIONS)
        return dict(stations_df.select("stop_name", spark_partition_id()).collect())

    unsplit = read_partition_ids()
    configure({SINGLE_LINE_CSV_KEY: f"other,{STATIONS.name}"})
    split = read_partition_ids()
    assert split.keys() == unsplit.keys() and len(unsplit) == 3000
    assert len(set(unsplit.values())) == 1 < len(set(split.values()))


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *rows: make_df(spark, "key int, version int", rows)

    @pytest.fixture
    def new_table(self, spark, tmp_path):
        return lambda **options: KeyedTable(
            spark, str(tmp_path / "t"), ["key"], **options
        )

    @pytest.fixture
    def table(self, new_table, rows):
        table = new_table(order=["version"], descending=True)
        table.merge(rows((1, 5), (2, 5), (3, 5), (None, 5)))
        return table

    def test_merge_without_order_is_insert_only(self, table, new_table, rows):
        for _ in range(2):
            new_table().merge(rows((1, 9), (None, 9), (4, 0)))
        assert_same_rows(
            new_table().read().collect(), [(1, 5), (2, 5), (3, 5), (None, 5), (4, 0)]
        )

    def test_merge_keeps_first_row_per_key_in_sort_order(self, table, rows):
        for _ in range(2):
            table.merge(rows((1, 6), (2, 4), (4, 1), (None, 7)))
        assert_same_rows(
            table.read().collect(), [(1, 6), (2, 5), (3, 5), (None, 7), (4, 1)]
        )
        matched_df = table.look_up(rows((None, 0), (2, 0), (8, 0)))
        assert_same_rows(matched_df.collect(), [(None, 7), (2, 5)])

    def test_small_merges_are_compacted_without_rewriting_base_files(
        self, spark, new_table, rows
    ):
        table = new_table(order=["version"], descending=True)
        table.merge(spark.range(100_000).selectExpr("int(id) AS key", "0 AS version"))
        base_files = set(table.read().inputFiles())
        for version in range(1, 3 * MAX_DATA_FOLDERS):
            table.merge(rows((version % 2, version)))
            assert len(list(Path(table.path).glob("[!_]*"))) <= MAX_DATA_FOLDERS + 2
        assert base_files < set(table.read().inputFiles())
        assert_same_rows(
            table.read().filter("version > 0").collect(), [(0, 22), (1, 23)]
        )
        part_files = Path(table.path).glob("*/*.parquet")
        stored_row_count = sum(pq.read_metadata(path).num_rows for path in part_files)
        assert table.read().count() == 100_000 and stored_row_count < 100_020

    def test_merge_preserves_folders_from_previous_runs(self, table, new_table, rows):
        existing_folders = set(Path(table.path).iterdir())
        reopened_table = new_table()
        for key in range(MAX_DATA_FOLDERS + 2):
            reopened_table.merge(rows((key, 0)))
        assert all(folder.exists() for folder in existing_folders)

    def test_failed_write_leaves_table_unchanged(self, table, rows):
        failing_df = (
            rows((7, 1), (8, 0))
            .repartition(2)
            .selectExpr("key", "int(1 / version) AS version")
        )
        with pytest.raises(PySparkException):
            table.merge(failing_df)
        (Path(table.path) / "_journal" / "stopped.draft").write_text('{"sch')
        assert column(table.read(), "key", "key") == [None, 1, 2, 3]
