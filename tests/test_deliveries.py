"""Tests for parsing and merging deliveries. The malformed payloads here are synthetic."""

import csv
import io
import random

import pyarrow.parquet as pq

from permitscape.jobs import deliveries
from permitscape.sources.deliveries import parse_permit_pages, parse_sale_files
from permitscape.sources.schemas import PERMIT_PAGES, SALE_FILES, SALES
from tests.helpers import (
    assert_same_rows,
    column,
    day,
    page,
    make_raw_df,
    read_sale_file_rows,
    write_source,
)


def parse_page_bodies(spark, *bodies):
    return parse_permit_pages(
        make_raw_df(spark, PERMIT_PAGES, *({"body": body} for body in bodies))
    )


def parse_file_bodies(spark, *bodies):
    return parse_sale_files(
        make_raw_df(spark, SALE_FILES, *({"body": body} for body in bodies))
    )


def test_page_must_be_valid_json_array_of_objects(spark):
    record = '{"lot": "1"}'
    malformed = [
        None,
        "",
        "null",
        "<html>",
        record,
        f"[{record}",
        f"[{record},",
        f"[{record},]",
    ]
    malformed += [
        f"[{record}] x",
        f"[{record}],[{record}]",
        f"[{record}],[{record}]]",
        f"[[{record}]]",
    ]
    malformed += [
        f"[{record}, null]",
        f"[{record}, 1]",
        "[{'lot': '1'}]",
        '[{"lot": NaN}]',
    ]
    malformed += [
        '[{"lot": 01}]',
        '[{"lot": "a\nb"}]',
        '[{"other": [1,}]',
        f'[{record}, ""]',
    ]
    pages = parse_page_bodies(spark, *malformed, "[]", f" \n[{record}]\n")
    assert column(pages.rejected, "body", "page_id") == malformed
    assert column(pages.records, "page_id") == [len(malformed) + 2]


def test_page_values_are_preserved_as_strings(spark):
    body = r"""[
        {"lot": " a\"é\n", "Block": "wrong case", "note": {"block": "nested", "lot": 1.5}},
        {"block" : 3000000001.0, "lot": 1e3}, {"block": true, "lot": [1,"x"]},
        {"block": "", "lot": null}, {"lot": "\"block\": 5"}, {}
    ]"""
    records_df = parse_page_bodies(spark, body).records.select(
        "record_no", "block", "lot"
    )
    expected = [
        (None, ' a"é\n'),
        ("3000000001.0", "1e3"),
        ("true", '[1,"x"]'),
        (None, None),
    ]
    expected += [(None, '"block": 5'), (None, None)]
    assert_same_rows(
        records_df.collect(), [(n, *row) for n, row in enumerate(expected, 1)]
    )


def test_non_string_values_preserve_raw_json_text(spark):
    values = ['{"lot":5}', "[1.50, 3000000001.0]", "-0.10E+2", "false", "[]", "[null]"]
    values += ['{ "a]" :\n\t["\\"}\\u00e9\\\\", {"lot": true}] }']
    bodies = [
        f'[{{"lot" : {value} , "block": "b"}}, {{"lot": null}}]' for value in values
    ]
    records_df = parse_page_bodies(
        spark, *bodies, r'[{"l\u006ft":3000000001.0, "block": "b"}]'
    ).records
    assert column(records_df.filter("block = 'b'"), "lot", "page_id") == [
        *values,
        "3000000001.0",
    ]
    assert column(records_df.filter("record_no = 2"), "lot") == [None] * len(values)


def test_sale_columns_are_mapped_by_per_file_header(spark):
    files = parse_file_bodies(
        spark,
        '﻿"lot",extra,block,lot\r\n1,x,2,9\r\n\r\n3\r\n"",, 4 \r\n1,2,3,4,5\r\n',
        '\n\nblock,lot\n"a,""b""\r\nc",d\\\n5" pipe,e\rf\n7,"never closed\n8,9\n',
        None,
        "",
        "block,lot\n",
    )
    expected = [(1, "2", "1"), (1, None, "3"), (1, " 4 ", None)]
    expected += [(2, 'a,"b"\r\nc', "d\\"), (2, '5" pipe', "e\rf")]
    assert_same_rows(
        files.records.select("file_id", "block", "lot").collect(), expected
    )
    assert column(files.rejected, "record", "file_id") == [
        "1,2,3,4,5",
        '7,"never closed\n8,9\n',
    ]


def test_sale_files_round_trip_csv_writer_output(spark):
    rng = random.Random(4)
    bodies, expected = [], []
    for file_id in range(1, 60):
        header = rng.sample(list(SALES.fields), rng.randint(2, 15))
        rows = [
            ["".join(rng.choices('ab ,"\\\n\r庭', k=rng.randint(0, 5))) for _ in header]
            for _ in range(rng.randint(0, 12))
        ]
        if file_id == 1:
            rows.append(['long "note",\n' * 20_000] * len(header))
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows([header, *rows])
        bodies.append(buffer.getvalue())
        row_dicts = [dict(zip(header, row)) for row in rows]
        expected += [
            (file_id, *(row.get(name) or None for name in SALES.fields))
            for row in row_dicts
        ]
    records_df = parse_file_bodies(spark, *bodies).records
    assert_same_rows(records_df.select("file_id", *SALES.fields).collect(), expected)


def test_ingested_sale_files_match_python_csv_reader(spark, source):
    assert_same_rows(
        deliveries.ingest_sale_files(spark, source).collect(),
        read_sale_file_rows(source),
    )


def test_merge_permit_pages_keeps_first_duplicate_and_is_idempotent(spark, tmp_path):
    pages = [
        {"page_id": 1, "fetched_at": day(9), "body": page({"bin__": "2", "lot": "91"})},
        {
            "page_id": 2,
            "body": page({"bin__": "1", "lot": "92"}, {"bin__": "2", "lot": "93"}),
        },
        {"page_id": 3, "body": "<html>"},
    ]
    source = write_source(
        tmp_path / "in", building_permits=[{"bin__": "1"}], permit_pages=pages * 2
    )
    for _ in range(2):
        merged_df = deliveries.merge_permit_pages(spark, source, str(tmp_path / "out"))
        rows = merged_df.select("origin", "origin_id", "record_no", "lot").collect()
        assert_same_rows(rows, [("table", 1, 0, 1), ("page", 2, 2, 93)])
    assert pq.read_table(tmp_path / "out/quarantine/permit_pages")[
        "page_id"
    ].to_pylist() == [3]


def test_upsert_does_not_overwrite_newer_release_with_older(spark, tmp_path):
    lots = [
        {"bbl": "1"},
        {"bbl": "2", "cd": "first"},
        {"bbl": "2.00", "cd": "repeat"},
        {"bbl": "?"},
    ]
    newer_updates = [{"update_id": 5, "released_at": day(20), "bbl": "1", "cd": ""}]
    older_updates = [
        {"update_id": 9, "released_at": day(2), "bbl": "1", "cd": "stale"},
        {"update_id": 10, "released_at": day(2), "bbl": "3", "cd": "early"},
        {"update_id": 11, "released_at": day(2), "bbl": "3", "cd": "new"},
    ]
    for name, updates in {"first": newer_updates, "second": older_updates}.items():
        source = write_source(tmp_path / name, tax_lots=lots, lot_updates=updates)
        upserted_df = deliveries.upsert_lot_updates(
            spark, source, str(tmp_path / "out")
        )
    expected = [(1, 5, None), (2, None, "first"), (3, 11, "new")]
    assert_same_rows(upserted_df.select("bbl", "update_id", "cd").collect(), expected)
    assert pq.read_table(tmp_path / "out/quarantine/tax_lots")["bbl"].to_pylist() == [
        "?"
    ]


def test_quarantine_accumulates_rejects_across_deliveries_without_duplicates(
    spark, tmp_path
):
    for delivery_id in (1, 2, 1):
        source = write_source(
            tmp_path / str(delivery_id),
            permit_pages=[{"page_id": delivery_id, "body": "<html>"}],
            sale_files=[{"file_id": delivery_id, "body": "lot\n1,2"}],
            lot_updates=[{"update_id": delivery_id, "bbl": "?"}] * 2,
        )
        for job in ("merge_permit_pages", "ingest_sale_files", "upsert_lot_updates"):
            getattr(deliveries, job)(spark, source, str(tmp_path / "out"))
    id_cols = {
        "permit_pages": "page_id",
        "sale_files": "file_id",
        "lot_updates": "update_id",
    }
    for table, id_col in id_cols.items():
        rejected = pq.read_table(tmp_path / "out/quarantine" / table)
        assert sorted(rejected[id_col].to_pylist()) == [1, 2]
