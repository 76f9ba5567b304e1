"""Helpers for building small test inputs and comparing results."""

import csv
import io
import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from permitscape.jobs import sql
from permitscape.sources import schemas
from permitscape.sources.tables import create_literal_df

RAW_TABLES = (
    *schemas.SOURCE_TABLES,
    schemas.PERMIT_PAGES,
    schemas.SALE_FILES,
    schemas.LOT_UPDATES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Synthetic records that pass every cleaning rule. Tests override only the fields they exercise.
_DEFAULT_LOT = {
    "borough": "BK",
    "block": "1",
    "lot": "1",
    "cd": "301",
    "landuse": "1",
    "lotarea": "2000",
    "bldgarea": "3000",
    "numfloors": "2",
    "yearbuilt": "1950",
    "assesstot": "100000",
    "latitude": "40.7",
    "longitude": "-73.95",
}
_DEFAULTS = {
    "building_permits": {
        "borough": "BROOKLYN",
        "block": "00001",
        "lot": "00001",
        "community_board": "301",
        "filing_date": "2020-04-06 ",
        "issuance_date": "2020-04-15 ",
        "permit_type": "NB",
    },
    "tax_lots": _DEFAULT_LOT,
    "lot_updates": _DEFAULT_LOT,
    "subway_stations": {
        "stop_name": "Elm Sq",
        "gtfs_latitude": "40.7",
        "gtfs_longitude": "-73.951",
    },
    "property_sales": {
        "borough": "3",
        "neighborhood": "ELM WHARF",
        "block": "1",
        "lot": "1",
        "gross_square_feet": "1000",
        "sale_price": "500000",
        "sale_date": "2020-05-01T00:00:00.000",
    },
}


def day(day_of_month):
    """Return a UTC timestamp for the given day of January 2025."""
    return datetime(2025, 1, day_of_month, tzinfo=UTC)


def page(*overrides):
    """Build the JSON body of a page of permits from per-record overrides."""
    return json.dumps(
        [_DEFAULTS["building_permits"] | override for override in overrides]
    )


def read_sale_file_rows(source_dir):
    """Return the valid records in a directory's sale files, parsed with Python's CSV reader."""
    files = pq.read_table(f"{source_dir}/sale_files.parquet").to_pylist()
    rows = []
    for file_id, body in {
        file["file_id"]: file["body"] or "" for file in files
    }.items():
        lines = io.StringIO(body.removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        valid_records = [
            dict(zip(header, record))
            for record in records
            if len(record) <= len(header)
        ]
        rows += [
            (file_id, *(row.get(name) or None for name in schemas.SALES.fields))
            for row in valid_records
        ]
    return rows


def make_raw_arrow_table(table, overrides):
    """Build a raw Arrow table from per-row overrides. IDs are sequential from 1 by default."""
    records = [
        {"bin__": str(row_id), "bbl": str(row_id)}
        | {
            name: row_id if dtype == "bigint" else day(1)
            for name, dtype in table.identifiers.items()
        }
        | _DEFAULTS.get(table.name, {})
        | override
        for row_id, override in enumerate(overrides, 1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_raw_df(spark, table, *overrides):
    """Build a raw DataFrame from per-row overrides."""
    return spark.createDataFrame(make_raw_arrow_table(table, overrides))


def write_source(source_dir: Path, **overrides) -> str:
    """Write all raw tables to a directory and return its path. Tables without overrides are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES:
        arrow_table = make_raw_arrow_table(table, overrides.get(table.name, []))
        pq.write_table(arrow_table, source_dir / f"{table.name}.parquet")
    return str(source_dir)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples."""
    return create_literal_df(spark, rows, schema)


def column(df, name, order_by=None):
    """Collect one column as a list, optionally ordered by another column."""
    return [row[name] for row in (df.orderBy(order_by) if order_by else df).collect()]


def connect_duckdb(source_dir):
    """Open an in-memory DuckDB connection with a view of each raw table in ``source_dir``."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.read_parquet(f"{source_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing doubles within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            pairs = zip(actual_row, expected_row, strict=True)
            assert all(
                _is_close(a, b, tolerance) for a, b in pairs
            ), f"{actual_row} != {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table, tolerance=1e-9):
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        zip(*table.to_pydict().values()) for table in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows, tolerance)


def assert_matches_sql(name, result: pa.Table, connection):
    """Assert that a job's result matches the reference SQL query of the same name."""
    # Projected coordinates are differences of lengths near 2.4e7 feet, where double precision is
    # only about a nanometre. That rounding error shows in the distance between lots a metre apart.
    tolerance = 1e-8 if name == "nearest_vacant_lot" else 1e-9
    assert_same_table(
        result, connection.sql(sql.build_query(name)).to_arrow_table(), tolerance
    )


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
