"""Synthetic documents and assertion helpers for the corpus operator tests."""

import random
import re
from collections import Counter

import duckdb
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ ö".split()


def prose(seed, n_words=120):
    """Generate synthetic sentences. Texts from different seeds share no five-word shingle."""
    rng = random.Random(seed)

    def random_word():
        stem = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return stem + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]

    return "".join(random_word() for _ in range(n_words)).strip()


def replace_words(text, *positions):
    """Replace the words at ``positions`` in ``text`` with tokens unique to this edit."""
    tag = "x".join(map(str, positions))
    return " ".join(
        f"edit{tag}at{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls in every column, empty, blank and very long texts, ties, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web", 1),
    (1, prose(1), "en", "web", 1),
    (2, prose(1), None, "books", None),
    (3, None, "en", "web", 0),
    (4, "", "en", None, 0),
    (5, " \t\r\n\x0b\x0c", "en", None, 6),
    (6, prose(6), "de", None, 1),
    (6, prose(7), "de", "books", 1),
    (None, prose(8), "fr", "web", 1),
    (None, None, None, None, None),
    (-9, "Ünï cödé 😀 İ ΟΔΟΣ é \x00 it's", "el", "Web", 1),
    (2**40, prose(10, 30_000), "en", "books", 1),
]


def documents(spark, texts, source="web"):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_documents(spark, *extra_columns):
    """Build the edge-case DataFrame, adding ``extra_columns`` to test for name collisions."""
    return make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in extra_columns}
    )


def make_empty_documents(spark):
    return make_df(spark, DOCUMENTS_SCHEMA, [])


def assert_preserves_edge_case_rows(rows, *passthrough_columns):
    """Assert that each edge-case row keeps its count and ``passthrough_columns`` are unchanged."""
    assert Counter(tuple(row[:5]) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {row[name] for row in rows for name in passthrough_columns} <= {"mine"}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def query_duckdb(query, source_dir):
    """Run a DuckDB query over the documents and labels in ``source_dir`` and return all rows."""
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
        )
    return connection.sql(query).fetchall()
