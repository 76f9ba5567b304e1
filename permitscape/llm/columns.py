"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    split,
    transform,
)

from permitscape.functions.arrays import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def extract_words(text: Column) -> Column:
    """Extract the words of ``text``, delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of ``pattern``."""
    return regexp_count(text, lit(pattern)).cast("long")


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract a substring for each (start, end) struct of code point offsets, end exclusive."""
    return let(
        split(text, ""),
        lambda characters: transform(
            spans,
            lambda span: array_join(
                F.slice(characters, span["start"] + 1, span["end"] - span["start"]), ""
            ),
        ),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_replaced_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Append ``columns``, replacing all same-named columns, including duplicates left by a join."""
    renames = {unique_column_name(df, name): name for name in columns}
    extended_df = df.withColumns(
        {temp_name: columns[name] for temp_name, name in renames.items()}
    )
    return extended_df.drop(*columns).withColumnsRenamed(renames)
