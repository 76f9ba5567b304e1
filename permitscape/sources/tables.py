"""Read and write Parquet tables and CSV folders."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from permitscape.runtime.files import read_first_line

_PART_FILE_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})[^/]*$")

# RFC 4180 quoting. Spark's defaults would escape with backslashes, trim values when writing and
# drop quoted NUL characters when reading.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size, because a multiline CSV file is not splittable and is read by a single task.
_MAX_ROWS_PER_CSV_FILE = 250_000


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, as strings unless a schema is given.

    Quoted values may contain line breaks, so each file is read by a single task. Set
    ``single_line`` if no record spans multiple lines to let Spark split large files across tasks.
    """
    options = {**_CSV_DIALECT, "multiLine": not single_line, "enforceSchema": False}
    return spark.read.csv(path, schema, **options)


def group_files_by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group CSV files by header line, skipping empty files.

    Part files from the same Spark write share a header, so only one of them is opened.
    """
    paths_by_write = defaultdict(list)
    for path in paths:
        paths_by_write[_PART_FILE_PATTERN.sub(r"\1", path)].append(path)
    paths_by_header = defaultdict(list)
    for part_files in paths_by_write.values():
        paths_by_header[read_first_line(spark, part_files[0])] += part_files
    return [part_files for header, part_files in paths_by_header.items() if header]


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV folder at ``path`` and read it back."""
    writer = df.write.option("maxRecordsPerFile", _MAX_ROWS_PER_CSV_FILE)
    writer.csv(path, mode="overwrite", **_CSV_DIALECT)
    return read_csv(df.sparkSession, path, df.schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
