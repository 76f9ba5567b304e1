"""Locate raw tables in a folder and read their columns by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from permitscape.functions.parsing import PARSERS, read_text
from permitscape.operators.ranking import with_rank
from permitscape.operators.relational import union_all
from permitscape.runtime import files
from permitscape.sources.schemas import RawTable
from permitscape.sources.tables import read_csv, group_files_by_header

FORMATS = ("parquet", "csv", "json", "jsonl")

# Config key for a comma-separated list of raw tables whose CSV values contain no line breaks.
# Spark can split their files across tasks.
SINGLE_LINE_CSV_KEY = "spark.permitscape.singleLineCsv"

_FILE_POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_block": "_metadata.file_block_start",
    "_record": "monotonically_increasing_id()",
}
_MIN_BYTES_PER_TASK = 256 * 1024
_SPLITTABLE_PARQUET_BYTES = 32 * 1024 * 1024


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing required columns."""


def locate_table(spark: SparkSession, folder: str, table: RawTable) -> tuple[str, str]:
    """Return the path and format of a table stored as ``<name>.<format>`` or under ``<name>/``."""
    stem = f"{folder}/{table.name}"
    for file_format in FORMATS:
        if files.exists(spark, f"{stem}.{file_format}"):
            return f"{stem}.{file_format}", file_format
        if files.exists(spark, f"{stem}/*.{file_format}"):
            return stem, file_format
    raise FileNotFoundError(
        f"{folder} holds no {table.name} table ({', '.join(FORMATS)})"
    )


def source_fingerprint(spark: SparkSession, folder: str, table: RawTable) -> str:
    """Return a fingerprint of a raw table's files for change detection."""
    return files.fingerprint(spark, locate_table(spark, folder, table)[0])


def read_raw(spark: SparkSession, folder: str, table: RawTable) -> DataFrame:
    """Read the declared columns of a raw table, leaving string values unparsed.

    Column order may differ between CSV files, and missing optional columns are filled with nulls.
    A missing ``row_id`` is generated from file name and record order, because deduplication keeps
    the first occurrence of a record.
    """
    path, file_format = locate_table(spark, folder, table)
    paths = (
        sorted(files.list_data_files(spark, path)) if file_format == "csv" else [path]
    )
    raw_df = read_files(spark, paths, file_format, table)
    if raw_df is None:
        raise MissingColumnsError(f"{path} has no header")
    return _repartition_single_file(raw_df, table, path, file_format)


def read_files(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    table: RawTable,
    first_row_id: int = 1,
) -> DataFrame | None:
    """Read the given files like ``read_raw``, or return ``None`` if they are all empty.

    Generated row IDs start at ``first_row_id``.
    """
    dfs = _scan(spark, paths, file_format, table)
    for df in dfs:
        if missing_cols := table.types.keys() - {
            *df.columns,
            *table.optional,
            "row_id",
        }:
            file_path = df.inputFiles()[0]
            raise MissingColumnsError(
                f"{file_path} lacks the columns {', '.join(sorted(missing_cols))}"
            )
    if not dfs:
        return None
    if not _needs_generated_row_ids(dfs, table):
        return union_all(df.selectExpr(*_schema_cast_exprs(df, table)) for df in dfs)
    position_exprs = [
        f"{expr} AS {name}" for name, expr in _FILE_POSITION_COLUMNS.items()
    ]
    union_df = union_all(
        df.selectExpr(*_schema_cast_exprs(df, table), *position_exprs) for df in dfs
    )
    ranked_df = with_rank(union_df, list(_FILE_POSITION_COLUMNS), name="row_id")
    return ranked_df.withColumn("row_id", col("row_id") + (first_row_id - 1)).select(
        *table.types
    )


def has_stable_row_ids(
    spark: SparkSession, paths: list[str], file_format: str, table: RawTable
) -> bool:
    """Return whether the row IDs in these files are independent of file order."""
    return not _needs_generated_row_ids(_scan(spark, paths, file_format, table), table)


def parse_fields(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Parse each of the table's fields present in ``raw_df`` as its declared logical type."""
    return raw_df.withColumns(
        {
            name: PARSERS[field_type](name)
            for name, field_type in table.fields.items()
            if name in raw_df.columns
        }
    )


def blanks_to_null(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Replace empty strings with null, leaving all other values unchanged."""
    return raw_df.withColumns({name: read_text(name) for name in table.fields})


def _scan(
    spark: SparkSession, paths: list[str], file_format: str, table: RawTable
) -> list[DataFrame]:
    """Return one DataFrame per distinct CSV header, or a single DataFrame for other formats."""
    if file_format == "parquet":
        return [spark.read.parquet(*paths)]
    if file_format == "csv":
        single_line = table.name in spark.conf.get(SINGLE_LINE_CSV_KEY, "").split(",")
        groups = group_files_by_header(spark, paths)
        return [read_csv(spark, group, single_line=single_line) for group in groups]
    multi_line = file_format == "json"
    return [
        spark.read.json(
            paths, multiLine=multi_line, primitivesAsString=True, mode="FAILFAST"
        )
    ]


def _schema_cast_exprs(df: DataFrame, table: RawTable) -> list[str]:
    return [
        f"CAST({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    ]


def _needs_generated_row_ids(dfs: list[DataFrame], table: RawTable) -> bool:
    return "row_id" in table.types and any("row_id" not in df.columns for df in dfs)


def _repartition_single_file(
    raw_df: DataFrame, table: RawTable, path: str, file_format: str
) -> DataFrame:
    """Repartition the rows of a non-splittable file so that they are parsed in parallel."""
    size_bytes = files.single_file_size(raw_df.sparkSession, path)
    if size_bytes is None or (
        file_format == "parquet" and size_bytes >= _SPLITTABLE_PARQUET_BYTES
    ):
        return raw_df
    n_partitions = min(
        raw_df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        raw_df.repartition(n_partitions, *table.identifiers)
        if n_partitions > 1
        else raw_df
    )
