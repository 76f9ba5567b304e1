"""Helpers for reading corpus tables and joining per-document results back to the documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from permitscape.runtime import files

_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_SPLITTABLE_BYTES = 32 * 1024 * 1024


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read Parquet table ``name``, repartitioning a single file too small for Spark to split."""
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    file_size = files.single_file_size(spark, path)
    if file_size is None or file_size >= _MIN_SPLITTABLE_BYTES:
        return df
    n_partitions = min(
        spark.sparkContext.defaultParallelism, file_size // _MIN_BYTES_PER_TASK
    )
    return df.repartition(n_partitions) if n_partitions > 1 else df


def join_narrow_table(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table containing document text to one with at most a few small rows per document.

    Uses a shuffle hash join with ``narrow_df`` as the build side, since its partitions are much
    smaller than those of ``wide_df``. A sort-merge join would sort and spill the document text.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), list(keys), how)
