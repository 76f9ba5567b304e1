"""Tests that the prepare stage reads a raw table in parallel, even if one task wrote it."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from permitscape.sources.layers import Layers
from permitscape.sources.raw import read_raw
from permitscape.sources.schemas import PERMITS


def test_raw_permits_are_read_in_bounded_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    layers = Layers.at(spark, str(tmp_path))
    field_exprs = [f"'1' AS {name}" for name in PERMITS.fields]
    permits_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id AS row_id", *field_exprs
    )
    layers.write_raw(PERMITS.name, permits_df)
    by_partition = read_raw(spark, layers.raw, PERMITS).groupBy(spark_partition_id())
    _, row_counts, id_sums = zip(
        *by_partition.agg(count("*"), F.sum("row_id")).collect()
    )
    assert sorted(row_counts) == [50_000, 250_000]
    assert sum(id_sums) == sum(range(300_000))
