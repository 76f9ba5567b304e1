"""Tests that CSV output files stay bounded in size, since each file is read by a single task."""

from permitscape.sources.tables import write_csv


def test_large_partition_is_read_back_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    df = spark.range(600_000, numPartitions=1).selectExpr("id", r"'a\nb' AS note")
    read_back_df = write_csv(df, str(tmp_path / "out")).selectExpr(
        "spark_partition_id()", "note"
    )
    counts = read_back_df.groupBy(read_back_df.columns).count().collect()
    assert sorted(row["count"] for row in counts) == [100_000, 250_000, 250_000]
    assert {row.note for row in counts} == {"a\nb"}
