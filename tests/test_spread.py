"""Rows of one large row group are shared out among the cores."""

from pyspark.sql import functions as F

from ordermill.session import spread


def held(df) -> list[int]:
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("split")).count().collect()]


def test_rows_of_one_row_group_are_spread_over_the_cores(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(40_000).coalesce(1).write.parquet(path)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8192")
    try:
        scanned = spark.read.parquet(path)
        assert scanned.rdd.getNumPartitions() >= 4 and held(scanned) == [40_000]
        shared = spread(scanned, by="id")
        assert max(held(shared)) <= 20_000
        assert shared.agg(F.count_distinct("id")).first()[0] == 40_000
    finally:
        spark.conf.set(key, before)


def test_even_and_empty_frames_are_left_as_they_are(spark):
    even, empty = spark.range(0, 1000, 1, 8), spark.range(0)
    assert spread(even, by="id") is even
    assert spread(empty, by="id") is empty
