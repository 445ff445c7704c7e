"""A folder with very many rows is written by several tasks."""

import os

from pyspark.sql import functions as F

from tonegap.sinks.tables import write_partitions


def test_one_large_day_is_split(spark, scratch):
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    rows = spark.range(0, 300_000, 1, 8).select(F.when(F.col("id") % 100 == 0, F.col("id") % 500).otherwise(1).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    write_partitions(rows, f"{scratch}/days", ["day"], cluster=["day"])
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    files = {day: sum(f.endswith(".parquet") for f in os.listdir(f"{scratch}/days/{day}")) for day in os.listdir(f"{scratch}/days") if "=" in day}
    # A small day that shares a partition with the large one may be split with it.
    assert files["day=1"] > 3 and min(files.values()) == 1
    assert spark.read.parquet(f"{scratch}/days").count() == 300_000
