"""Materialized tables in the shared work folder and keyed, rerun-safe Parquet tables.

Plain Parquet has no ``MERGE``.  A keyed table is therefore an append log:
each write lands in its own ``write_batch=<id>`` partition, written with
dynamic partition overwrite, so replaying a batch replaces exactly its own
files.  Readers keep the latest row per key by a chosen ordering, which turns
the log into the table's current state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonegap.session import new_work_dir

BATCH_COLUMN = "write_batch"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return the read-back.

    Cuts the lineage so later stages (and a lost executor) re-read a table
    rather than recompute the plan.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_written(written: Observation) -> int:
    """How many rows went through the write that ``written`` watched; waits until it is over."""
    return int(written.get.get("rows") or 0)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    cluster: Sequence[str] = (),
    written: Observation | None = None,
) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    ``cluster`` names partition columns to gather rows by first, so a folder gets
    one file instead of one per task.  Adaptive execution splits folders that
    are too large for a task among several.  ``written`` counts the rows in the
    writing tasks themselves, so a repeated shuffle doesn't count them twice.
    """
    if cluster:
        df = df.hint("rebalance", *cluster)
    if written is not None:
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_cols: Sequence[str] = (),
    fmt: str = "parquet",
    cluster: bool = False,
    written: Observation | None = None,
) -> None:
    """Write ``df`` as batch ``batch_id`` of an append log; replaying the batch replaces it.

    ``cluster=True`` groups rows by ``partition_cols`` before writing, and
    ``written`` counts them (see ``write_partitions``).
    """
    tagged = df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
    write_partitions(tagged, path, [*partition_cols, BATCH_COLUMN], fmt, tuple(partition_cols) if cluster else (), written)


def _on_file_system(spark: SparkSession, path: str):
    """The file system of ``path`` (local, HDFS, object store) and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _on_file_system(spark, path)
    return bool(fs.exists(hpath))


def file_size(spark: SparkSession, path: str) -> int:
    """The length of a file in bytes."""
    fs, hpath = _on_file_system(spark, path)
    return int(fs.getFileStatus(hpath).getLen())


def read_log(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read an append log with its declared schema; an absent log reads as empty."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).format(fmt).load(path)


def next_batch_id(log: DataFrame) -> int:
    """One more than the highest batch in the log (0 for an empty log); a one-row aggregate."""
    top = log.agg(F.max(BATCH_COLUMN).alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key, by a hash aggregation.

    ``max`` over a struct led by the ordering columns picks the row; the
    aggregation is combined map-side, so a hot key never gathers its rows in
    one task.
    """
    others = [c for c in log.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in others])
    best = log.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
