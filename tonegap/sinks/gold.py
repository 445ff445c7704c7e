"""Gold training table and CSV exports for the trainer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonegap.operators.features import GOLD_COLUMNS, GOLD_FEATURES, INT_FEATURES


def gold_schema() -> T.StructType:
    fields = [T.StructField("series_id", T.LongType())]
    for c in GOLD_COLUMNS[1:]:
        if c == "did_crash" or c in INT_FEATURES:
            t = T.IntegerType()
        elif c in ("crash_severity", "risk_level", "divergence_type"):
            t = T.StringType()
        elif c == "date":
            t = T.DateType()
        elif c == "timestamp":
            t = T.TimestampType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def write_gold(gold: DataFrame, path: str, partition_by_date: bool = True) -> None:
    """Write the gold rows as Snappy Parquet, replacing any earlier output at ``path``."""
    rows = gold.select(*GOLD_COLUMNS)
    if partition_by_date:
        # Gathered by date, a folder gets one file; adaptive execution splits dates that are too large for a task.
        rows = rows.hint("rebalance", "date")
    writer = rows.write.mode("overwrite").option("compression", "snappy")
    if partition_by_date:
        writer = writer.partitionBy("date")
    writer.parquet(path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read a gold directory back with its declared types and column order."""
    return spark.read.schema(gold_schema()).parquet(path).select(*GOLD_COLUMNS)


def export_training_csv(
    rows: DataFrame,
    path: str,
    label: str = "did_crash",
    features: Sequence[str] = GOLD_FEATURES,
    label_first: bool = True,
) -> None:
    """Write headerless ``train`` and ``test`` CSV folders: label first (or last), then the features.

    ``rows`` carries a ``split`` column; each split is one folder, overwritten.
    """
    cols = [F.col(c).cast("double" if c not in INT_FEATURES else "int") for c in features]
    lab = F.col(label).cast("int").alias("label")
    ordered = [lab, *cols] if label_first else [*cols, lab]
    for split in ("train", "test"):
        (
            rows.where(F.col("split") == split)
            .select(*ordered)
            .write.mode("overwrite")
            .option("header", "false")
            .csv(f"{path}/{split}")
        )


def read_training_csv(spark: SparkSession, path: str, n_features: int = len(GOLD_FEATURES)) -> DataFrame:
    """Read both exported folders back: ``split``, ``label`` and the features as doubles."""
    schema = T.StructType(
        [T.StructField("label", T.IntegerType())] + [T.StructField(f"f{i}", T.DoubleType()) for i in range(n_features)]
    )
    parts = []
    for split in ("train", "test"):
        df = spark.read.schema(schema).option("header", "false").csv(f"{path}/{split}")
        parts.append(
            df.select(
                F.lit(split).alias("split"),
                "label",
                F.array(*[F.col(f"f{i}") for i in range(n_features)]).alias("features"),
            )
        )
    return parts[0].unionByName(parts[1])
