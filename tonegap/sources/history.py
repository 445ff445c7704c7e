"""The daily history CSV: a header line, one row per series and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("date", "sentiment", "market_return", "vix", "close_price", "did_crash")


class MissingColumnsError(ValueError):
    """The history file lacks required columns."""


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write the history with a header line (overwrites ``path``)."""
    history.write.mode("overwrite").option("header", "true").csv(path)


def read_history_csv(
    spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_COLUMNS, key: str = "series_id"
) -> DataFrame:
    """Read a history CSV with header, refusing a file without all required columns.

    Columns are found by name from the header (any order, extra columns
    allowed) and cast by name; nothing is inferred.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"history file lacks required columns: {', '.join(missing)}")
    cols = [
        F.col(key).try_cast("bigint").alias(key) if key in raw.columns else F.lit(0).cast("bigint").alias(key),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("day"),
        F.col("sentiment").try_cast("double").alias("sentiment"),
        F.col("market_return").try_cast("double").alias("market_return"),
        F.col("vix").try_cast("double").alias("vix"),
        F.col("close_price").try_cast("double").alias("close_price"),
        F.when(F.lower(F.trim(F.col("did_crash"))).isin("true", "1"), F.lit(True))
        .when(F.lower(F.trim(F.col("did_crash"))).isin("false", "0"), F.lit(False))
        .alias("did_crash"),
    ]
    return raw.select(*cols)
