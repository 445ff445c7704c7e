"""Csv feature job: export the daily history as CSV, validate it, add features, split and write.

The history file is built from the daily-metrics store (signals) and the
price bars (the as-of close), with the same-day label ``return < -2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegap.operators import features as feat
from tonegap.operators import splits
from tonegap.operators.align import asof_close
from tonegap.operators.csv_features import CSV_FEATURES, csv_training_set as build_csv_features
from tonegap.plans import backfill, features
from tonegap.session import new_work_dir
from tonegap.sources import history


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history line per stored day: signals, as-of close and the same-day label."""
    state = features.read_daily_metrics(spark, tables_dir)
    with_close = asof_close(state.select("series_id", "day", "sentiment", "market_return", "vix"),
                            backfill.read_price_bars(spark, tables_dir))
    label = feat.same_day_label(with_close).withColumnRenamed("did_crash", "_crash")
    joined = with_close.join(label, ["series_id", "day"])
    return joined.select(
        "series_id",
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        "sentiment",
        "market_return",
        "vix",
        F.col("close").alias("close_price"),
        F.col("_crash").alias("did_crash"),
    )


def read_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history file with a header, then read it back through the validating reader."""
    path = new_work_dir(spark, "history-csv")
    history.write_history_csv(history_rows(spark, tables_dir), path)
    return history.read_history_csv(spark, path)


def lag_features_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous row's signals where a missing lag takes the series' first value."""
    rows = read_history_csv(spark, tables_dir)
    return rows.select("series_id", "day", *[c.alias(n) for n, c in feat.filled_lag_columns().items()])


def run_csv_job(spark: SparkSession, history_path: str, out_dir: str) -> DataFrame:
    """Validate the history file, build the csv features and write full, train and test files.

    ``full/`` has a header and the date; ``train/`` and ``test/`` are
    headerless with the label last, the first 80% of each series' rows in time
    training.
    """
    rows = history.read_history_csv(spark, history_path)
    out = build_csv_features(rows)
    out.write.mode("overwrite").option("header", "true").csv(f"{out_dir}/full")
    split = splits.chronological_split(out, order_col="date")
    for name in ("train", "test"):
        (
            split.where(F.col("split") == name)
            .select(*CSV_FEATURES, "did_crash")
            .write.mode("overwrite")
            .option("header", "false")
            .csv(f"{out_dir}/{name}")
        )
    return out


def csv_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The csv feature job over a history file exported from the tables."""
    work = new_work_dir(spark, "csv-job")
    history.write_history_csv(history_rows(spark, tables_dir), f"{work}/history")
    return run_csv_job(spark, f"{work}/history", f"{work}/out")
