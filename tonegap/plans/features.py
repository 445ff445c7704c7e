"""Feature job: the daily-metrics store to the labelled gold training table.

The store's state is read from its write log, features and forward labels are
built with one keyed window sort, and the gold table is written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegap.functions import flags as fl
from tonegap.operators import alerts
from tonegap.operators import features as feat
from tonegap.session import new_work_dir
from tonegap.sinks import gold as gold_sink
from tonegap.sinks.tables import materialize
from tonegap.sources import metrics
from tonegap.sources.tables import read_table

METRIC_COLUMNS = (
    "series_id",
    "day",
    "sentiment",
    "market_return",
    "vix",
    "anomaly_score",
    "is_anomaly",
    "risk_level",
    "divergence_type",
    "divergence_magnitude",
    "writer",
    "metric_id",
    "write_id",
)


def normalize_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored write with typed columns."""
    return metrics.normalize_types(read_table(spark, tables_dir, "metric_writes"))


def store_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's current rows (with the surviving write's timestamp as ``ts``)."""
    return metrics.read_daily_metrics(read_table(spark, tables_dir, "metric_writes"))


def read_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's current rows with measures cast to numbers."""
    return store_state(spark, tables_dir).select(*METRIC_COLUMNS)


def _per_day(spark: SparkSession, tables_dir: str, cols: dict) -> DataFrame:
    return store_state(spark, tables_dir).select("series_id", "day", *[c.alias(n) for n, c in cols.items()])


def risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot risk indicators per stored day."""
    return _per_day(spark, tables_dir, fl.risk_flags(F.col("risk_level")))


def divergence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence-type indicators per stored day."""
    return _per_day(spark, tables_dir, fl.divergence_flags(F.col("divergence_type")))


def volatility_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility band indicators per stored day."""
    return _per_day(spark, tables_dir, fl.volatility_bands(F.col("vix")))


def interaction_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of the daily signals."""
    s, r, v, m = F.col("sentiment"), F.col("market_return"), F.col("vix"), F.col("divergence_magnitude")
    return _per_day(spark, tables_dir, fl.interaction_terms(s, r, v, m))


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3-row and 7-row means of the signals per series."""
    cols = feat.rolling_mean_columns()
    order = [
        "sentiment_3day_avg",
        "vix_3day_avg",
        "market_return_3day_avg",
        "sentiment_7day_avg",
        "vix_7day_avg",
        "market_return_7day_avg",
    ]
    return _per_day(spark, tables_dir, {k: cols[k] for k in order})


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous row's signals per series."""
    return _per_day(spark, tables_dir, feat.lag_columns())


def future_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next seven returns per series as columns."""
    return _per_day(spark, tables_dir, feat.future_return_columns())


def forward_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the negative returns of each series' next seven rows."""
    return _per_day(spark, tables_dir, {"max_future_drop": feat.forward_drop_column()})


def crash_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward crash label and severity per series and day."""
    drop = feat.forward_drop_column()
    return store_state(spark, tables_dir).withColumn("_drop", drop).select(
        "series_id", "day", *[c.alias(n) for n, c in feat.crash_label_columns(F.col("_drop")).items()]
    )


def same_day_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day drop below two percent, the documented alternative label."""
    return feat.same_day_label(store_state(spark, tables_dir))


def gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold rows as a lazy plan (not written)."""
    return feat.gold_training_set(store_state(spark, tables_dir))


def build_gold(spark: SparkSession, tables_dir: str, out_path: str, partition_by_date: bool = True) -> DataFrame:
    """Run the feature job: write the gold table to ``out_path`` (replacing it) and return the read-back.

    The run report (rows in, out and dropped, feature count, class totals and
    class balance) goes to ``<out_path>_report``.
    """
    # Every stored day with its features, written once: the gold rows and the report both read it.
    frame = materialize(feat.gold_frame(store_state(spark, tables_dir)), "gold-frame")
    gold_sink.write_gold(frame.where(feat.complete_rows(frame)), out_path, partition_by_date)
    gold = gold_sink.read_gold(spark, out_path)
    report = f"{out_path}_report"
    feat.summary_of_frame(frame).write.mode("overwrite").parquet(f"{report}/summary")
    balance = gold.groupBy("did_crash").agg(F.count(F.lit(1)).alias("rows"))
    balance.write.mode("overwrite").parquet(f"{report}/class_balance")
    return gold


def gold_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature job with its output in a fresh folder of the shared work area.

    The trainer reads the whole table, so it is written without date folders
    (a date holds only one row per series); ``write_gold`` gives the
    date-partitioned layout.
    """
    return build_gold(spark, tables_dir, new_work_dir(spark, "gold"), partition_by_date=False)


def write_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows written date-partitioned (replacing any earlier output) and read back."""
    return build_gold(spark, tables_dir, new_work_dir(spark, "gold"), partition_by_date=True)


def read_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date-partitioned gold table loaded back for training."""
    return build_gold(spark, tables_dir, new_work_dir(spark, "gold"), partition_by_date=True)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, out and dropped by the feature job, with class totals."""
    return feat.dataset_summary(store_state(spark, tables_dir))


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often did a crash follow each kind of alert within the next seven stored days?"""
    return feat.alert_outcomes(store_state(spark, tables_dir))


def confirm_live_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Did the later backfill find a live alert's day, or one of the seven after it, anomalous too?"""
    writes = metrics.normalize_types(read_table(spark, tables_dir, "metric_writes"))
    live = writes.where((F.col("writer") == metrics.LIVE_WRITER) & (F.col("is_anomaly") == 1))
    found = live.select("write_id", "series_id", "day", F.col("ts").alias("alert_ts"), F.col("anomaly_score").alias("alert_score"))
    verdicts = store_state(spark, tables_dir).where(F.col("writer") == metrics.BACKFILL_WRITER)
    return alerts.confirm_alerts(found, verdicts)
