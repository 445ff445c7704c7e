"""Streaming detection: score each landed tick and attach the model probability."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonegap.operators import alerts
from tonegap.operators import live as lv
from tonegap.plans import training
from tonegap.plans.live import score_with_model
from tonegap.session import new_work_dir
from tonegap.sinks.tables import append_batch, latest_per_key, read_log
from tonegap.sources.tables import LIVE_SNAPSHOTS
from tonegap.streaming.common import file_stream, landed_files, run_batches

DETECTION = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("tick_ts", T.TimestampType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("market_return", T.DoubleType()),
        T.StructField("vix", T.DoubleType()),
        T.StructField("anomaly_score", T.IntegerType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("divergence_type", T.StringType()),
        T.StructField("divergence_magnitude", T.DoubleType()),
        T.StructField("crash_probability", T.DoubleType()),
        T.StructField("confidence", T.StringType()),
    ]
)


def detect(ticks: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Score ticks with the fixed rules, the model's probability and its confidence."""
    serving = lv.serving_features(lv.tick_signals(lv.distinct_ticks(ticks)))
    scored = score_with_model(serving, model)
    scored = scored.withColumn(
        "crash_probability", F.when(F.col("has_features"), F.col("crash_probability"))
    )
    out = lv.prediction_confidence(scored)
    return out.select(
        "series_id",
        "tick_ts",
        "sentiment",
        "market_return",
        "vix",
        "anomaly_score",
        (F.col("is_anomaly") == 1).alias("is_anomaly"),
        "risk_level",
        "divergence_type",
        "divergence_magnitude",
        "crash_probability",
        "confidence",
    )


def run_stream_detect(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str,
    model: PipelineModel | None = None,
    glob: str = "*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Score the ticks that have landed; return one row per distinct tick."""
    out_path = f"{lake_dir}/detections"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(detect(batch, model), out_path, batch_id)

    run_batches(file_stream(spark, source_dir, LIVE_SNAPSHOTS, glob, max_files), handle, f"{lake_dir}/checkpoint")
    log = read_log(spark, out_path, DETECTION)
    return latest_per_key(log, ["series_id", "tick_ts"], ["write_batch"]).select(*DETECTION.names)


def stream_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming detection over the landed ``live_snapshots`` files, with a model trained from the store."""
    work = new_work_dir(spark, "stream-detect")
    model = training.stored_history_model(spark, tables_dir)
    folder, glob = landed_files(spark, tables_dir, "live_snapshots")
    return run_stream_detect(spark, folder, work, model, glob=glob)


def run_live_incidents(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str,
    gap_minutes: int = alerts.INCIDENT_GAP_MINUTES,
    glob: str = "*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Incidents formed by the alerts among all ticks that have landed.

    Detections are kept per tick, and alerts are a small part of them, so
    incidents are drawn anew from all alerts.  A late tick can thus join two of
    them, whatever the order of arrival.
    """
    detections = run_stream_detect(spark, source_dir, lake_dir, None, glob, max_files)
    return alerts.incidents(detections.where("is_anomaly"), gap_minutes)


def live_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which disturbances do an instrument's repeated live alerts belong to, how long did they last, how bad were they?"""
    folder, glob = landed_files(spark, tables_dir, "live_snapshots")
    return run_live_incidents(spark, folder, new_work_dir(spark, "live-incidents"), glob=glob)
