"""Backfill job with its sinks: bronze records, the daily-metrics store, events and reports.

Every step is safe to repeat: bronze days are replaced by dynamic partition
overwrite, the store insert is conditional on what is already stored, and
event ids are fixed by each event's key.  A run stopped part-way and started
again over the same folder therefore ends in the same state as one clean run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tonegap.operators import explain, reports, scoring, sentiment
from tonegap.operators.explain import Generator
from tonegap.plans import backfill, features, live
from tonegap.functions.timefmt import utc_date
from tonegap.session import new_work_dir
from tonegap.sinks import bronze, events
from tonegap.sinks.store import MetricsStore, backfill_rows, rows_from_state
from tonegap.sinks.tables import materialize, read_log, rows_written
from tonegap.sources.tables import read_table

#: Where a backfill run writes, in the order of its report.
SINKS = ("bronze", "daily_metrics", "silver_events", "event_table")


def scored_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated scores of every weekday of every series, materialized once for the sinks."""
    return materialize(backfill.anomaly_score(spark, tables_dir), "scored-days")


def explanation_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompt per anomalous day."""
    return explain.explanation_prompts(backfill.anomaly_rows(spark, tables_dir))


def explain_anomalies(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    """Explanation per anomalous day: generated for HIGH, fixed default for MEDIUM; stored once."""
    out = explain.explain_anomalies(backfill.anomaly_rows(spark, tables_dir), generator)
    return materialize(out, "explanations")


def write_bronze_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three bronze records per series and day, written date-partitioned and read back."""
    path = new_work_dir(spark, "bronze-daily")
    signals = backfill.daily_signals(spark, tables_dir)
    records = bronze.daily_records(signals, read_table(spark, tables_dir, "instruments"))
    bronze.write_bronze_daily(records, path)
    return bronze.read_bronze_daily(spark, path)


def _initial_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_from_state(features.store_state(spark, tables_dir))


def insert_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after a conditional backfill insert of every scored day."""
    store = MetricsStore(spark, new_work_dir(spark, "daily-metrics"))
    store.seed(_initial_store(spark, tables_dir))
    store.insert_backfill(backfill_rows(backfill.anomaly_score(spark, tables_dir)))
    return store.state()


def _event_rows(explained: DataFrame, anomalies: DataFrame) -> DataFrame:
    return events.backfill_events(anomalies.join(explained.select("series_id", "day", "explanation"), ["series_id", "day"]))


def write_backfill_events(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    """Events of anomalous days in the event table and silver JSON, read back from the table."""
    work = new_work_dir(spark, "backfill-events")
    anomalies = materialize(backfill.anomaly_rows(spark, tables_dir), "anomalies")
    explained = materialize(explain.explain_anomalies(anomalies, generator), "explanations")
    # Both sinks read the same rows; writing them once keeps the scoring plan to one run.
    rows = materialize(_event_rows(explained, anomalies), "backfill-events")
    table = events.EventTable(spark, f"{work}/events", events.BACKFILL_EVENT)
    table.append(rows, 0)
    events.write_silver(rows, f"{work}/silver", 0)
    return table.read()


def run_backfill(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str,
    generator: Generator | None = None,
    min_articles: int = sentiment.MIN_ARTICLES,
    start_day: dt.date = backfill.START_DAY,
    end_day: dt.date = backfill.END_DAY,
) -> DataFrame:
    """The backfill of a day range into ``lake_dir``; returns the daily-metrics store afterwards.

    Layout: ``bronze/``, ``store/``, ``events/``, ``silver/`` and
    ``reports/``.  The store is seeded from the existing write log on the first
    run only; later runs read what earlier runs stored.  ``reports/writes``
    says how many records this run had for each of the four sinks and how many
    it wrote.
    """
    daily = backfill.shared_daily_sentiment(spark, tables_dir)
    signals = materialize(backfill.signals_from(spark, tables_dir, daily, start_day, end_day), "signals")
    scored = materialize(scoring.anomaly_score(signals), "scored-days")

    records = bronze.daily_records(signals, read_table(spark, tables_dir, "instruments"))
    written = {sink: Observation() for sink in SINKS}
    bronze.write_bronze_daily(records, f"{lake_dir}/bronze", written["bronze"])
    low = sentiment.low_confidence_days(daily, min_articles)
    state = _store_scored_days(spark, tables_dir, lake_dir, scored, low, generator, written)

    anomalies = scoring.anomaly_rows(scored).count()
    offered = (records.count(), scored.count(), anomalies, anomalies)
    counts = [(sink, n, rows_written(written[sink])) for sink, n in zip(SINKS, offered, strict=True)]
    report = spark.createDataFrame(counts, "sink string, offered bigint, written bigint")
    report.write.mode("overwrite").parquet(f"{lake_dir}/reports/writes")
    return state


def _store_scored_days(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str,
    scored: DataFrame,
    low: DataFrame,
    generator: Generator | None,
    written: dict[str, Observation] | None = None,
) -> DataFrame:
    """Insert scored days, store the events of new anomalies and report; returns the store.

    Days that are not in ``scored`` stay as they are.  ``written`` counts the
    rows that go to each sink.
    """
    written = written or {}
    store = MetricsStore(spark, f"{lake_dir}/store")
    if not store.is_seeded():
        store.seed(_initial_store(spark, tables_dir))
    store.insert_backfill(backfill_rows(scored), written=written.get("daily_metrics"))

    # Stored events keep their text; only days without one are explained and appended.  The table
    # is written last, so a run that broke off before it is made good under the same batch.
    table = events.EventTable(spark, f"{lake_dir}/events", events.BACKFILL_EVENT)
    stored = table.read().select("series_id", "day")
    anomalies = materialize(scoring.anomaly_rows(scored).join(stored, ["series_id", "day"], "left_anti"), "anomalies")
    explained = materialize(explain.explain_anomalies(anomalies, generator), "explanations")
    rows = materialize(_event_rows(explained, anomalies), "backfill-events")
    batch = table.next_batch()
    events.write_silver(rows, f"{lake_dir}/silver", batch, written=written.get("silver_events"))
    table.append(rows, batch, written.get("event_table"))

    low.write.mode("overwrite").parquet(f"{lake_dir}/reports/low_confidence_days")
    reports.backfill_summary(scored, low).write.mode("overwrite").parquet(f"{lake_dir}/reports/backfill_summary")
    return store.state()


def backfill_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfill job over a fresh lake folder; returns the daily-metrics store."""
    return run_backfill(spark, tables_dir, new_work_dir(spark, "backfill"))


def backfill_write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What did a backfill run really write: records offered to each sink, written by the run, and there afterwards?"""
    lake_dir = new_work_dir(spark, "backfill")
    state = run_backfill(spark, tables_dir, lake_dir)
    present = {
        "bronze": bronze.read_bronze_daily(spark, f"{lake_dir}/bronze"),
        "daily_metrics": state,
        "silver_events": read_log(spark, f"{lake_dir}/silver", events.BACKFILL_EVENT, fmt="json"),
        "event_table": events.EventTable(spark, f"{lake_dir}/events", events.BACKFILL_EVENT).read(),
    }
    counts = [rows.agg(F.lit(sink).alias("sink"), F.count(F.lit(1)).alias("present")) for sink, rows in present.items()]
    return spark.read.parquet(f"{lake_dir}/reports/writes").join(reduce(DataFrame.unionByName, counts), "sink")


def run_calibrated_backfill(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str,
    start_day: dt.date = backfill.START_DAY,
    end_day: dt.date = backfill.END_DAY,
    generator: Generator | None = None,
) -> DataFrame:
    """Backfill a day range with thresholds from that range's news alone.

    Returns each day's score, and beside it the thresholds of the whole history
    with the score they give.  Only the range's own score is stored.
    """
    every_day = backfill.shared_daily_sentiment(spark, tables_dir)
    daily = every_day.where(F.col("day").between(F.lit(start_day), F.lit(end_day)))
    full = backfill.thresholds_from(spark, tables_dir, every_day).select(
        "series_id", F.col("sentiment_high").alias("full_high"), F.col("sentiment_low").alias("full_low")
    )
    signals = backfill.signals_from(spark, tables_dir, daily, start_day, end_day).join(full, "series_id")
    compared = materialize(scoring.compare_thresholds(signals), "compared-days")
    scored = compared.drop("sentiment_high", "sentiment_low", "full_high", "full_low", "full_score")
    _store_scored_days(spark, tables_dir, lake_dir, scored, sentiment.low_confidence_days(daily), generator)
    return compared


def calibrated_backfill_in_range(
    spark: SparkSession, tables_dir: str, start_day: dt.date = backfill.START_DAY, end_day: dt.date = backfill.END_DAY
) -> DataFrame:
    """How would the scores of a day range differ, had only that range's news set the thresholds?"""
    return run_calibrated_backfill(spark, tables_dir, new_work_dir(spark, "range-backfill"), start_day, end_day)


def merge_backfill_and_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event history from the backfill and live writers under one schema."""
    b = write_backfill_events(spark, tables_dir).select(
        "event_id",
        "series_id",
        "ts",
        "day",
        "sentiment",
        "market_return",
        "vix",
        "anomaly_score",
        "risk_level",
        "divergence_type",
        "divergence_magnitude",
        F.lit(None).cast("double").alias("ml_crash_probability"),
        F.lit(True).alias("backfilled"),
    )
    lv = live.write_live_events(spark, tables_dir)
    lv = lv.select(
        "event_id",
        "series_id",
        F.col("tick_ts").alias("ts"),
        utc_date(F.col("tick_ts")).alias("day"),
        "sentiment",
        "market_return",
        "vix",
        "anomaly_score",
        "risk_level",
        "divergence_type",
        "divergence_magnitude",
        "ml_crash_probability",
        F.lit(False).alias("backfilled"),
    )
    return b.unionByName(lv)
