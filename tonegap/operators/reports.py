"""Run reports: backfill summary and signal source quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def backfill_summary(scored: DataFrame, low_confidence: DataFrame | None = None) -> DataFrame:
    """Days, anomalies, rate and risk counts per series plus an overall row (``series_id`` null).

    The per-series aggregate is combined map-side; the overall row is summed
    from that one-row-per-series result, so the scored days are read once.
    Text is generated only for HIGH days, so ``explained_days`` equals
    ``high_days``.
    """
    per = scored.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_days"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_days"),
        F.count_if(F.col("risk_level") == "MEDIUM").alias("medium_days"),
    )
    if low_confidence is None:
        per = per.withColumn("low_confidence_days", F.lit(0).cast("bigint"))
    else:
        lc = low_confidence.select("series_id", F.col("low_confidence_days").alias("_lc"))
        per = per.join(lc, "series_id", "left").select(
            *[c for c in per.columns], F.coalesce(F.col("_lc"), F.lit(0)).cast("bigint").alias("low_confidence_days")
        )
    counts = ["days", "anomaly_days", "high_days", "medium_days", "low_confidence_days"]
    overall = per.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]).select(
        F.lit(None).cast("bigint").alias("series_id"), *counts
    )
    both = per.select("series_id", *counts).unionByName(overall)
    return both.select(
        "series_id",
        "days",
        "anomaly_days",
        F.try_divide(F.col("anomaly_days").cast("double"), F.col("days")).alias("anomaly_rate"),
        "high_days",
        "medium_days",
        F.col("high_days").alias("explained_days"),
        "low_confidence_days",
    )


def source_quality(signals: DataFrame) -> DataFrame:
    """Observed and imputed day counts per series and source (news, market, vix)."""
    per = signals.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.count_if(F.col("sentiment_imputed")).alias("news"),
        F.count_if(F.col("return_imputed")).alias("market"),
        F.count_if(F.col("vix_imputed")).alias("vix"),
        F.count_if(F.col("close").isNull()).alias("no_close_days"),
    )
    long = per.unpivot(["series_id", "_days", "no_close_days"], ["news", "market", "vix"], "source", "imputed_days")
    return long.select(
        "series_id",
        "source",
        (F.col("_days") - F.col("imputed_days")).alias("observed_days"),
        F.col("imputed_days").cast("bigint").alias("imputed_days"),
        "no_close_days",
    )


def divergence_streaks(scored: DataFrame) -> DataFrame:
    """Runs of consecutive anomalous weekdays per series.

    Days are the scored calendar rows, so a run continues across a weekend but
    breaks on any scored weekday that is not anomalous.  The run id is the
    classic gaps-and-islands difference of two row numbers over one window
    sort per series (bounded by the calendar).  One row per run: first and last
    day, length, peak score, the risk at the peak and how many days were HIGH.
    """
    w = Window.partitionBy("series_id").orderBy("day")
    flagged = scored.select("series_id", "day", "is_anomaly", "anomaly_score", "risk_level").withColumn(
        "_pos", F.row_number().over(w)
    )
    runs = flagged.where(F.col("is_anomaly")).withColumn(
        "_run", F.col("_pos") - F.row_number().over(Window.partitionBy("series_id").orderBy("day"))
    )
    return runs.groupBy("series_id", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.max("anomaly_score").alias("peak_score"),
        F.max_by("risk_level", F.struct("anomaly_score", "day")).alias("peak_risk"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_days"),
    ).drop("_run")
