"""What becomes of live alerts: incidents that they form, and whether the backfill confirms them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Minutes between two alerts from which on they belong to different incidents.
INCIDENT_GAP_MINUTES = 90
#: Days after an alert's day whose verdicts still count.
DAYS_TO_CONFIRM = 7


def incidents(alerts: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES) -> DataFrame:
    """Alerts of a series less than ``gap_minutes`` apart, directly or through others between them, as one row.

    ``alerts`` has one row per ``(series_id, tick_ts)`` with score, risk and type.
    """
    order = Window.partitionBy("series_id").orderBy("tick_ts")
    waited = F.unix_micros("tick_ts") - F.lag(F.unix_micros("tick_ts")).over(order)
    starts = F.when(waited < gap_minutes * 60_000_000, 0).otherwise(1)
    numbered = alerts.withColumn("starts", starts).withColumn("incident", F.sum("starts").over(order))
    peak = F.max_by(F.struct("anomaly_score", "tick_ts", "risk_level", "divergence_type"), F.struct("anomaly_score", -F.unix_micros("tick_ts")))
    return numbered.groupBy("series_id", "incident").agg(
        F.min("tick_ts").alias("first_tick"), F.max("tick_ts").alias("last_tick"), F.count("*").alias("alerts"), peak.alias("peak")
    ).select(
        "series_id",
        "first_tick",
        "last_tick",
        "alerts",
        F.col("peak.anomaly_score").alias("peak_score"),
        F.col("peak.tick_ts").alias("peak_tick"),
        F.col("peak.risk_level").alias("peak_risk"),
        F.col("peak.divergence_type").alias("peak_type"),
    )


def confirm_alerts(alerts: DataFrame, verdicts: DataFrame, days: int = DAYS_TO_CONFIRM) -> DataFrame:
    """Each live alert with what the backfill says of its day and of the ``days`` after it.

    ``alerts`` has ``write_id``, ``series_id``, ``day``, ``alert_ts`` and
    ``alert_score``; ``verdicts`` one row per ``(series_id, day)`` with score and
    flag.  Each verdict is handed to the days that it can speak for and added
    up there, so alerts meet one row by equality, however many a series has.
    """
    spread = verdicts.select(
        "series_id", F.col("day").alias("on"), "anomaly_score", "is_anomaly", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("after")
    ).withColumn("day", F.date_sub("on", F.col("after")))
    same, anomalous = F.col("after") == 0, F.col("is_anomaly") == 1
    summed = spread.groupBy("series_id", "day").agg(
        F.max(F.when(same, F.col("anomaly_score"))).alias("same_day_score"),
        F.max(F.coalesce(same & anomalous, F.lit(False))).alias("same_day"),
        F.count("*").alias("checked_days"),
        F.count_if(anomalous).alias("confirming_days"),
        F.min(F.when(anomalous, F.col("on"))).alias("first_confirmed"),
    )
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("checked_days", "confirming_days")}
    joined = alerts.join(summed, ["series_id", "day"], "left").withColumns(counts)
    outcome = F.when(F.col("same_day"), "same_day").when(F.col("confirming_days") > 0, "later").when(F.col("checked_days") > 0, "none")
    return joined.select(
        "write_id",
        "series_id",
        "day",
        "alert_ts",
        "alert_score",
        "same_day_score",
        "checked_days",
        "confirming_days",
        "first_confirmed",
        outcome.otherwise("unchecked").alias("outcome"),
    )
