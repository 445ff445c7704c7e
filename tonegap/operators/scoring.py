"""Score aligned days and select the anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegap.functions import scoring as sc
from tonegap.functions.numeric import round_half_even



def _srv():
    return F.col("sentiment"), F.col("market_return"), F.col("vix")


def _thresholds(calibrated: bool, t: sc.Thresholds):
    if calibrated:
        return F.col("sentiment_high"), F.col("sentiment_low")
    return F.lit(t.sentiment_high), F.lit(t.sentiment_low)


def divergence_pattern(signals: DataFrame, calibrated: bool = True, t: sc.Thresholds = sc.FIXED) -> DataFrame:
    hi, lo = _thresholds(calibrated, t)
    S, R, V = _srv()
    return signals.select(
        "series_id",
        "day",
        sc.pattern_points(S, R, V, hi, lo, t).alias("pattern_points"),
        sc.pattern_type(S, R, V, hi, lo, t).alias("pattern_type"),
    )


def volatility_points(signals: DataFrame, calibrated: bool = True, t: sc.Thresholds = sc.FIXED) -> DataFrame:
    hi, lo = _thresholds(calibrated, t)
    S, R, V = _srv()
    return signals.select(
        "series_id",
        "day",
        sc.vix_points(V, t).alias("vix_points"),
        sc.type_after_vix(sc.pattern_type(S, R, V, hi, lo, t), V, t).alias("type_after_vix"),
    )


def divergence_magnitude(signals: DataFrame, t: sc.Thresholds = sc.FIXED) -> DataFrame:
    S, R, V = _srv()
    m = sc.magnitude(S, R)
    return signals.select(
        "series_id",
        "day",
        round_half_even(m, 2).alias("divergence_magnitude"),
        m.alias("divergence_magnitude_raw"),
        sc.magnitude_points(S, R, t).alias("magnitude_points"),
    )


def anomaly_score(signals: DataFrame, calibrated: bool = True, t: sc.Thresholds = sc.FIXED) -> DataFrame:
    """Score every aligned day 0-100; one row per input row, all expressions in one projection."""
    hi, lo = _thresholds(calibrated, t)
    S, R, V = _srv()
    cols = sc.score_columns(S, R, V, hi, lo, t)
    return signals.select(
        "series_id",
        "day",
        "sentiment",
        "market_return",
        "vix",
        cols["anomaly_score"].alias("anomaly_score"),
        cols["is_anomaly"].alias("is_anomaly"),
        cols["risk_level"].alias("risk_level"),
        cols["divergence_type"].alias("divergence_type"),
        cols["divergence_magnitude"].alias("divergence_magnitude"),
    )


def compare_thresholds(signals: DataFrame, t: sc.Thresholds = sc.FIXED) -> DataFrame:
    """Score each day with its own thresholds, and once more with ``full_high`` and ``full_low``."""
    S, R, V = _srv()
    own = sc.score_columns(S, R, V, F.col("sentiment_high"), F.col("sentiment_low"), t)
    full = sc.score_columns(S, R, V, F.col("full_high"), F.col("full_low"), t)
    scores = ["anomaly_score", "is_anomaly", "risk_level", "divergence_type", "divergence_magnitude"]
    return signals.select(
        "series_id",
        "day",
        "sentiment",
        "market_return",
        "vix",
        "sentiment_high",
        "sentiment_low",
        *[own[name].alias(name) for name in scores],
        "full_high",
        "full_low",
        full["anomaly_score"].alias("full_score"),
    )


def anomaly_rows(scored: DataFrame) -> DataFrame:
    """The anomalous days (score at least 50), columns unchanged except the flag."""
    return scored.where(F.col("is_anomaly")).drop("is_anomaly")


def ordered_series(scored: DataFrame) -> DataFrame:
    """Scored days sorted by series and day, for reports and exports (a range-partitioned sort)."""
    return scored.select("series_id", "day", "anomaly_score", "risk_level", "divergence_type").orderBy(
        "series_id", "day"
    )
