"""Indicator and interaction features derived from one scored day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonegap.functions import scoring as sc


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (null counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def risk_flags(risk: Column) -> dict[str, Column]:
    return {
        "is_high_risk": flag(risk == "HIGH"),
        "is_medium_risk": flag(risk == "MEDIUM"),
        "is_low_risk": flag(risk == "LOW"),
    }


def score_risk_flags(score: Column, t: sc.Thresholds = sc.FIXED) -> dict[str, Column]:
    """Risk one-hots from the score itself (csv feature set)."""
    return {
        "is_anomaly": flag(score >= t.anomaly_from),
        "is_high_risk": flag(score >= t.high_from),
        "is_medium_risk": flag((score >= t.anomaly_from) & (score < t.high_from)),
        "is_low_risk": flag(score < t.anomaly_from),
    }


def divergence_flags(dtype: Column) -> dict[str, Column]:
    """Pattern one-hots; ``div_high_vix`` holds for any type containing ``vix``."""
    return {
        "div_positive_news_negative_market": flag(dtype == sc.POSITIVE_NEWS_NEGATIVE_MARKET),
        "div_negative_news_positive_market": flag(dtype == sc.NEGATIVE_NEWS_POSITIVE_MARKET),
        "div_moderate_divergence": flag(dtype == sc.MODERATE_DIVERGENCE),
        "div_high_vix": flag(dtype.contains("vix")),
    }


def volatility_bands(v: Column, t: sc.Thresholds = sc.FIXED) -> dict[str, Column]:
    """Exactly one band is 1 for a non-null index: panic, high, elevated or normal."""
    return {
        "vix_panic": flag(v > t.vix_panic),
        "vix_high": flag((v > t.vix_elevated) & (v <= t.vix_panic)),
        "vix_elevated": flag((v > t.vix_stress) & (v <= t.vix_elevated)),
        "vix_normal": flag(v <= t.vix_stress),
    }


def interaction_terms(s: Column, r: Column, v: Column, m: Column) -> dict[str, Column]:
    return {
        "sentiment_x_market": s * r,
        "vix_x_divergence": v * m,
        "sentiment_x_vix": s * v,
    }
