"""The divergence scoring rules as column expressions.

With ``s`` the news sentiment, ``r`` the market return in percent, ``v`` the
volatility index and ``m = |s - r|`` (unrounded), a day collects points from
three rules and is an anomaly from 50 points on.  Every comparison is made on
unrounded doubles and is strict.  A null input never matches a rule, the same
way a NaN fails every comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonegap.functions.numeric import round_half_even

# Divergence type names, in rule order.
POSITIVE_NEWS_NEGATIVE_MARKET = "positive_news_negative_market"
NEGATIVE_NEWS_POSITIVE_MARKET = "negative_news_positive_market"
MODERATE_DIVERGENCE = "moderate_divergence_with_stress"
PANIC_LEVEL_VIX = "panic_level_vix"
HIGH_VIX = "high_vix"
NO_DIVERGENCE = "none"


@dataclass(frozen=True)
class Thresholds:
    """Rule constants.  ``sentiment_high``/``sentiment_low`` are the news cut-offs.

    The defaults are the fixed values used by the live and csv scorers; the
    backfill replaces the two news cut-offs with calibrated per-series values.
    """

    sentiment_high: float = -0.06
    sentiment_low: float = -0.45
    market_move: float = 0.5
    magnitude_stress: float = 1.5
    vix_stress: float = 20.0
    vix_elevated: float = 25.0
    vix_panic: float = 35.0
    magnitude_bonus: float = 2.5
    anomaly_from: int = 50
    high_from: int = 70


FIXED = Thresholds()


def magnitude(s: Column, r: Column) -> Column:
    """Unrounded distance between sentiment and return."""
    return F.abs(s - r)


def pattern_points(s: Column, r: Column, v: Column, hi: Column, lo: Column, t: Thresholds = FIXED) -> Column:
    m = magnitude(s, r)
    return (
        F.when((s > hi) & (r < -t.market_move), F.lit(50))
        .when((s < lo) & (r > t.market_move), F.lit(40))
        .when((m > t.magnitude_stress) & (v > t.vix_stress), F.lit(35))
        .otherwise(F.lit(0))
    )


def pattern_type(s: Column, r: Column, v: Column, hi: Column, lo: Column, t: Thresholds = FIXED) -> Column:
    m = magnitude(s, r)
    return (
        F.when((s > hi) & (r < -t.market_move), F.lit(POSITIVE_NEWS_NEGATIVE_MARKET))
        .when((s < lo) & (r > t.market_move), F.lit(NEGATIVE_NEWS_POSITIVE_MARKET))
        .when((m > t.magnitude_stress) & (v > t.vix_stress), F.lit(MODERATE_DIVERGENCE))
        .otherwise(F.lit(NO_DIVERGENCE))
    )


def vix_points(v: Column, t: Thresholds = FIXED) -> Column:
    return (
        F.when(v > t.vix_panic, F.lit(50))
        .when(v > t.vix_elevated, F.lit(30))
        .when(v > t.vix_stress, F.lit(15))
        .otherwise(F.lit(0))
    )


def type_after_vix(ptype: Column, v: Column, t: Thresholds = FIXED) -> Column:
    """A type still ``none`` becomes ``panic_level_vix`` or ``high_vix`` on a high index."""
    return F.when(
        ptype == NO_DIVERGENCE,
        F.when(v > t.vix_panic, F.lit(PANIC_LEVEL_VIX))
        .when(v > t.vix_elevated, F.lit(HIGH_VIX))
        .otherwise(F.lit(NO_DIVERGENCE)),
    ).otherwise(ptype)


def magnitude_points(s: Column, r: Column, t: Thresholds = FIXED) -> Column:
    # The rule's larger bonus above a magnitude of 4 sits behind the 2.5 test and
    # can never fire, so the bonus is always 20.
    return F.when(magnitude(s, r) > t.magnitude_bonus, F.lit(20)).otherwise(F.lit(0))


def total_score(pattern: Column, vix: Column, mag: Column) -> Column:
    return F.least(pattern + vix + mag, F.lit(100)).cast("int")


def risk_level(score: Column, t: Thresholds = FIXED) -> Column:
    return (
        F.when(score >= t.high_from, F.lit("HIGH"))
        .when(score >= t.anomaly_from, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def score_columns(
    s: Column,
    r: Column,
    v: Column,
    hi: Column | float | None = None,
    lo: Column | float | None = None,
    t: Thresholds = FIXED,
    round_magnitude: bool = True,
) -> dict[str, Column]:
    """All scoring outputs for signals ``s, r, v`` as a name-to-column mapping.

    ``hi``/``lo`` default to the fixed thresholds; pass columns for calibrated
    per-series values.  ``round_magnitude=False`` keeps the unrounded distance,
    as the csv feature set does.
    """
    hi_c = F.lit(t.sentiment_high if hi is None else hi) if not isinstance(hi, Column) else hi
    lo_c = F.lit(t.sentiment_low if lo is None else lo) if not isinstance(lo, Column) else lo
    pts = pattern_points(s, r, v, hi_c, lo_c, t)
    score = total_score(pts, vix_points(v, t), magnitude_points(s, r, t))
    m = magnitude(s, r)
    return {
        "anomaly_score": score,
        "is_anomaly": score >= t.anomaly_from,
        "risk_level": risk_level(score, t),
        "divergence_type": type_after_vix(pattern_type(s, r, v, hi_c, lo_c, t), v, t),
        "divergence_magnitude": round_half_even(m, 2) if round_magnitude else m,
    }
