"""Scoring rules on hand-picked signals: every strict bound, cap and default."""

import pytest
from pyspark.sql import functions as F

from tonegap.functions import scoring as sc

# (sentiment, return, vix) -> (score, risk, type), with the fixed thresholds -0.06 / -0.45.
CASES = [
    (-0.31, 1.2, 18.5, 0, "LOW", "none"),
    (-0.18, -2.5, 21.3, 50, "MEDIUM", "moderate_divergence_with_stress"),
    (-0.6, 2.0, 28, 90, "HIGH", "negative_news_positive_market"),
    (0, -1, 15, 50, "MEDIUM", "positive_news_negative_market"),
    (-0.06, -1, 15, 0, "LOW", "none"),
    (-0.45, 1, 15, 0, "LOW", "none"),
    (0, -0.5, 15, 0, "LOW", "none"),
    (-0.5, 0.5, 15, 0, "LOW", "none"),
    (-0.5, 1, 15, 40, "LOW", "negative_news_positive_market"),
    (0, 0, 20, 0, "LOW", "none"),
    (0, 0, 25, 15, "LOW", "none"),
    (0, 0, 35, 30, "LOW", "high_vix"),
    (0, 0, 35.01, 50, "MEDIUM", "panic_level_vix"),
    (0, -2.5, 15, 50, "MEDIUM", "positive_news_negative_market"),
    (0, -5, 15, 70, "HIGH", "positive_news_negative_market"),
    (0, 3, 15, 20, "LOW", "none"),
    (1, -3, 40, 100, "HIGH", "positive_news_negative_market"),
    (-0.25, 1.25, 21, 15, "LOW", "none"),
    (-2.2, -0.7, 21, 50, "MEDIUM", "moderate_divergence_with_stress"),
]


def test_rule_table(spark):
    df = spark.createDataFrame([tuple(float(x) for x in c[:3]) for c in CASES], "s double, r double, v double")
    cols = sc.score_columns(F.col("s"), F.col("r"), F.col("v"))
    got = df.select("s", "r", "v", *[c.alias(k) for k, c in cols.items()]).collect()
    by_input = {(g.s, g.r, g.v): g for g in got}
    for s, r, v, score, risk, dtype in CASES:
        g = by_input[(float(s), float(r), float(v))]
        assert (g.anomaly_score, g.risk_level, g.divergence_type) == (score, risk, dtype), (s, r, v)
        assert g.is_anomaly == (score >= 50)
        assert 0 <= g.anomaly_score <= 100


def test_magnitude_is_rounded_half_even(spark):
    df = spark.createDataFrame([(0.0, -0.125), (0.0, 2.675), (-0.3062, 1.6516)], "s double, r double")
    got = df.select(sc.score_columns(F.col("s"), F.col("r"), F.lit(15.0))["divergence_magnitude"].alias("m")).collect()
    # 0.125 and 2.675 are exact halves in cents (2.675 * 100 is exactly 267.5), so both go to the even cent.
    assert [g.m for g in got] == [0.12, 2.68, 1.96]


@pytest.mark.parametrize("v,points", [(20.0, 0), (20.01, 15), (25.0, 15), (25.5, 30), (35.0, 30), (36.0, 50)])
def test_vix_points(spark, v, points):
    assert spark.range(1).select(sc.vix_points(F.lit(v)).alias("p")).first().p == points
