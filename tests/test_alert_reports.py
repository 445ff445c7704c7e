"""Alert outcomes, themes behind anomalies, live explanations and backfills of a day range."""

import datetime as dt

from tonegap.operators import features, sentiment

DAY = dt.date(2024, 1, 1)


def test_outcomes_count_only_days_with_a_full_horizon(spark):
    returns = [0.0, 0.0, -4.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -2.0]
    rows = [(1, DAY + dt.timedelta(i), r, "calm" if i else "fear", "LOW") for i, r in enumerate(returns)]
    metrics = spark.createDataFrame(rows, "series_id long, day date, market_return double, divergence_type string, risk_level string")
    got = {r.divergence_type: r for r in features.alert_outcomes(metrics).collect()}
    # Three days have seven later rows: losses of 4, then 4, then 2.
    assert (got["fear"].days, got["fear"].crash_days, got["fear"].severe_days, got["fear"].lift) == (1, 1, 0, 1.5)
    assert (got["calm"].days, got["calm"].crash_days, got["calm"].mean_future_drop) == (2, 1, -3.0)
    assert features.alert_outcomes(metrics.limit(0)).count() == 0


def test_themes_of_an_anomalous_day(spark):
    rows = [
        ("a", 20240101001500, 1, "ECON_X,12; TAX ,3;TAX;;", "-2.5,1"),
        ("a", 20240101001500, 1, "ECON_X,12; TAX ,3;TAX;;", "-2.5,1"),
        ("b", 20240101003000, 1, "ECON_X;", "-1.5"),
        ("c", 20240102003000, 1, "ECON_X;", "1.0"),
        ("d", 20240101003000, 1, "ECON_X;", None),
    ]
    articles = spark.createDataFrame(rows, "record_id string, gkg_date long, series_id long, themes string, v2tone string")
    anomalies = spark.createDataFrame([(1, DAY, "fear"), (2, DAY, "fear")], "series_id long, day date, divergence_type string")
    got = {r.theme: r for r in sentiment.anomaly_themes(anomalies, articles).collect()}
    assert set(got) == {"ECON_X", "TAX"}
    assert (got["ECON_X"].articles, got["ECON_X"].article_share, got["ECON_X"].mean_tone, got["ECON_X"].usual_tone) == (2, 1.0, -2.0, -1.0)
    assert (got["TAX"].articles, got["TAX"].article_share, got["TAX"].mean_tone) == (1, 0.5, -2.5)
