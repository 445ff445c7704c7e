"""Positional percentiles and threshold calibration on made-up daily values."""

import datetime as dt

from tonegap.operators.sentiment import calibrate_thresholds, sentiment_distribution


def _daily(spark, values):
    base = dt.date(2024, 1, 1)
    rows = [(1, base + dt.timedelta(days=i), v, 1, 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id bigint, day date, sentiment double, article_count bigint, parsed_count bigint")


def test_ten_values_and_zeros(spark):
    vals = [round(-1.0 + 0.1 * i, 2) for i in range(10)] + [0.0, 0.0]
    dist = sentiment_distribution(_daily(spark, vals)).first()
    assert dist.n == 10
    assert (dist.p10, dist.p90) == (-0.9, -0.1)
    inst = spark.createDataFrame([(1,), (2,)], "series_id bigint")
    thr = {r.series_id: r for r in calibrate_thresholds(inst, sentiment_distribution(_daily(spark, vals))).collect()}
    assert (thr[1].sentiment_high, thr[1].sentiment_low, thr[1].calibrated) == (-0.1, -0.9, True)
    assert (thr[2].sentiment_high, thr[2].sentiment_low, thr[2].calibrated) == (0.0, -0.5, False)


def test_nine_values_are_not_enough(spark):
    vals = [1.0 * (i + 1) for i in range(9)]
    inst = spark.createDataFrame([(1,)], "series_id bigint")
    r = calibrate_thresholds(inst, sentiment_distribution(_daily(spark, vals))).first()
    assert (r.sentiment_high, r.sentiment_low, r.calibrated) == (0.0, -0.5, False)


def test_floors_apply(spark):
    vals = [-3.0 + 0.1 * i for i in range(20)]
    r = calibrate_thresholds(spark.createDataFrame([(1,)], "series_id bigint"), sentiment_distribution(_daily(spark, vals))).first()
    # p90 (position 18) is -1.2, below the -0.15 floor; p10 (position 2) is -2.8, below -0.45.
    assert (r.sentiment_high, r.sentiment_low) == (-0.15, -2.8)
