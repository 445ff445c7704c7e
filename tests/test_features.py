"""Window features and forward labels on made-up series."""

import datetime as dt

from pyspark.sql import functions as F

from tonegap.operators import features as feat


def _series(spark, values, col="market_return", series_id=1):
    base = dt.date(2024, 1, 1)
    rows = [(series_id, base + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"series_id bigint, day date, {col} double")
    for other in ("sentiment", "market_return", "vix"):
        if other != col:
            df = df.withColumn(other, F.lit(1.0))
    return df


def test_rolling_partial_frames(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0], col="sentiment")
    got = [r.a for r in df.select(feat.rolling_mean_columns()["sentiment_3day_avg"].alias("a"), "day").orderBy("day").collect()]
    assert got == [1.0, 1.5, 2.0, 3.0]


def test_filled_lags(spark):
    df = _series(spark, [5.0, 6.0, None, 8.0], col="sentiment")
    got = [r.p for r in df.select(feat.filled_lag_columns()["prev_sentiment"].alias("p"), "day").orderBy("day").collect()]
    assert got == [5.0, 5.0, 6.0, 5.0]


def test_forward_drop_and_labels(spark):
    df = _series(spark, [0.0, -2.0, 10.0, -1.5])
    out = df.withColumn("drop", feat.forward_drop_column()).withColumns(feat.crash_label_columns(F.col("drop")))
    rows = out.orderBy("day").collect()
    assert rows[0].drop == -3.5 and rows[0].did_crash == 1 and rows[0].crash_severity == "moderate"
    assert rows[-1].drop == 0.0 and rows[-1].did_crash == 0 and rows[-1].crash_severity == "none"


def test_label_bounds_are_strict(spark):
    df = spark.createDataFrame([(-3.0,), (-5.0,), (-5.01,), (-3.01,)], "d double")
    got = [tuple(r) for r in df.select(*[c.alias(k) for k, c in feat.crash_label_columns(F.col("d")).items()]).collect()]
    assert got == [(0, "none"), (1, "moderate"), (1, "severe"), (1, "moderate")]


def test_exact_sum_gives_exact_minus_three(spark):
    df = _series(spark, [0.0, -1.1, -0.7, -1.2, 0.5])
    first = df.withColumn("drop", feat.forward_drop_column()).orderBy("day").first()
    assert first.drop == -3.0
    assert first.drop >= -3.0  # not a crash


def test_series_do_not_mix(spark):
    a = _series(spark, [1.0, 2.0, 3.0], col="sentiment", series_id=1)
    b = _series(spark, [100.0, 200.0], col="sentiment", series_id=2)
    out = a.unionByName(b).select("series_id", "day", feat.lag_columns()["prev_day_sentiment"].alias("p"))
    got = {(r.series_id, r.day.day): r.p for r in out.collect()}
    assert got[(2, 1)] is None and got[(2, 2)] == 100.0 and got[(1, 1)] is None
