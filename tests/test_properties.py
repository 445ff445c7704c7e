"""Properties over real tables: bounds, one-hot flags, order and partition invariance, no look-ahead."""

import datetime as dt

from pyspark.sql import functions as F

from tonegap.operators import features as feat
from tonegap.operators.sentiment import daily_sentiment
from tonegap.plans import backfill, features
from tonegap.sources.tables import read_table


def test_scores_bounded_and_flags_one_hot(spark, data_root):
    tables = f"{data_root}/sf0.001"
    scored = backfill.anomaly_score(spark, tables)
    bad = scored.where((F.col("anomaly_score") < 0) | (F.col("anomaly_score") > 100)).count()
    assert bad == 0
    gold = features.gold_rows(spark, tables)
    sums = gold.select((F.col("is_high_risk") + F.col("is_medium_risk") + F.col("is_low_risk")).alias("s"))
    assert {r.s for r in sums.distinct().collect()} == {1}
    bands = gold.select((F.col("vix_panic") + F.col("vix_high") + F.col("vix_elevated") + F.col("vix_normal")).alias("s"))
    assert {r.s for r in bands.distinct().collect()} == {1}


def test_daily_sentiment_ignores_order_and_partitions(spark, data_root):
    arts = read_table(spark, f"{data_root}/sf0.01", "news_articles")
    a = sorted(tuple(r) for r in daily_sentiment(arts).collect())
    shuffled = arts.repartition(13).orderBy(F.rand(3))
    b = sorted(tuple(r) for r in daily_sentiment(shuffled.unionByName(shuffled.limit(50))).collect())
    assert a == b


def test_trailing_features_do_not_look_ahead(spark, data_root):
    state = features.store_state(spark, f"{data_root}/sf0.001")
    cutoff = dt.date(2024, 11, 1)
    cols = {**feat.rolling_mean_columns(), **feat.lag_columns()}
    full = state.select("series_id", "day", *[c.alias(k) for k, c in cols.items()]).where(F.col("day") < cutoff)
    changed = state.withColumn(
        "sentiment", F.when(F.col("day") >= cutoff, F.col("sentiment") + 5.0).otherwise(F.col("sentiment"))
    )
    part = changed.select("series_id", "day", *[c.alias(k) for k, c in cols.items()]).where(F.col("day") < cutoff)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, part.collect()))
