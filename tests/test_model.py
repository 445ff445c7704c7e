"""The boosted-tree model learns a planted signal and survives save and load."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tonegap.operators import evaluation as ev
from tonegap.operators import model as ml
from tonegap.operators.features import GOLD_FEATURES
from tonegap.plans import training


def _planted(spark):
    """Made-up gold rows whose crashes depend on the market return only."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        vals = [rng.uniform(-1, 1) for _ in GOLD_FEATURES]
        label = 1 if vals[1] < -0.2 else 0
        rows.append((1, dt.date(2020, 1, 1) + dt.timedelta(days=i), label, *vals))
    schema = "series_id bigint, date date, did_crash int, " + ", ".join(f"{c} double" for c in GOLD_FEATURES)
    return spark.createDataFrame(rows, schema)


def test_planted_signal_and_round_trip(spark, scratch):
    df = _planted(spark)
    train, test = df.where(F.col("date") < dt.date(2020, 11, 1)), df.where(F.col("date") >= dt.date(2020, 11, 1))
    model = ml.train_crash_model(train, ml.BoostingParams(rounds=10))
    scored = ml.predict_crash(model, test)
    auc = ev.roc_auc(scored.select("actual", F.col("crash_probability").alias("probability"))).first().auc
    assert auc > 0.95
    ml.save_model(model, f"{scratch}/model")
    again = ml.predict_crash(ml.load_model(f"{scratch}/model"), test)
    a = sorted((r.date, r.crash_probability) for r in scored.collect())
    b = sorted((r.date, r.crash_probability) for r in again.collect())
    assert a == b
    assert all(0.0 <= p <= 1.0 for _, p in a)


def test_progress_ends_with_the_saved_models_auc(spark, scratch):
    flipped = F.when(F.dayofmonth("date") % 9 == 0, 1 - F.col("did_crash")).otherwise(F.col("did_crash"))
    split = F.when(F.month("date") % 3 == 0, "test").otherwise("train")
    gold = _planted(spark).withColumn("did_crash", flipped).withColumn("split", split)
    rows = training.progress_of_split(gold, f"{scratch}/model", ml.BoostingParams(rounds=4, max_depth=2)).orderBy("round").collect()
    assert [r.round for r in rows] == [1, 2, 3, 4] and rows[0].train_auc <= rows[-1].train_auc
    scored = {s: ml.predict_crash(ml.load_model(f"{scratch}/model"), gold.where(F.col("split") == s)) for s in ("train", "test")}
    auc = {s: ev.roc_auc(df.withColumnRenamed("crash_probability", "probability")).first().auc for s, df in scored.items()}
    assert (rows[-1].train_auc, rows[-1].validation_auc) == (auc["train"], auc["test"])
    assert auc["train"] < 1


def test_progress_without_crashes_is_null(spark, scratch):
    gold = _planted(spark).where("did_crash = 0").withColumn("split", F.lit("train"))
    rows = training.progress_of_split(gold, f"{scratch}/model", ml.BoostingParams(rounds=2)).collect()
    assert [tuple(r) for r in rows] == [(1, None, None), (2, None, None)]
