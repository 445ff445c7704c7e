"""Splits and metrics against brute-force definitions."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tonegap.operators import evaluation as ev
from tonegap.operators.splits import chronological_split, stratified_split, holdout_quota


def _rows(spark, n, positives, series=1):
    base = dt.date(2020, 1, 1)
    rows = [(series, base + dt.timedelta(days=i), 1 if i < positives else 0) for i in range(n)]
    return spark.createDataFrame(rows, "series_id bigint, date date, did_crash int")


def test_chronological_262_rows(spark):
    out = chronological_split(_rows(spark, 262, 10))
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 209, "test": 53}
    last_train = out.where(F.col("split") == "train").agg(F.max("date")).first()[0]
    first_test = out.where(F.col("split") == "test").agg(F.min("date")).first()[0]
    assert last_train < first_test


@pytest.mark.parametrize("n,pos", [(262, 57), (15, 4), (7, 0), (1000, 333)])
def test_stratified_quotas_and_determinism(spark, n, pos):
    rows = _rows(spark, n, pos)
    a = stratified_split(rows, buckets=8)
    b = stratified_split(rows.repartition(5).orderBy(F.rand(1)), buckets=8)
    got = {(r.did_crash, r.split): r["count"] for r in a.groupBy("did_crash", "split").count().collect()}
    for cls, k in ((1, pos), (0, n - pos)):
        if k:
            assert got.get((cls, "test"), 0) == holdout_quota(k)
            assert got.get((cls, "train"), 0) == k - holdout_quota(k)
    def picked(df):
        return sorted((r.series_id, r.date, r.split) for r in df.collect())

    assert picked(a) == picked(b)
    assert a.count() == n


def test_published_confusion_matrix(spark):
    counts = spark.createDataFrame([(39, 3, 7, 4)], "tn bigint, fp bigint, fn bigint, tp bigint")
    m = ev.binary_metrics(counts).first()
    assert m.accuracy == pytest.approx(43 / 53)
    assert m.precision == pytest.approx(4 / 7)
    assert m.recall == pytest.approx(4 / 11)
    assert m.f1 == pytest.approx(4 / 9)
    rep = {r.label: r for r in ev.classification_report(counts).collect()}
    assert rep["Normal"].support == 42 and rep["Crash"].support == 11 and rep["macro avg"].support == 53
    assert rep["Normal"].precision == pytest.approx(39 / 46)


def test_zero_denominators(spark):
    m = ev.binary_metrics(spark.createDataFrame([(5, 0, 0, 0)], "tn bigint, fp bigint, fn bigint, tp bigint")).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_auc_matches_pairs(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 1), rng.choice([0.0, 0.15, 0.5, 0.5, 0.7, 1.0, rng.random()])) for _ in range(300)]
    df = spark.createDataFrame(rows, "actual int, probability double")
    pos = [p for a, p in rows if a == 1]
    neg = [p for a, p in rows if a == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    got = ev.roc_auc(df, buckets=16).first()
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert (got.positives, got.negatives) == (len(pos), len(neg))


def test_auc_null_without_a_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.9)], "actual int, probability double")
    assert ev.roc_auc(df).first().auc is None


def test_auc_of_groups_counts_pairs(spark):
    rng = random.Random(8)
    rows = [(g, rng.randint(0, 1) if g else 0, rng.choice([0.0, 0.2, 0.2001, 0.7, 1.0, rng.random()])) for g in (0, 1, 2) for _ in range(150)]
    df = spark.createDataFrame(rows, "g int, actual int, probability double")
    found = {r.g: r.auc for r in ev.auc_of_groups(df, ["g"], buckets=8).collect()}
    assert found[0] is None
    for g in (1, 2):
        crashes, normal = ([p for h, a, p in rows if h == g and a == label] for label in (1, 0))
        won = sum((p > n) + (p == n) / 2 for p in crashes for n in normal)
        assert found[g] == pytest.approx(won / len(crashes) / len(normal), abs=1e-12)
