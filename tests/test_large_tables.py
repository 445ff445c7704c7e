"""What only shows on tables of many files, many series or repeated runs, and inputs at the edge of their types."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tonegap.functions.numeric import exact_mean
from tonegap.operators.evaluation import roc_auc
from tonegap.plans import live
from tonegap.streaming.sentiment import stream_sentiment


def test_runs_are_told_apart_by_their_ticks(spark):
    def key(*ticks):
        return live._run_key(spark.createDataFrame(ticks, "series_id long, tick_ts timestamp"))

    early, late = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)
    assert key((1, early), (2, early)) == key((2, early), (1, early))
    assert len({key((1, early)), key((2, early)), key((1, late))}) == 3


def test_a_huge_tone_does_not_stop_the_mean(spark):
    df = spark.createDataFrame([(Decimal("1e15"), 1), (Decimal("-1e15"), 2), (Decimal("3"), 2)], "t decimal(38,12), n long")
    means = [r.m for r in df.select(exact_mean(F.col("t"), F.col("n")).alias("m")).collect()]
    assert means[0] > 10 and means[1] < -10 and means[2] == Decimal("1.5")


def test_auc_of_no_rows_is_null(spark):
    empty = spark.createDataFrame(pd.DataFrame({"actual": [], "probability": []}), "actual int, probability double")
    row = roc_auc(empty).first()
    assert (row.auc, row.positives, row.negatives) == (None, 0, 0)
