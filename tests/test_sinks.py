"""Sinks write, rewrite and read back without duplicates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tonegap.sinks import gold
from tonegap.sources.history import MissingColumnsError, read_history_csv, write_history_csv


def _signals(spark, days, value):
    rows = [(1, d, value, value, 20.0) for d in days]
    return spark.createDataFrame(rows, "series_id bigint, day date, sentiment double, market_return double, vix double")


def test_history_reader_refuses_missing_columns(spark, scratch):
    df = spark.createDataFrame([("2024-01-02", 0.1, 0.2, 20.0, 100.0)], "date string, sentiment double, market_return double, vix double, close_price double")
    write_history_csv(df, f"{scratch}/h")
    with pytest.raises(MissingColumnsError):
        read_history_csv(spark, f"{scratch}/h")
    write_history_csv(df.withColumn("did_crash", F.lit(True)).withColumn("extra", F.lit(1)), f"{scratch}/h2")
    r = read_history_csv(spark, f"{scratch}/h2").first()
    assert r.did_crash is True and r.close_price == 100.0


def test_gold_round_trip_and_rewrite(spark, scratch, data_root):
    from tonegap.plans import features

    tables = f"{data_root}/sf0.001"
    rows = features.gold_rows(spark, tables)
    path = f"{scratch}/gold"
    gold.write_gold(rows, path)
    gold.write_gold(rows, path)
    back = gold.read_gold(spark, path)
    assert back.schema == gold.gold_schema()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.select(*back.columns).collect()))
