"""Theme rules, tone parsing and the daily tone mean on made-up articles."""

import datetime as dt

from pyspark.sql import functions as F

from tonegap.functions.themes import econ_backfill, econ_live
from tonegap.operators.sentiment import daily_sentiment, low_confidence_days
from tonegap.sources.news import article_tone, scan_news_range
from tonegap.sources.tables import NEWS_ARTICLES


def _articles(spark, rows):
    full = [
        (rid, gkg, sid, None, "https://example.test/" + rid, themes, tone, "a.zip", dt.datetime(2024, 1, 1))
        for rid, gkg, sid, themes, tone in rows
    ]
    return spark.createDataFrame(full, NEWS_ARTICLES)


def test_theme_rules(spark):
    themes = ["ECON", "ECONOMY", "econ_x", "Market_watch", "TAX_FNCACT;", None, "", "X;ECON"]
    df = spark.createDataFrame([(t,) for t in themes], "t string")
    got = df.select("t", econ_backfill(F.col("t")).alias("b"), econ_live(F.col("t")).alias("l")).collect()
    res = {g.t: (g.b, g.l) for g in got}
    assert res["ECON"] == (False, True)
    assert res["ECONOMY"] == (True, True)
    assert res["econ_x"] == (False, False)
    assert res["Market_watch"] == (False, False)
    assert res["TAX_FNCACT;"] == (False, True)
    assert res[None] == (False, False)
    assert res[""] == (False, False)
    assert res["X;ECON"] == (False, True)


def test_tone_parsing(spark):
    tones = {"a": "1.5,2,3", "b": " -2.25,1", "c": "n/a,0,0", "d": "", "e": None, "f": "1.5e0x,1", "g": "42.0", "h": "bad"}
    df = _articles(spark, [(k, 20240102120000, 1, "ECONOMY;", v) for k, v in tones.items()])
    got = {r.record_id: r.tone for r in article_tone(df).collect()}
    assert got == {"a": 1.5, "b": -2.25, "c": None, "d": None, "e": None, "f": None, "g": 42.0, "h": None}


def test_daily_mean_counts_and_clamp(spark):
    rows = [
        ("a1", 20240102100000, 1, "ECONOMY;", "1.0,x"),
        ("a2", 20240102110000, 1, "ECONOMY;", "bad"),
        ("a3", 20240102120000, 1, "ECONOMY;", "2.0"),
        ("a3", 20240102120000, 1, "ECONOMY;", "2.0"),  # a repeated delivery
        ("b1", 20240103100000, 1, "STOCKS;", "12"),
        ("b2", 20240103110000, 1, "STOCKS;", "14"),
        ("c1", 20240104100000, 1, "FINANCE;", "bad"),
        ("d1", 20240105100000, 1, "SPORTS;", "5.0"),
        ("e1", 20240108100000, 1, "FINANCE;", "0.125"),
        ("e2", 20240108110000, 1, "FINANCE;", "-0.0"),
    ]
    out = {r.day: r for r in daily_sentiment(_articles(spark, rows)).collect()}
    d = dt.date
    assert (out[d(2024, 1, 2)].sentiment, out[d(2024, 1, 2)].article_count, out[d(2024, 1, 2)].parsed_count) == (1.5, 3, 2)
    assert out[d(2024, 1, 3)].sentiment == 10.0
    assert (out[d(2024, 1, 4)].sentiment, out[d(2024, 1, 4)].parsed_count) == (0.0, 0)
    assert d(2024, 1, 5) not in out
    assert out[d(2024, 1, 8)].sentiment == 0.06  # 0.0625 exactly -> 0.06
    low = low_confidence_days(daily_sentiment(_articles(spark, rows)), 3).first()
    assert (low.days, low.low_confidence_days) == (4, 3)


def test_scan_range_is_inclusive_and_distinct(spark):
    rows = [
        ("x0", 20230101235959, 1, "ECONOMY;", "1"),
        ("x1", 20230102000000, 1, "ECONOMY;", "1"),
        ("x1", 20230102000000, 1, "ECONOMY;", "1"),
        ("x2", 20241231235959, 1, "ECONOMY;", "1"),
        ("x3", 20250101000000, 1, "ECONOMY;", "1"),
    ]
    got = scan_news_range(_articles(spark, rows), dt.date(2023, 1, 2), dt.date(2024, 12, 31))
    assert sorted(r.record_id for r in got.collect()) == ["x1", "x2"]
