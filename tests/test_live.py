"""Live operators: archive decoding, newest archive per tick, payload window, confidence."""

import datetime as dt
import io
import zipfile

import pytest

from tonegap.operators import live as lv
from tonegap.operators.sentiment import snapshot_sentiment
from tonegap.sources.market import read_price_chart
from tonegap.sources.news import read_news_archives
from tonegap.sources.tables import CHART_PAYLOADS, NEWS_ARCHIVES


def _line(rid, themes, tone, fields=27):
    parts = [rid, "20241231030000"] + [""] * (fields - 2)
    parts[6], parts[15] = themes, tone
    return "\t".join(parts[:fields])


def _zip(text: bytes, extra_member: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("first.csv", text)
        if extra_member:
            zf.writestr("second.csv", _line("ignored", "ECONOMY;", "9.0").encode())
    return buf.getvalue()


def test_archive_lines_and_snapshot_mean(spark):
    # Made-up archive lines: one has invalid UTF-8 bytes, one is too short, one has a bad tone.
    body = "\n".join(
        [
            _line("r1", "ECON_X;", "1.0,2"),
            _line("r2", "TAX;", " 2.0,1"),
            "short\tline",
            _line("r3", "SPORTS;", "5.0"),
            _line("r4", "ECONOMY;", "bad"),
            "",
        ]
    ).encode()
    body = body.replace(b"r2", b"r\xff2")
    rows = [("a.zip", dt.datetime(2024, 12, 31, 3), 10, _zip(body, True)), ("b.zip", dt.datetime(2024, 12, 31, 4), 1, _zip(b""))]
    archives = spark.createDataFrame(rows, NEWS_ARCHIVES)
    lines = read_news_archives(archives)
    got = sorted((r.archive_name, r.line_no, r.record_id, r.tone_text) for r in lines.collect())
    assert got == [("a.zip", 1, "r1", "1.0,2"), ("a.zip", 2, "r2", " 2.0,1"), ("a.zip", 4, "r3", "5.0"), ("a.zip", 5, "r4", "bad")]
    snap = {r.archive_name: (r.sentiment, r.tone_count) for r in snapshot_sentiment(archives, lines).collect()}
    assert snap == {"a.zip": (1.5, 2), "b.zip": (0.0, 0)}


def test_newest_archive_per_tick(spark):
    t = dt.datetime
    arch = spark.createDataFrame(
        [
            ("x", t(2024, 12, 29, 23, 0), 1.0),
            ("a", t(2024, 12, 31, 9, 0), 2.0),
            ("b", t(2024, 12, 31, 9, 0), 3.0),
            ("c", t(2024, 12, 31, 10, 0), 4.0),
        ],
        "archive_name string, published_at timestamp, sentiment double",
    )
    ticks = spark.createDataFrame(
        [(t(2024, 12, 29, 22, 0),), (t(2024, 12, 30, 12, 0),), (t(2024, 12, 31, 9, 0),), (t(2024, 12, 31, 9, 30),), (t(2024, 12, 31, 10, 0),)],
        "tick_ts timestamp",
    )
    got = {r.tick_ts: (r.archive_name, r.sentiment) for r in lv.latest_archive_sentiment(ticks, arch).collect()}
    assert got[t(2024, 12, 29, 22, 0)] == (None, 0.0)
    assert got[t(2024, 12, 30, 12, 0)] == ("x", 1.0)
    assert got[t(2024, 12, 31, 9, 0)] == ("b", 3.0)
    assert got[t(2024, 12, 31, 9, 30)] == ("b", 3.0)
    assert got[t(2024, 12, 31, 10, 0)] == ("c", 4.0)


def test_payload_window(spark):
    t = dt.datetime
    ticks = spark.createDataFrame([(1, t(2024, 12, 31, 10, 0)), (1, t(2024, 12, 31, 11, 15))], "series_id bigint, tick_ts timestamp")
    pays = spark.createDataFrame(
        [(1, t(2024, 12, 31, 10, 0, 5), 1.0, 10.0), (1, t(2024, 12, 31, 10, 29, 59), 2.0, 11.0),
         (1, t(2024, 12, 31, 10, 30), 3.0, 12.0), (2, t(2024, 12, 31, 11, 20), 9.0, 9.0)],
        "series_id bigint, fetched_at timestamp, market_return double, close double",
    )
    got = {r.tick_ts: (r.market_return, r.close) for r in lv.payload_for_ticks(ticks, pays).collect()}
    assert got[t(2024, 12, 31, 10, 0)] == (2.0, 11.0)
    assert got[t(2024, 12, 31, 11, 15)] == (0.0, 0.0)


def test_latest_return_cases(spark):
    def payload(closes):
        return {"chart": {"result": [{"meta": None, "timestamp": None, "indicators": {"quote": [{"close": closes, "volume": None}]}}], "error": None}}

    t = dt.datetime(2024, 12, 31, 10)
    rows = [(1, t, payload([100.0, None, 102.0])), (2, t, payload([100.0])), (3, t, payload([0.0, 5.0])),
            (4, t, {"chart": {"result": None, "error": {"code": "Not Found", "description": "x"}}})]
    chart = read_price_chart(spark.createDataFrame(rows, CHART_PAYLOADS))
    got = {r.series_id: (r.market_return, r.close, r.return_available) for r in lv.latest_return(chart).collect()}
    assert got == {1: (2.0, 102.0, True), 2: (0.0, 0.0, False), 3: (0.0, 0.0, False), 4: (0.0, 0.0, False)}
    assert {r.series_id: r.error_code for r in chart.collect()}[4] == "Not Found"


@pytest.mark.parametrize("p,flag,grade", [(0.3, False, "medium"), (0.5, False, "medium"), (0.7, True, "medium"),
                                          (0.71, True, "high"), (0.29, False, "high"), (None, False, "unavailable")])
def test_confidence(spark, p, flag, grade):
    df = spark.createDataFrame([(p,)], "crash_probability double")
    r = lv.prediction_confidence(df).first()
    assert (r.crash_predicted, r.confidence) == (flag, grade)
