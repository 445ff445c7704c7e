"""As-of lookups against a brute-force search, and the return and volatility rules."""

import datetime as dt
import random

from tonegap.operators.align import asof_volatility, daily_return
from tonegap.operators.asof import asof_join


def _cal(spark, days, series=(1,)):
    return spark.createDataFrame([(s, d) for s in series for d in days], "series_id bigint, day date")


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    start = dt.date(2024, 1, 1)
    bars = {}
    for s in (1, 2, 3):
        for k in range(120):
            if rng.random() < 0.6:
                bars[(s, start + dt.timedelta(days=k))] = round(rng.uniform(50, 150), 2)
    right = spark.createDataFrame([(s, d, c) for (s, d), c in bars.items()], "series_id bigint, bar_date date, close double")
    days = [start + dt.timedelta(days=k) for k in range(130)]
    left = _cal(spark, days, (1, 2, 3, 4))
    got = {
        (r.series_id, r.day): (r.h.bar_date, r.h.close) if r.h else None
        for r in asof_join(left, right, ["series_id"], "day", "bar_date", ["close"], 1, 5, "h").collect()
    }
    for s in (1, 2, 3, 4):
        for d in days:
            cands = [(bd, c) for (ss, bd), c in bars.items() if ss == s and 1 <= (d - bd).days <= 5]
            assert got[(s, d)] == (max(cands) if cands else None), (s, d)


def test_return_repeats_nothing_across_a_missing_bar(spark):
    fri, mon, tue = dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    bars = spark.createDataFrame([(1, fri, 100.0), (1, tue, 102.0)], "series_id bigint, bar_date date, close double")
    got = {r.day: (r.market_return, r.return_imputed) for r in daily_return(_cal(spark, [mon, tue]), bars).collect()}
    assert got[mon] == (0.0, False)
    assert got[tue] == (2.0, False)


def test_return_previous_close_window(spark):
    d = dt.date(2024, 3, 20)
    for gap, expected in ((14, 2.0), (15, 0.0)):
        bars = spark.createDataFrame(
            [(1, d, 102.0), (1, d - dt.timedelta(days=gap), 100.0)], "series_id bigint, bar_date date, close double"
        )
        r = daily_return(_cal(spark, [d]), bars).first()
        assert r.market_return == expected
        assert r.return_imputed == (expected == 0.0)


def test_return_zero_previous_close_is_imputed(spark):
    d = dt.date(2024, 3, 20)
    bars = spark.createDataFrame([(1, d, 5.0), (1, d - dt.timedelta(days=1), 0.0)], "series_id bigint, bar_date date, close double")
    r = daily_return(_cal(spark, [d]), bars).first()
    assert (r.market_return, r.return_imputed) == (0.0, True)


def test_volatility_window_and_default(spark):
    d = dt.date(2024, 3, 20)
    for gap, expected in ((7, (30.0, False)), (8, (20.0, True))):
        vol = spark.createDataFrame([(1, d - dt.timedelta(days=gap), 30.0)], "series_id bigint, obs_date date, vix double")
        r = asof_volatility(_cal(spark, [d]), vol).first()
        assert (r.vix, r.vix_imputed) == expected
