"""Run reports on made-up scored days, against a direct walk over the days."""

import datetime as dt
import random

from tonegap.operators.reports import backfill_summary, divergence_streaks


def _scored(spark, n=60, seed=4):
    rng = random.Random(seed)
    rows = []
    for sid in (1, 2):
        day = dt.date(2024, 1, 1)
        for _ in range(n):
            while day.weekday() >= 5:
                day += dt.timedelta(days=1)
            score = rng.choice([0, 15, 50, 55, 70, 90])
            risk = "HIGH" if score >= 70 else "MEDIUM" if score >= 50 else "LOW"
            rows.append((sid, day, score, score >= 50, risk))
            day += dt.timedelta(days=1)
    return rows, spark.createDataFrame(rows, "series_id bigint, day date, anomaly_score int, is_anomaly boolean, risk_level string")


def test_streaks_match_a_walk(spark):
    rows, df = _scored(spark)
    expected = []
    for sid in (1, 2):
        run = []
        for r in [r for r in rows if r[0] == sid] + [(sid, None, 0, False, "LOW")]:
            if r[3]:
                run.append(r)
            elif run:
                peak = max(run, key=lambda x: (x[2], x[1]))
                expected.append((sid, run[0][1], run[-1][1], len(run), peak[2], peak[4], sum(x[4] == "HIGH" for x in run)))
                run = []
    got = sorted(tuple(r) for r in divergence_streaks(df).collect())
    assert got == sorted(expected)


def test_summary_overall_row(spark):
    rows, df = _scored(spark)
    out = {r.series_id: r for r in backfill_summary(df.withColumn("x", df.anomaly_score)).collect()}
    assert out[None].days == len(rows)
    assert out[None].anomaly_days == sum(r[3] for r in rows)
    assert out[None].explained_days == out[None].high_days == sum(r[4] == "HIGH" for r in rows)
    assert out[1].low_confidence_days == 0
