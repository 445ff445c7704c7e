"""Incidents and confirmations of live alerts against plain recomputations on made-up alerts."""

import datetime as dt
import os
import random

from tonegap.operators.alerts import confirm_alerts, incidents
from tonegap.sources.tables import read_table
from tonegap.streaming.detect import live_incidents, run_live_incidents

START = dt.datetime(2024, 3, 1)
DAY = dt.timedelta(days=1)


def test_incidents_are_chains_of_near_alerts(spark):
    dice, alerts = random.Random(1), {}
    for _ in range(160):
        alerts[dice.choice([1, 1, 2]), START + dt.timedelta(minutes=30 * dice.randint(0, 600))] = dice.choice([50, 65, 80])
    rows = [(s, t, score, f"risk{score}", f"type{t.hour}") for (s, t), score in alerts.items()]
    found = incidents(spark.createDataFrame(rows, "series_id long, tick_ts timestamp, anomaly_score int, risk_level string, divergence_type string"))
    expected, chain = [], []
    for row in [*sorted(rows), (0, START, 0, "", "")]:
        if chain and (row[0] != chain[-1][0] or row[1] - chain[-1][1] >= dt.timedelta(minutes=90)):
            peak = max(chain, key=lambda r: (r[2], -r[1].timestamp()))
            expected.append((chain[0][0], chain[0][1], chain[-1][1], len(chain), peak[2], peak[1], peak[3], peak[4]))
            chain = []
        chain.append(row)
    assert sorted(map(tuple, found.collect())) == expected


def test_streamed_incidents_do_not_depend_on_arrival(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    whole = sorted(map(tuple, live_incidents(spark, tables).collect()))
    source, folder = read_table(spark, tables, "live_snapshots"), f"{scratch}/ticks"
    late, early = source.randomSplit([0.5, 0.5], seed=3)
    for part in (late, early):
        part.repartition(2).write.mode("append").parquet(folder)
        streamed = run_live_incidents(spark, folder, f"{scratch}/lake", max_files=1)
    assert sorted(map(tuple, streamed.collect())) == whole and len(os.listdir(folder)) >= 4


def test_alerts_are_confirmed_as_by_comparing_all(spark):
    dice, first = random.Random(5), START.date()
    alerts = [(i, dice.choice([1, 2, 3]), first + dice.randint(0, 60) * DAY, START, 50 + i % 3) for i in range(120)]
    days = {(s, first + n * DAY): (dice.randint(0, 100), dice.choice([0, 0, 0, 1])) for s in (1, 2) for n in range(70) if dice.random() < 0.4}
    verdicts = spark.createDataFrame([(*key, *value) for key, value in days.items()], "series_id long, day date, anomaly_score int, is_anomaly int")
    found = confirm_alerts(spark.createDataFrame(alerts, "write_id long, series_id long, day date, alert_ts timestamp, alert_score int"), verdicts)
    rows = {r.write_id: tuple(r)[5:] for r in found.collect()}
    for number, series, day, *_ in alerts:
        near = {d: v for (s, d), v in days.items() if s == series and day <= d <= day + 7 * DAY}
        hits = [d for d, (_, anomalous) in near.items() if anomalous]
        outcome = "same_day" if day in hits else "later" if hits else "none" if near else "unchecked"
        assert rows[number] == (near.get(day, (None,))[0], len(near), len(hits), min(hits, default=None), outcome)
