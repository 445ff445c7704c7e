"""The daily-metrics store: replayed write log and the two conditional writers."""

import datetime as dt
import random
from tonegap.sources.metrics import surviving_writes
from tonegap.sources.tables import METRIC_WRITES


def _writes(spark, rows):
    full = []
    for wid, sid, day, writer, metric_id in rows:
        full.append(
            (wid, sid, day, f"{day}T12:00:00+00:00", writer, metric_id, "0.1", "0.2", "20.0", "0", "false", "LOW",
             "none", "0.1", "src", dt.datetime(2024, 1, 1))
        )
    return spark.createDataFrame(full, METRIC_WRITES)


def _replay(rows):
    state = {}
    for wid, sid, day, writer, metric_id in sorted(rows):
        key = (sid, day)
        cur = state.get(key)
        if writer == "live" or cur is None or cur[1] is None:
            state[key] = (wid, metric_id)
    return {k: v[0] for k, v in state.items()}


def test_replay_matches_brute_force(spark):
    rng = random.Random(3)
    rows, wid = [], 0
    for sid in (1, 2):
        for day in ("2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05"):
            for _ in range(rng.randint(1, 6)):
                wid += 1
                writer = rng.choice(["live", "backfill", "backfill"])
                metric_id = None if writer == "live" or rng.random() < 0.2 else f"daily_{day.replace('-', '')}"
                rows.append((wid, sid, day, writer, metric_id))
    rng.shuffle(rows)
    got = {(r.series_id, r.date): r.write_id for r in surviving_writes(_writes(spark, rows)).collect()}
    assert got == _replay(rows)


def test_writer_rules(spark):
    # backfill then backfill: the first stays; live then backfill: backfill wins; anything then live: live wins.
    rows = [
        (1, 1, "2024-01-02", "backfill", "daily_20240102"),
        (2, 1, "2024-01-02", "backfill", "daily_20240102"),
        (3, 1, "2024-01-03", "live", None),
        (4, 1, "2024-01-03", "backfill", "daily_20240103"),
        (5, 1, "2024-01-04", "backfill", "daily_20240104"),
        (6, 1, "2024-01-04", "live", None),
    ]
    got = {r.date: r.write_id for r in surviving_writes(_writes(spark, rows)).collect()}
    assert got == {"2024-01-02": 1, "2024-01-03": 4, "2024-01-04": 6}


def _scored(spark, rows):
    return spark.createDataFrame(
        rows,
        "series_id bigint, day date, sentiment double, market_return double, vix double, anomaly_score int, "
        "risk_level string, divergence_type string, divergence_magnitude double",
    )
