"""Replays of the past against plain recomputations, on made-up news, bars and volatility."""

import datetime as dt
import random

import pytest

from tonegap.operators import sentiment
from tonegap.plans import backfill, replay
from tonegap.sources.tables import SCHEMAS

START, END = dt.date(2024, 1, 1), dt.date(2024, 2, 29)
DAY = dt.timedelta(days=1)


def _noon(day, late=0):
    return dt.datetime(day.year, day.month, day.day, 12) + late * DAY


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two series whose articles, bars and observations come late or are corrected now and then."""
    dice, folder = random.Random(12), str(tmp_path_factory.mktemp("tables"))
    articles, bars, values = [], [], []
    for series in (1, 2):
        for number in range(-20, 60):
            day = START + number * DAY

            def late():
                return dice.choice([0, 0, 0, 1, 3])

            for copy in range(dice.randint(0, 3)):
                tone = round(dice.uniform(-3, 3), 2)
                row = (f"{series}-{number}-{copy}", int(day.strftime("%Y%m%d120000")), series, None, "u", "ECON_X;", f"{tone},1", "f", _noon(day, late()))
                articles += [row] * dice.choice([1, 1, 2])
            for version in range(dice.choice([0, 1, 1, 1, 2])):
                close = dice.choice([None, 0.0] + [round(dice.uniform(90, 110), 2)] * 10)
                bars.append((series, "S", day, 1.0, 1.0, 1.0, close, 1, "v", _noon(day, version * 2 + late()) + version * dt.timedelta(hours=1)))
            for version in range(dice.choice([0, 1, 1, 2])):
                text = dice.choice([".", ""] + [str(round(dice.uniform(12, 40), 2))] * 8)
                values.append((series, "V", day.isoformat(), text, day + (late() + 4 * version) * DAY))
    made = {
        "instruments": [(s, "S", "n", "x", "c", None, "V", START, 1.0) for s in (1, 2, 3)],
        "news_articles": articles, "price_bars": bars, "vol_observations": values,
    }
    for name, rows in made.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder, made


def _signals(made, series, day, known):
    """The day's three signals from the rows with an arrival up to ``known`` (None: all rows)."""
    tones = {a[0]: float(a[6].split(",")[0]) for a in made["news_articles"] if a[2] == series and a[1] // 10**6 == int(day.strftime("%Y%m%d")) and (known is None or a[8].date() <= known)}
    tone = round(sum(round(t * 100) for t in tones.values()) / len(tones)) / 100 if tones else 0.0
    bars = [b for b in made["price_bars"] if b[0] == series and b[6] is not None and b[2] >= START - 10 * DAY and (known is None or b[9].date() <= known)]
    closes = {b[2]: b[6] for b in sorted(bars, key=lambda b: (b[9], b[6]))}

    def latest(found, low, high):
        dates = [d for d in found if day - high * DAY <= d <= day - low * DAY]
        return found[max(dates)] if dates else None

    now, before = latest(closes, 0, 7), latest(closes, 1, 14)
    change = round((now - before) / before * 100, 2) if now is not None and before else 0.0
    observed = [v for v in made["vol_observations"] if v[0] == series and v[3] not in (".", "") and (known is None or v[4] <= known)]
    values = {dt.date.fromisoformat(v[2]): float(v[3]) for v in sorted(observed, key=lambda v: (v[4], float(v[3])))}
    return tone, change, latest(values, 0, 7) or 20.0


def test_known_columns_use_only_what_had_arrived(spark, tables):
    folder, made = tables
    rows = replay.point_in_time_backfill(spark, folder, START, END).collect()
    assert len(rows) == 3 * sum((START + n * DAY).weekday() < 5 for n in range(60))
    changed = 0
    for row in rows:
        for name, known in (("known", row.day), ("final", None)):
            expected = _signals(made, row.series_id, row.day, known)
            found = tuple(row[f"{name}_{c}"] for c in ("sentiment", "return", "vix"))
            assert found == pytest.approx(expected, abs=0.0101), (row, expected)
        changed += (row.known_score, row.known_risk) != (row.final_score, row.final_risk)
    assert changed > 5


def test_thresholds_so_far_equal_those_of_all_earlier_days(spark):
    dice = random.Random(4)
    days = [(s, START + n * DAY, dice.choice([0.0, round(dice.uniform(-2, 2), 2)])) for s in (1, 2) for n in range(60) if dice.random() < 0.9]
    daily = spark.createDataFrame(days, "series_id long, day date, sentiment double")
    calendar = spark.createDataFrame([(s, START + n * DAY) for s in (1, 2, 3) for n in range(0, 60, 2)], "series_id long, day date")
    found = {(r.series_id, r.day): tuple(r)[2:] for r in sentiment.thresholds_so_far(calendar, daily).collect()}
    assert len(found) == 90
    for (series, day), row in found.items():
        earlier = sorted(v for s, d, v in days if s == series and d < day and v)
        n = len(earlier)
        expected = (round(max(earlier[n * 9 // 10], -0.15), 2), round(min(earlier[n // 10], -0.45), 2)) if n >= 10 else (0.0, -0.5)
        assert row == (n, *expected)


def test_hindsight_scores_are_those_of_the_whole_history(spark, tables):
    folder, _ = tables
    rows = [r for r in replay.backfill_without_hindsight(spark, folder).collect() if r.day <= END]
    full = {(r.series_id, r.day): r.anomaly_score for r in backfill.anomaly_score(spark, folder).collect()}
    assert all(r.hindsight_score == full[r.series_id, r.day] for r in rows)
    assert any(r.hindsight_score != r.anomaly_score for r in rows)
