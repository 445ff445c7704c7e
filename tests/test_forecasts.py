"""Forecasts with stored history, and backtests that know nothing of the quarter they forecast."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tonegap.operators.features import GOLD_FEATURES, gold_frame
from tonegap.operators.history import history_features
from tonegap.operators.live import score_fixed, tick_signals
from tonegap.operators.model import BoostingParams
from tonegap.plans import backtest, live
from tonegap.sources.tables import LIVE_SNAPSHOTS, METRIC_WRITES

SCORED = "series_id bigint, day date, sentiment double, market_return double, vix double, ts timestamp"


def _metrics(spark, days, seed=1, series=3):
    """Made-up stored days with gaps, each scored by the rules."""
    dice, rows = random.Random(seed), []
    for s in range(1, series + 1):
        for n in range(days):
            day = dt.date(2023, 1, 2) + dt.timedelta(days=n)
            if dice.random() < 0.7:
                rows.append((s, day, round(dice.uniform(-2, 2), 2), round(dice.gauss(0, 1.2), 2), round(dice.uniform(12, 40), 2), dt.datetime(day.year, day.month, day.day, 12)))
    scored = score_fixed(spark.createDataFrame(rows, SCORED))
    return scored.withColumn("is_anomaly", F.col("is_anomaly").cast("int"))


def test_a_tick_has_the_features_of_the_row_it_would_become(spark):
    metrics, dice = _metrics(spark, 40).cache(), random.Random(3)
    ticks = []
    for series, n in ((1, 0), (1, 3), (1, 20), (2, 39), (2, 200), (4, 5)):
        at = dt.datetime(2023, 1, 2, 15) + dt.timedelta(days=n)
        ticks.append((series, at.date(), round(dice.uniform(-2, 2), 2), round(dice.uniform(-2, 2), 2), 26.5, at))
    scored = score_fixed(spark.createDataFrame(ticks, SCORED)).withColumnRenamed("day", "tick_day")
    found = {(r.series_id, r.tick_day): r for r in history_features(scored, metrics).collect()}
    assert len(found) == len(ticks)
    for series, day, *_ in ticks:
        tick = scored.where((F.col("series_id") == series) & (F.col("tick_day") == day)).withColumnRenamed("tick_day", "day")
        sequence = metrics.where(F.col("day") < day).unionByName(tick.withColumn("is_anomaly", F.col("is_anomaly").cast("int")))
        row = gold_frame(sequence).where((F.col("series_id") == series) & (F.col("date") == day)).first()
        assert [found[series, day][c] for c in GOLD_FEATURES] == pytest.approx([row[c] for c in GOLD_FEATURES], abs=1e-12)
    assert found[4, dt.date(2023, 1, 7)].prev_day_vix is None


def test_without_stored_history_ticks_have_no_probability(spark, data_root, scratch):
    spark.createDataFrame([], METRIC_WRITES).write.parquet(f"{scratch}/metric_writes.parquet")
    source = spark.read.schema(LIVE_SNAPSHOTS).parquet(f"{data_root}/sf0.001/live_snapshots.parquet")
    source.write.parquet(f"{scratch}/live_snapshots.parquet")
    rows = live.score_ticks_with_history(spark, scratch).collect()
    assert len(rows) == source.select("series_id", "tick_ts").distinct().count()
    assert all(r.crash_probability is None and r.prev_day_vix is None and r.vix_7day_avg == r.vix for r in rows)
    explained = live.explain_live_anomalies(spark, scratch).collect()
    anomalies = score_fixed(tick_signals(live.ticks(spark, scratch))).where("is_anomaly").count()
    assert len(explained) == anomalies > 0 and {r.probability_text for r in explained} == {"N/A"}


def test_a_quarter_is_forecast_without_knowing_it(spark, scratch):
    metrics, params = _metrics(spark, 400).cache(), BoostingParams(rounds=3, max_depth=3)
    changed = metrics.withColumn("market_return", F.when(F.col("day") >= "2023-10-01", -F.col("market_return")).otherwise(F.col("market_return")))
    results = []
    for number, stored in enumerate((metrics, changed)):
        rows = backtest.labelled_by_quarter(stored).cache()
        forecasts = backtest.forecast_quarters(rows, f"{scratch}/models{number}", params).cache()
        results.append({r.quarter_start: r for r in backtest.rate_quarters(rows, forecasts).collect()})
    first, second = results
    quarters = sorted(first)
    assert quarters == [dt.date(2023, m, 1) for m in (1, 4, 7, 10)] + [dt.date(2024, 1, 1)]
    # The last rows of September look into October for their label, so that quarter's own ratings may differ.
    assert [first[q] for q in quarters[:2]] == [second[q] for q in quarters[:2]]
    assert first[quarters[3]].train_rows == second[quarters[3]].train_rows
    assert first[quarters[0]].train_rows == 0 and first[quarters[0]].model_recall is None and first[quarters[1]].model_auc is not None

    days = {}
    for r in metrics.select("series_id", "day").orderBy("series_id", "day").collect():
        days.setdefault(r.series_id, []).append(r.day)
    for quarter in quarters:
        known = sum(own[i + 7] < quarter for own in days.values() for i in range(1, len(own) - 7))
        assert first[quarter].train_rows == known
