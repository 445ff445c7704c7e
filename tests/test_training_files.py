"""Training files and model inputs, worked out by hand on made-up rows."""

import datetime as dt
from pathlib import Path

import pytest

from tonegap.operators import model as ml
from tonegap.operators.features import GOLD_FEATURES
from tonegap.plans.csv_features import run_csv_job
from tonegap.sinks import gold
from tonegap.sources.history import MissingColumnsError

HISTORY = """series_id,date,sentiment,market_return,vix,close_price,did_crash
7,2024-01-01,1.0,-2.0,30.0,100.0,true
7,2024-01-02,0.125,0.25,10.0,101.0,false
7,2024-01-03,-0.5,1.0,22.0,102.0,false
"""


def _lines(folder: str) -> list[str]:
    return [line for part in sorted(Path(folder).glob("part-*")) for line in part.read_text().splitlines()]


def test_csv_job_scores_and_files_each_row(spark, scratch):
    Path(f"{scratch}/history.csv").write_text(HISTORY)
    first, second, third = run_csv_job(spark, f"{scratch}/history.csv", f"{scratch}/out").orderBy("date").collect()
    assert [r.anomaly_score for r in (first, second, third)] == [100, 0, 55]
    assert [r.divergence_magnitude for r in (first, second, third)] == [3.0, 0.125, 1.5]
    assert [(r.is_anomaly, r.is_high_risk, r.is_medium_risk, r.is_low_risk) for r in (first, second, third)] == [
        (1, 1, 0, 0), (0, 0, 0, 1), (1, 0, 1, 0)
    ]
    assert (first.div_positive_news_negative_market, second.div_none, third.div_negative_news_positive_market) == (1, 1, 1)
    assert [(r.vix_high, r.vix_elevated_high, r.vix_elevated, r.vix_normal) for r in (first, second, third)] == [
        (1, 1, 0, 0), (0, 0, 0, 1), (0, 0, 1, 0)
    ]
    assert [r.prev_sentiment for r in (first, second, third)] == [1.0, 1.0, 0.125]
    assert [r.market_3d_avg for r in (first, second, third)] == [-2.0, -0.875, -0.25]
    assert (first.vix_divergence_interaction, third.sentiment_vix_interaction) == (90.0, -11.0)
    assert [r.did_crash for r in (first, second, third)] == [1, 0, 0]

    assert _lines(f"{scratch}/out/full")[0].startswith("series_id,date,sentiment,")
    train, test = _lines(f"{scratch}/out/train"), _lines(f"{scratch}/out/test")
    assert [line.split(",")[0] for line in train + test] == ["1.0", "0.125", "-0.5"] and len(test) == 1
    assert {len(line.split(",")) for line in train + test} == {31}


def test_csv_job_refuses_a_file_without_the_index(spark, scratch):
    Path(f"{scratch}/history.csv").write_text(HISTORY.replace("vix", "other"))
    with pytest.raises(MissingColumnsError, match="vix"):
        run_csv_job(spark, f"{scratch}/history.csv", f"{scratch}/out")


def _gold(spark):
    values = [float(i) for i in range(len(GOLD_FEATURES))]
    rows = [(7, dt.date(2024, 1, 1), "train", 1, *values), (7, dt.date(2024, 1, 2), "test", 0, *values[::-1])]
    columns = ", ".join(f"{name} double" for name in GOLD_FEATURES)
    return spark.createDataFrame(rows, f"series_id long, date date, split string, did_crash int, {columns}"), values


def test_training_export_puts_the_label_first(spark, scratch):
    rows, values = _gold(spark)
    gold.export_training_csv(rows, scratch)
    (train,), (test,) = _lines(f"{scratch}/train"), _lines(f"{scratch}/test")
    assert [float(x) for x in train.split(",")] == [1.0, *values]
    assert [float(x) for x in test.split(",")] == [0.0, *values[::-1]]
    read = {r.split: (r.label, r.features) for r in gold.read_training_csv(spark, scratch).collect()}
    assert read == {"train": (1, values), "test": (0, values[::-1])}


def test_model_inputs_keep_the_feature_order(spark):
    rows, values = _gold(spark)
    found = {r.date.day: (r.series_id, r.label, r.features) for r in ml.model_inputs(rows).collect()}
    assert found == {1: (7, 1, values), 2: (7, 0, values[::-1])}
