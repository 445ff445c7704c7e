"""What the crash model relies on, and how far live features lie from its training data."""

import random

import pytest
from pyspark.sql import functions as F

from tonegap.operators.drift import feature_drift
from tonegap.operators.importance import permutation_importance, permuted_rows
from tonegap.operators.model import BoostingParams, train_crash_model

ROWS = "series_id bigint, date date, did_crash int, telling double, noise double, fixed int"


def _labelled(spark, n, seed=5):
    """Made-up rows whose label follows one of three features."""
    dice, rows = random.Random(seed), []
    for i in range(n):
        telling = dice.random()
        rows.append((i % 7, i, int(telling > 0.7), telling, dice.random(), 4))
    days = spark.createDataFrame(rows, ROWS.replace("date date", "number int"))
    return days.withColumn("date", F.date_add(F.lit("2023-01-01").cast("date"), F.col("number"))).drop("number")


@pytest.mark.parametrize("n", [1, 2, 300])
def test_only_the_named_feature_is_permuted(spark, n):
    rows, names = _labelled(spark, n), ["telling", "noise", "fixed"]
    own = sorted(tuple(map(float, r)) for r in rows.select(*names).collect())
    variants = permuted_rows(rows, names).collect()
    assert sorted(tuple(r["values"]) for r in variants if r.feature is None) == own
    for at, name in enumerate(names):
        changed = [tuple(r["values"]) for r in variants if r.feature == name]
        assert sorted(v[at] for v in changed) == sorted(v[at] for v in own)
        assert sorted(v[:at] + v[at + 1 :] for v in changed) == sorted(v[:at] + v[at + 1 :] for v in own)
        if n > 1 and name != "fixed":
            assert sorted(changed) != own


def test_the_feature_behind_the_label_matters_most(spark):
    rows, names = _labelled(spark, 600).cache(), ["fixed", "noise", "telling"]
    model = train_crash_model(rows, BoostingParams(rounds=3, max_depth=3, feature_sample=1.0), names)
    first = permutation_importance(model, rows, names).orderBy("importance_rank").collect()
    assert first == permutation_importance(model, rows.repartition(5), names).orderBy("importance_rank").collect()
    found = {r.feature: r for r in first}
    assert first[0].feature == "telling" and found["telling"].importance > 0.3
    assert found["fixed"].importance == 0 and found["fixed"].permuted_auc == found["fixed"].base_auc > 0.95
    assert [r.importance_rank for r in first] == [1, 2, 3]
    for rated in (permutation_importance(model, rows.where("did_crash = 0"), names), permutation_importance(None, rows, names)):
        assert {tuple(r)[1:] for r in rated.collect()} == {(None,) * 4} and rated.count() == 3


def test_distances_equal_a_plain_comparison_of_shares(spark):
    dice = random.Random(2)
    samples = {
        "train": [(dice.choice([None, round(dice.gauss(0, 1), 1)]), dice.randrange(4), 1.0) for _ in range(500)],
        "live": [(round(dice.gauss(0.5, 1), 1), dice.randrange(4) + 0, 2.0) for _ in range(77)],
        "odd": [(None, 2, 1.0 + 1e-12)],
    }
    sets = {name: spark.createDataFrame(rows, "a double, b int, c double") for name, rows in samples.items()}
    train = sets.pop("train")
    found = {r.feature: r for r in feature_drift(train, sets, ["a", "b", "c"]).collect()}
    for at, feature in enumerate("abc"):
        values = {name: [r[at] for r in rows if r[at] is not None] for name, rows in samples.items()}
        for name, own in values.items():
            mean = found[feature][f"{name}_mean"]
            assert mean == pytest.approx(sum(own) / len(own)) if own else mean is None
        for name in sets:
            if not values[name]:
                assert found[feature][f"{name}_distance"] is None
                continue
            both = {round(v, 9) for v in values["train"] + values[name]}

            def share(own, x):
                return sum(round(v, 9) <= x for v in own) / len(own)

            expected = max(abs(share(values["train"], x) - share(values[name], x)) for x in both)
            assert found[feature][f"{name}_distance"] == pytest.approx(expected, abs=1e-12)
    assert found["c"].live_distance == 1 and found["c"].odd_distance == 0
