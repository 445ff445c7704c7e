"""Boosted-tree crash classifier on Spark ML.

The trainer is a ``Pipeline`` of a ``VectorAssembler`` over the gold features
and a ``GBTClassifier``; training and scoring are distributed by Spark ML.
Positive rows are weighted by the ratio of training negatives to positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegap.operators.features import GOLD_FEATURES


METADATA_COLUMNS = ("crash_severity", "date", "timestamp", "risk_level", "divergence_type")


@dataclass(frozen=True)
class BoostingParams:
    """Tree settings: 100 rounds of depth-5 trees at rate 0.1, 80% row and
    feature sampling, at least 3 rows per leaf, seed 42."""

    rounds: int = 100
    max_depth: int = 5
    step_size: float = 0.1
    row_sample: float = 0.8
    feature_sample: float = 0.8
    min_rows_per_leaf: int = 3
    seed: int = 42


def model_inputs(gold: DataFrame, features: Sequence[str] = GOLD_FEATURES) -> DataFrame:
    """Row key, label and the feature values as an array of doubles in model order."""
    kept = gold.drop(*[c for c in METADATA_COLUMNS if c != "date"])
    return kept.select(
        "series_id",
        "date",
        F.col("did_crash").cast("int").alias("label"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
    )


def class_weights(train: DataFrame, label: str = "did_crash") -> DataFrame:
    """One row: training negatives, positives and ``negatives / positives`` (null without positives)."""
    agg = train.agg(
        F.count_if(F.col(label) == 0).alias("train_negatives"),
        F.count_if(F.col(label) == 1).alias("train_positives"),
    )
    return agg.withColumn(
        "pos_weight", F.try_divide(F.col("train_negatives").cast("double"), F.col("train_positives").cast("double"))
    )


def with_weights(train: DataFrame, pos_weight: float | None, label: str = "did_crash") -> DataFrame:
    """Attach a ``weight`` column: ``pos_weight`` for positives, 1 for negatives."""
    w = 1.0 if pos_weight is None else float(pos_weight)
    return train.withColumn("weight", F.when(F.col(label) == 1, F.lit(w)).otherwise(F.lit(1.0)))


def crash_pipeline(
    features: Sequence[str] = GOLD_FEATURES, params: BoostingParams = BoostingParams(), label: str = "did_crash"
) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol="features_vec",
        labelCol=label,
        weightCol="weight",
        maxIter=params.rounds,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        subsamplingRate=params.row_sample,
        featureSubsetStrategy=str(params.feature_sample),
        minInstancesPerNode=params.min_rows_per_leaf,
        seed=params.seed,
        lossType="logistic",
    )
    return Pipeline(stages=[assembler, gbt])


def train_crash_model(
    train: DataFrame,
    params: BoostingParams = BoostingParams(),
    features: Sequence[str] = GOLD_FEATURES,
    label: str = "did_crash",
) -> PipelineModel:
    """Fit the weighted boosted-tree classifier on the training rows."""
    # The weight comes from a one-row aggregate; fitting is an action anyway.
    counts = class_weights(train, label).first()
    # A fixed order in fixed partitions: the same seed then samples the same rows.
    train = train.repartition("series_id").sortWithinPartitions("series_id", "date")
    weighted = with_weights(train.withColumn(label, F.col(label).cast("double")), counts["pos_weight"], label)
    return crash_pipeline(features, params, label).fit(weighted)


def predict_crash(model: PipelineModel, rows: DataFrame, label: str = "did_crash") -> DataFrame:
    """Crash probability per row and the 0.5-threshold prediction."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "series_id",
        "date",
        F.col(label).cast("int").alias("actual"),
        p.alias("crash_probability"),
        (p > 0.5).alias("crash_predicted"),
    )


def probabilities_by_round(model: PipelineModel, rows: DataFrame, label: str = "did_crash") -> DataFrame:
    """``split``, ``actual``, ``round`` and the crash ``probability`` that the model gave each row after that round.

    A boosted model's margin is the weighted sum of its trees, so its earlier
    states follow from the trees' own outputs.
    """
    booster = model.stages[-1]
    final = vector_to_array(F.col("probability")).getItem(1)
    scored = model.transform(rows).select("split", F.col(label).cast("int").alias("actual"), "features_vec", final.alias("final"))
    for number, tree in enumerate(booster.trees):
        scored = tree.setFeaturesCol("features_vec").setPredictionCol(f"tree{number}").transform(scored)
    outputs = F.array(*[F.col(f"tree{number}") * weight for number, weight in enumerate(booster.treeWeights)])
    none = F.array().cast("array<double>")
    margins = F.aggregate(
        outputs, none, lambda sums, x: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0)) + x))
    )
    each = scored.select("split", "actual", "final", F.posexplode(margins).alias("before", "margin"))
    last = F.col("before") == len(booster.treeWeights) - 1
    return each.select(
        "split",
        "actual",
        (F.col("before") + 1).alias("round"),
        F.when(last, F.col("final")).otherwise(1 / (1 + F.exp(-2 * F.col("margin")))).alias("probability"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
