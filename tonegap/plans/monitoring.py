"""Monitoring of the crash model: what it relies on, and whether live inputs still look like its training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonegap.operators import splits
from tonegap.operators.drift import feature_drift
from tonegap.operators.features import GOLD_FEATURES
from tonegap.operators.importance import permutation_importance
from tonegap.operators.model import BoostingParams
from tonegap.plans import features, live, training
from tonegap.session import new_work_dir
from tonegap.sinks.tables import materialize


def feature_importance(spark: SparkSession, tables_dir: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Which features does the crash model rely on, by the AUC it loses on its test rows without them?"""
    gold = materialize(splits.stratified_split(training.materialized_gold(spark, tables_dir)), "gold-split")
    model = training.fit_and_reload(gold.where("split = 'train'"), new_work_dir(spark, "crash-model"), params)
    return permutation_importance(model, gold.where("split = 'test'"))


def training_live_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far do the features of live ticks lie from those the crash model was trained on?

    ``serving`` are the features of a tick alone, ``history`` those with its
    series' stored days.
    """
    ticks = {"serving": live.serving_features(spark, tables_dir), "history": live.ticks_with_history(spark, tables_dir)}
    drift = feature_drift(features.gold_rows(spark, tables_dir), ticks, GOLD_FEATURES)
    return drift.select("feature", "train_mean", "serving_mean", "history_mean", "serving_distance", "history_distance")
