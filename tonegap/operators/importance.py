"""Permutation importance: how much worse a model ranks rows once one feature no longer fits them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegap.operators.evaluation import auc_of_groups
from tonegap.operators.features import GOLD_FEATURES
from tonegap.operators.splits import exact_rank_within
from tonegap.sinks.tables import materialize

SEED = 7


def permuted_rows(rows: DataFrame, features: Sequence[str] = GOLD_FEATURES, label: str = "did_crash", seed: int = SEED) -> DataFrame:
    """Each row once as it is and once per feature with another row's value of it.

    Returns ``feature`` (null for the row as it is), ``actual`` and ``values``,
    the features as doubles in order, missing ones as NaN.  The rows are put in
    a random order, fixed by ``seed`` and their keys; along it each feature's
    values move on by a random distance of their own, the last ones to the
    start.  So one shuffle permutes all features.
    """
    ranked = exact_rank_within(rows.withColumn("_all", F.lit(0)), "_all", ("series_id", "date"), seed)
    values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in features])
    placed = materialize(
        ranked.select(
            (F.col("_rank") - 1).alias("place"), F.col("_group_size").alias("size"), F.col(label).cast("int").alias("actual"), values.alias("values")
        ),
        "ranked-rows",
    )
    names = F.array(*[F.lit(c) for c in features])
    distance = 1 + F.pmod(F.xxhash64(F.lit(seed), names[F.col("number")]), F.greatest(F.col("size") - 1, F.lit(1)))
    moved = placed.select("place", "size", F.posexplode("values").alias("number", "value")).select(
        F.pmod(F.col("place") + distance, F.col("size")).alias("place"), F.struct("number", "value").alias("one")
    )
    received = moved.groupBy("place").agg(F.sort_array(F.collect_list("one"))["value"].alias("received"))

    def with_received(value, number):
        return F.struct(
            F.get(names, number).alias("feature"),
            F.transform("values", lambda own, place: F.when(place == number, value).otherwise(own)).alias("values"),
        )

    as_is = F.array(F.struct(F.lit(None).cast("string").alias("feature"), F.col("values").alias("values")))
    variants = F.concat(as_is, F.transform("received", with_received))
    return placed.join(received, "place").select("actual", F.inline(variants))


def permutation_importance(
    model: PipelineModel | None, rows: DataFrame, features: Sequence[str] = GOLD_FEATURES, label: str = "did_crash", seed: int = SEED
) -> DataFrame:
    """One row per feature: the model's AUC on ``rows``, the AUC with that feature permuted, their difference and its rank.

    All but the name is null without a model or where ``rows`` lack a class.
    """
    spark = rows.sparkSession
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    if model is None:
        nothing = F.lit(None).cast("double")
        return names.select(
            "feature", *[nothing.alias(c) for c in ("base_auc", "permuted_auc", "importance")], nothing.cast("int").alias("importance_rank")
        )
    variants = permuted_rows(rows, features, label, seed).withColumn("features_vec", array_to_vector("values"))
    scored = model.stages[-1].transform(variants)
    scored = scored.select("feature", "actual", vector_to_array("probability")[1].alias("probability"))
    aucs = materialize(auc_of_groups(scored, ["feature"]), "permuted-aucs")
    base = aucs.where("feature IS NULL").first()
    rated = names.join(aucs, "feature", "left").select(
        "feature", F.lit(base and base["auc"]).cast("double").alias("base_auc"), F.col("auc").alias("permuted_auc")
    )
    rated = rated.withColumn("importance", F.col("base_auc") - F.col("permuted_auc"))
    # One row per feature, however many rows were scored.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return rated.withColumn("importance_rank", F.when(F.col("importance").isNotNull(), rank))
