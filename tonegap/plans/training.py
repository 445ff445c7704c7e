"""Training job: split the gold table, weight, train, score and evaluate.

Gold is materialized once per job so the splits, the tree fitting and the
scoring read a small table instead of recomputing the feature plan.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonegap.operators import evaluation as ev
from tonegap.operators import model as ml
from tonegap.operators import splits
from tonegap.plans import features
from tonegap.session import new_work_dir
from tonegap.sinks import gold as gold_sink
from tonegap.sinks.tables import materialize

LABEL = "did_crash"


def materialized_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(features.gold_rows(spark, tables_dir), "gold-rows")


def stand_in_predictions(gold: DataFrame) -> DataFrame:
    """The rule score as a probability: ``p = anomaly_score / 100``, predicted crash when ``p > 0.5``."""
    p = F.col("anomaly_score") / 100.0
    return gold.select(
        "series_id",
        "date",
        F.col(LABEL).alias("actual"),
        p.alias("probability"),
        F.when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
    )


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 80% of each series' rows in time train, the rest test."""
    return splits.chronological_split(features.gold_rows(spark, tables_dir)).select("series_id", "date", "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split with exact per-class test quotas."""
    return splits.stratified_split(materialized_gold(spark, tables_dir)).select(
        "series_id", "date", LABEL, "split"
    )


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training negatives over training positives."""
    split = splits.stratified_split(materialized_gold(spark, tables_dir))
    return ml.class_weights(split.where(F.col("split") == "train"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per class, overall and per split."""
    return split_label_distribution(splits.stratified_split(materialized_gold(spark, tables_dir)))


def split_label_distribution(rows: DataFrame) -> DataFrame:
    """Counts per ``(split, class)`` with ``all`` as a third split, and each class's share."""
    both = rows.select(F.explode(F.array(F.col("split"), F.lit("all"))).alias("split"), LABEL)
    counts = both.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("split"))
    return counts.select("split", F.col(LABEL).cast("int").alias(LABEL), "rows", share.alias("share"))


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, label and the 29 features as an array per gold row."""
    return ml.model_inputs(features.gold_rows(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the rule-score stand-in over all gold rows."""
    return ev.confusion_matrix(stand_in_predictions(features.gold_rows(spark, tables_dir)))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in."""
    return ev.binary_metrics(confusion_matrix(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report of the stand-in with macro and weighted means."""
    return ev.classification_report(confusion_matrix(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in over all gold rows, with its grade."""
    auc = ev.roc_auc(stand_in_predictions(features.gold_rows(spark, tables_dir)))
    return auc.select("auc", ev.auc_grade(F.col("auc")).alias("grade"), "positives", "negatives")


def sample_predictions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` chronological test rows with the stand-in's prediction (a top-n report)."""
    gold = splits.chronological_split(features.gold_rows(spark, tables_dir))
    test = stand_in_predictions(gold.where(F.col("split") == "test"))
    return (
        test.orderBy("series_id", "date")
        .limit(n)
        .select(
            "series_id",
            "date",
            "actual",
            "predicted",
            "probability",
            (F.col("predicted") == F.col("actual")).alias("match"),
        )
    )


def _train_and_score(spark: SparkSession, split_rows: DataFrame, params: ml.BoostingParams, model_dir: str):
    train = split_rows.where(F.col("split") == "train")
    test = split_rows.where(F.col("split") == "test")
    model = ml.train_crash_model(train, params)
    ml.save_model(model, model_dir)
    loaded = ml.load_model(model_dir)
    return model, ml.predict_crash(loaded, test)


def fit_and_reload(train: DataFrame, model_dir: str, params: ml.BoostingParams = ml.BoostingParams()) -> PipelineModel | None:
    """The crash model of the ``train`` rows, saved and loaded back; None when they lack a class."""
    if train.select(LABEL).distinct().count() < 2:
        return None
    ml.save_model(ml.train_crash_model(train, params), model_dir)
    return ml.load_model(model_dir)


def stored_history_model(
    spark: SparkSession, tables_dir: str, params: ml.BoostingParams = ml.BoostingParams()
) -> PipelineModel | None:
    """The model that ``predict_crash`` scores with, for the live jobs; None when the history can't train one."""
    gold = materialize(splits.stratified_split(materialized_gold(spark, tables_dir)), "gold-split")
    return fit_and_reload(gold.where("split = 'train'"), new_work_dir(spark, "crash-model"), params)


def train_crash_model(spark: SparkSession, tables_dir: str, params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """Fit the classifier on the stratified training rows, save it, and list feature importances."""
    gold = splits.stratified_split(materialized_gold(spark, tables_dir))
    model_dir = new_work_dir(spark, "crash-model")
    model = ml.train_crash_model(gold.where(F.col("split") == "train"), params)
    ml.save_model(model, model_dir)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i + 1, name, float(w), model_dir) for i, (name, w) in enumerate(zip(ml.GOLD_FEATURES, importances))]
    return spark.createDataFrame(rows, "position int, feature string, importance double, model_path string")


def predict_crash(spark: SparkSession, tables_dir: str, params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """Crash probability of every stratified test row from a model trained, saved and reloaded."""
    gold = materialize(splits.stratified_split(materialized_gold(spark, tables_dir)), "gold-split")
    _, scored = _train_and_score(spark, gold, params, new_work_dir(spark, "crash-model"))
    return scored


def training_progress(
    spark: SparkSession, tables_dir: str, params: ml.BoostingParams = ml.BoostingParams()
) -> DataFrame:
    """How well did the crash model rank its train and validation rows after each boosting round?

    Both areas under the curve are null where the train rows lack a class, as
    no model can be fitted then.
    """
    gold = materialize(splits.stratified_split(materialized_gold(spark, tables_dir)), "gold-split")
    return progress_of_split(gold, new_work_dir(spark, "crash-model"), params)


def progress_of_split(gold: DataFrame, model_dir: str, params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """Fit on the ``train`` rows of ``gold``, save the model and rate it per round, with the ``test`` rows as validation."""
    rounds = gold.sparkSession.range(1, params.rounds + 1).select(F.col("id").cast("int").alias("round"))
    train = gold.where("split = 'train'")
    if train.select(LABEL).distinct().count() < 2:
        missing = F.lit(None).cast("double")
        return rounds.select("round", missing.alias("train_auc"), missing.alias("validation_auc"))
    ml.save_model(ml.train_crash_model(train, params), model_dir)
    scored = ml.probabilities_by_round(ml.load_model(model_dir), gold)
    aucs = ev.auc_of_groups(scored, ["split", "round"])
    by_round = aucs.groupBy("round").agg(
        F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("train_auc"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("validation_auc"),
    )
    return rounds.join(by_round, "round", "left")


def _test_metrics(scored: DataFrame) -> DataFrame:
    """One row: test rows, positives, confusion counts, rates and exact AUC."""
    preds = scored.select(
        "actual",
        F.col("crash_probability").alias("probability"),
        F.col("crash_predicted").cast("int").alias("predicted"),
    ).cache()
    counts = ev.confusion_matrix(preds).first()
    auc = ev.roc_auc(preds).first()
    m = ev.metric_columns(*[F.lit(counts[k]) for k in ("tn", "fp", "fn", "tp")])
    spark = scored.sparkSession
    base = spark.range(1).select(
        F.lit(counts["tn"] + counts["fp"] + counts["fn"] + counts["tp"]).cast("bigint").alias("test_rows"),
        F.lit(counts["fn"] + counts["tp"]).cast("bigint").alias("test_positives"),
        *[F.lit(counts[k]).cast("bigint").alias(k) for k in ("tn", "fp", "fn", "tp")],
        *[m[k].alias(k) for k in ("accuracy", "precision", "recall", "f1")],
        F.lit(auc["auc"]).cast("double").alias("auc"),
    )
    preds.unpersist()
    return base


def chronological_evaluation(
    spark: SparkSession, tables_dir: str, params: ml.BoostingParams = ml.BoostingParams()
) -> DataFrame:
    """Train on each series' earlier 80% and evaluate on its later 20%."""
    gold = materialize(splits.chronological_split(materialized_gold(spark, tables_dir)), "gold-chrono")
    _, scored = _train_and_score(spark, gold, params, new_work_dir(spark, "crash-model"))
    out = _test_metrics(scored)
    return out.select(
        F.col("test_rows").alias("rows"),
        F.col("test_positives").alias("positives"),
        "auc",
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def train_evaluate_crash_model(
    spark: SparkSession, tables_dir: str, params: ml.BoostingParams = ml.BoostingParams()
) -> DataFrame:
    """The training job: gold written and read back, split, weighted, trained, saved, scored, evaluated.

    Side reports (label distribution per split, classification report and
    sample predictions) are written next to the model.
    """
    work = new_work_dir(spark, "training")
    gold = features.build_gold(spark, tables_dir, f"{work}/gold", partition_by_date=False)
    split_rows = materialize(splits.stratified_split(gold), "gold-split")
    _, scored = _train_and_score(spark, split_rows, params, f"{work}/model")
    scored = materialize(scored, "test-scores")
    split_label_distribution(split_rows).write.mode("overwrite").parquet(f"{work}/label_distribution")
    preds = scored.select(
        "series_id",
        "date",
        "actual",
        F.col("crash_probability").alias("probability"),
        F.col("crash_predicted").cast("int").alias("predicted"),
    )
    ev.classification_report(ev.confusion_matrix(preds)).write.mode("overwrite").parquet(
        f"{work}/classification_report"
    )
    preds.orderBy("series_id", "date").limit(10).withColumn(
        "match", F.col("predicted") == F.col("actual")
    ).write.mode("overwrite").parquet(f"{work}/sample_predictions")
    return _test_metrics(scored)


def export_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headerless train and test CSVs with the label first, read back."""
    path = new_work_dir(spark, "training-csv")
    rows = materialize(splits.stratified_split(materialized_gold(spark, tables_dir)), "gold-split")
    gold_sink.export_training_csv(rows, path)
    return gold_sink.read_training_csv(spark, path)
