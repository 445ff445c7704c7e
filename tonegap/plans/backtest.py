"""Backtest of the crash model: each quarter is forecast by a model that knows nothing of it."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegap.operators import evaluation as ev
from tonegap.operators import model as ml
from tonegap.operators.features import HORIZON, gold_training_set, series_window
from tonegap.plans import features, training
from tonegap.session import new_work_dir
from tonegap.sinks.tables import materialize

#: Quarters whose models are trained at the same time.
MODELS_AT_ONCE = 4


def labelled_by_quarter(metrics: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Gold rows whose label is complete, with their quarter and ``known_on``, the day that completes the label.

    The label looks at the next ``horizon`` rows of the series, so it is known
    only on the date of the last of them.
    """
    later = metrics.select("series_id", F.col("day").alias("date"), F.lead("day", horizon).over(series_window()).alias("known_on"))
    rows = gold_training_set(metrics).join(later.where("known_on is not null"), ["series_id", "date"])
    return rows.withColumn("quarter_start", F.trunc("date", "quarter"))


def forecast_quarters(rows: DataFrame, model_dir: str, params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """Each row's crash ``probability`` by a model of the rows whose label was known before its quarter.

    Null where those rows lack a class.  Quarters are few, so their list is
    read back; the models are trained side by side.
    """
    quarters = [r[0] for r in rows.select("quarter_start").distinct().orderBy("quarter_start").collect()]

    def forecast(quarter: dt.date) -> DataFrame:
        model = training.fit_and_reload(rows.where(F.col("known_on") < F.lit(quarter)), f"{model_dir}/{quarter}", params)
        own = rows.where(F.col("quarter_start") == F.lit(quarter))
        if model is None:
            return own.select("quarter_start", F.col("did_crash").alias("actual"), "is_anomaly", F.lit(None).cast("double").alias("probability"))
        scored = ml.predict_crash(model, own).select("series_id", "date", "actual", F.col("crash_probability").alias("probability"))
        return scored.join(own.select("series_id", "date", "quarter_start", "is_anomaly"), ["series_id", "date"]).select(
            "quarter_start", "actual", "is_anomaly", "probability"
        )

    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        parts = list(pool.map(inheritable_thread_target(rows.sparkSession)(forecast), quarters))
    whole = rows.sparkSession.createDataFrame([], "quarter_start date, actual int, is_anomaly int, probability double")
    for part in parts:
        whole = whole.union(part)
    return whole


def rate_quarters(rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per quarter the sizes of both sets, and how rule alerts and the model did on the rows to forecast."""
    crash, alert, warned = F.col("actual") == 1, F.col("is_anomaly") == 1, F.col("probability") > 0.5

    def share(hits: Column, of: Column) -> Column:
        return F.coalesce(F.try_divide(F.count_if(hits).cast("double"), F.count_if(of)), F.lit(0.0))

    modelled = F.count("probability") > 0
    rated = forecasts.groupBy("quarter_start").agg(
        F.count("*").alias("test_rows"),
        F.count_if(crash).alias("test_crashes"),
        share(crash & alert, alert).alias("alert_precision"),
        share(crash & alert, crash).alias("alert_recall"),
        F.when(modelled, share(crash & warned, warned)).alias("model_precision"),
        F.when(modelled, share(crash & warned, crash)).alias("model_recall"),
    )
    #: A row serves every quarter that starts after its label is known; days are counted first, so little is joined.
    known = rows.groupBy("known_on").agg(F.count("*").alias("rows"))
    trained = rated.select("quarter_start").join(known, F.col("known_on") < F.col("quarter_start"), "left")
    trained = trained.groupBy("quarter_start").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("train_rows"))
    aucs = ev.auc_of_groups(forecasts, ["quarter_start"]).withColumnRenamed("auc", "model_auc")
    return rated.join(trained, "quarter_start").join(aucs, "quarter_start", "left").select(
        "quarter_start",
        "train_rows",
        "test_rows",
        "test_crashes",
        "alert_precision",
        "alert_recall",
        "model_precision",
        "model_recall",
        "model_auc",
    )


def walk_forward_backtest(
    spark: SparkSession, tables_dir: str, params: ml.BoostingParams = ml.BoostingParams()
) -> DataFrame:
    """Quarter by quarter, would the crash model have warned better than the rule alerts?"""
    rows = materialize(labelled_by_quarter(features.store_state(spark, tables_dir)), "labelled-quarters")
    forecasts = materialize(forecast_quarters(rows, new_work_dir(spark, "quarter-models"), params), "quarter-forecasts")
    return rate_quarters(rows, forecasts)
