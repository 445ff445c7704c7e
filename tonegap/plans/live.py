"""Live side: quote payloads, landed news archives and the 30-minute tick job."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegap.operators import explain, history
from tonegap.operators import live as lv
from tonegap.operators import sentiment
from tonegap.operators.features import GOLD_FEATURES
from tonegap.functions.timefmt import utc_date
from tonegap.session import new_work_dir
from tonegap.sinks import bronze, events
from tonegap.sinks.store import MetricsStore, live_rows, rows_from_state
from tonegap.sinks.tables import materialize
from tonegap.sources import market, news
from tonegap.sources.news import usable_tone
from tonegap.sources.tables import read_table
from tonegap.plans import features, training


def read_price_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered non-null closes of each landed quote payload."""
    return market.read_price_chart(read_table(spark, tables_dir, "chart_payloads"))


def latest_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return and close from each payload's last two closes."""
    return lv.latest_return(read_price_chart(spark, tables_dir))


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.distinct_ticks(read_table(spark, tables_dir, "live_snapshots"))


def latest_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility in force at each distinct tick."""
    vol = market.read_volatility(read_table(spark, tables_dir, "vol_observations"))
    return lv.latest_volatility(ticks(spark, tables_dir), vol)


def _serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.serving_features(lv.tick_signals(ticks(spark, tables_dir)))


def serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 29 features of each tick without history."""
    return _serving(spark, tables_dir).select("series_id", "tick_ts", *GOLD_FEATURES)


def prediction_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in probability per tick turned into a prediction and a confidence grade."""
    out = lv.prediction_confidence(lv.stand_in_probability(_serving(spark, tables_dir)))
    return out.select("series_id", "tick_ts", "crash_probability", "crash_predicted", "confidence")


def tick_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result record of each tick with the stand-in probability."""
    return lv.tick_status(lv.stand_in_probability(_serving(spark, tables_dir)))


def read_news_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article lines of every landed news archive."""
    return news.read_news_archives(read_table(spark, tables_dir, "news_archives"))


def snapshot_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean economic tone of each landed archive."""
    archives = read_table(spark, tables_dir, "news_archives")
    return sentiment.snapshot_sentiment(archives, news.read_news_archives(archives))


def write_bronze_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze record per tick, written and read back."""
    path = new_work_dir(spark, "bronze-live")
    records = bronze.live_records(ticks(spark, tables_dir))
    bronze.write_bronze_live(records, path, 0)
    return bronze.read_bronze_live(spark, path)


def _scored_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.score_fixed(lv.tick_signals(ticks(spark, tables_dir)))


def upsert_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after each day's latest tick replaced its row."""
    store = MetricsStore(spark, new_work_dir(spark, "live-store"))
    store.seed(rows_from_state(features.store_state(spark, tables_dir)))
    store.upsert_live(live_rows(_scored_ticks(spark, tables_dir)))
    return store.state()


def live_events_of(scored: DataFrame, generator=None) -> DataFrame:
    anomalies = scored.where(F.col("anomaly_score") >= 50)
    named = anomalies.withColumnRenamed("ml_crash_probability", "crash_probability")
    explained = explain.explain_live_anomalies(named, generator)
    joined = anomalies.join(explained.select("series_id", "tick_ts", "explanation"), ["series_id", "tick_ts"])
    return events.live_events(joined)


def write_live_events(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """One event per anomalous tick, written to the event table and silver JSON, read back.

    ``ml_crash_probability`` is the probability of ``model``, null without one.
    """
    work = new_work_dir(spark, "live-events")
    scored = score_with_model(_serving(spark, tables_dir), model).withColumnRenamed(
        "crash_probability", "ml_crash_probability"
    )
    rows = materialize(live_events_of(scored), "live-events")
    table = events.EventTable(spark, f"{work}/events", events.LIVE_EVENT)
    table.append(rows, 0)
    events.write_silver(rows, f"{work}/silver", 0, day_col="day")
    return table.read()


def explain_live_anomalies(spark: SparkSession, tables_dir: str, generator=None) -> DataFrame:
    """Plain-language explanation of each anomalous tick, by a crash model trained from the stored history.

    The result is written once, so the generator sees every prompt once.
    """
    model = training.stored_history_model(spark, tables_dir)
    scored = score_with_model(_serving(spark, tables_dir), model)
    known = F.when(F.col("has_features"), F.col("crash_probability"))
    anomalies = scored.withColumn("crash_probability", known).where(F.col("anomaly_score") >= 50)
    return materialize(explain.explain_live_anomalies(anomalies, generator), "live-explanations")


def tick_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct tick: the newest archive's sentiment, the payload's return and close, and volatility.

    Archives are chosen by name and time first, and only those chosen are decoded.
    """
    tk = ticks(spark, tables_dir).select("series_id", "tick_ts")
    archives = read_table(spark, tables_dir, "news_archives")
    undecoded = archives.select("archive_name", "published_at", F.lit(None).cast("double").alias("sentiment"))
    newest = lv.latest_archive_sentiment(tk.select("tick_ts").distinct(), undecoded)
    chosen = materialize(newest.select("tick_ts", "archive_name"), "chosen-archives")
    used = archives.join(chosen.select("archive_name").distinct(), "archive_name", "left_semi")
    snap = sentiment.snapshot_sentiment(used, news.read_news_archives(used))
    sent = chosen.join(snap.select("archive_name", "sentiment"), "archive_name", "left")
    return tick_market(spark, tables_dir, tk).join(sent.select("tick_ts", "sentiment"), "tick_ts", "left").select(
        "series_id",
        "tick_ts",
        F.coalesce("sentiment", F.lit(0.0)).alias("sentiment"),
        "market_return",
        "close",
        "vix",
        F.lit(True).alias("has_features"),
    )


def tick_market(spark: SparkSession, tables_dir: str, ticks: DataFrame) -> DataFrame:
    """Return and close from each tick's quote payload, and the volatility in force, with the usual defaults."""
    pay = lv.payload_for_ticks(ticks, latest_return(spark, tables_dir))
    vix = lv.latest_volatility(ticks, market.read_volatility(read_table(spark, tables_dir, "vol_observations")))
    return pay.join(vix.select("series_id", "tick_ts", "vix"), ["series_id", "tick_ts"])


def score_ticks_by_instrument(spark: SparkSession, tables_dir: str, articles: DataFrame, lake_dir: str, hours: int = 24) -> DataFrame:
    """Score every tick on the tone of articles tagged to its own instrument, and store an event for each anomaly.

    ``articles`` are the lines of the archive intake.  Event ids are fixed by
    the tick, so a second run into ``lake_dir`` adds none.
    """
    tk = ticks(spark, tables_dir).select("series_id", "tick_ts")
    tones = articles.select("series_id", F.col("dropped_at").alias("arrived_at"), usable_tone().alias("tone_exact"))
    signals = sentiment.recent_tone(tk, tones, hours).join(tick_market(spark, tables_dir, tk), ["series_id", "tick_ts"])
    scored = materialize(lv.score_fixed(signals), "instrument-ticks")
    table = events.EventTable(spark, f"{lake_dir}/events", events.LIVE_EVENT)
    found = live_events_of(scored.withColumn("ml_crash_probability", F.lit(None).cast("double")))
    table.append(found, table.next_batch())
    return scored.select(
        "series_id",
        "tick_ts",
        "tone_count",
        "sentiment",
        "market_return",
        "vix",
        "anomaly_score",
        "is_anomaly",
        "risk_level",
        "divergence_type",
        "divergence_magnitude",
    )


def score_with_model(serving: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``crash_probability`` from ``model`` (null without a model)."""
    if model is None:
        return serving.withColumn("crash_probability", F.lit(None).cast("double"))
    scored = model.transform(serving)
    return scored.withColumn("crash_probability", vector_to_array(F.col("probability")).getItem(1)).drop(
        "features_vec", "rawPrediction", "probability", "prediction"
    )


def run_live_tick(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str,
    model: PipelineModel | None = None,
    generator=None,
    batch_id: int | None = None,
) -> DataFrame:
    """Score every tick from the newest signals, write bronze, store and events; return tick results.

    Every sink writes under ``batch_id``.  By default the store gives it out: a
    run over new ticks comes after all earlier writes, however old its ticks
    are, and a rerun over the same ticks replaces what it wrote.
    """
    inputs = materialize(tick_inputs(spark, tables_dir), "tick-inputs")
    store = MetricsStore(spark, f"{lake_dir}/store")
    if not store.is_seeded():
        store.seed(rows_from_state(features.store_state(spark, tables_dir)))
    if batch_id is None:
        batch_id = store.batch_of_run(_run_key(inputs))
    serving = lv.serving_features(inputs.drop("close"))
    serving = serving.join(inputs.select("series_id", "tick_ts", "close"), ["series_id", "tick_ts"])
    scored = materialize(score_with_model(serving, model), "tick-scores")

    bronze.write_bronze_live(bronze.live_records(_as_snapshot(scored)), f"{lake_dir}/bronze", batch_id)
    store.upsert_live(live_rows(scored), batch_id)
    ev = live_events_of(scored.withColumnRenamed("crash_probability", "ml_crash_probability"), generator)
    ev = materialize(ev, "live-events")
    events.EventTable(spark, f"{lake_dir}/events", events.LIVE_EVENT).append(ev, batch_id)
    events.write_silver(ev, f"{lake_dir}/silver", batch_id, day_col="day")
    return scored.select(
        "series_id",
        "tick_ts",
        "sentiment",
        "market_return",
        "close",
        "vix",
        "anomaly_score",
        "risk_level",
        "divergence_type",
        "divergence_magnitude",
        F.when(F.col("anomaly_score") >= 50, F.lit("anomaly")).otherwise(F.lit("normal")).alias("status"),
        F.col("crash_probability").alias("ml_crash_prob"),
    )


def ticks_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 29 features of each tick with its series' stored history, and whether the tick has all its signals."""
    scored = _scored_ticks(spark, tables_dir).withColumn("tick_day", utc_date(F.col("tick_ts")))
    return history.history_features(scored, features.store_state(spark, tables_dir))


def score_ticks_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is a crash after each live tick, by the features that the model was trained on?

    The probability is null without a model and where a feature or signal is missing.
    """
    rows = materialize(ticks_with_history(spark, tables_dir), "ticks-with-history")
    scored = score_with_model(rows, training.stored_history_model(spark, tables_dir))
    complete = reduce(and_, [F.col(c).isNotNull() for c in GOLD_FEATURES], F.col("has_features"))
    return scored.select("series_id", "tick_ts", *GOLD_FEATURES, F.when(complete, F.col("crash_probability")).alias("crash_probability"))


def _run_key(inputs: DataFrame) -> int:
    """A number that tells sets of ticks apart."""
    keys = F.xxhash64("series_id", "tick_ts").cast("decimal(38,0)")
    total = inputs.agg(F.sum(keys)).first()[0]
    return int(total or 0) % (1 << 63)


def _as_snapshot(scored: DataFrame) -> DataFrame:
    return scored.select(
        "series_id",
        "tick_ts",
        utc_date(F.col("tick_ts")).alias("tick_date"),
        F.struct(
            F.struct(F.col("sentiment").alias("sentiment")).alias("gdelt"),
            F.struct(F.col("market_return").alias("return"), F.col("close").alias("close")).alias("market"),
            F.struct(F.col("vix").alias("value")).alias("vix"),
        ).alias("sources"),
    )


def live_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job for every tick, with a crash model trained from the stored history."""
    return run_live_tick(spark, tables_dir, new_work_dir(spark, "live"), training.stored_history_model(spark, tables_dir))
