"""Live tick operators: newest return and volatility, serving features, confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegap.functions import flags as fl
from tonegap.functions import scoring as sc
from tonegap.functions.numeric import round_half_even
from tonegap.functions.timefmt import utc_date
from tonegap.operators.align import DEFAULT_RETURN, DEFAULT_SENTIMENT, DEFAULT_VIX
from tonegap.operators.asof import asof_join
from tonegap.operators.features import GOLD_FEATURES, INT_FEATURES

LIVE_FEED = "gdelt_csv"
PAYLOAD_WINDOW_SECONDS = 1800


def latest_return(chart: DataFrame) -> DataFrame:
    """Return and close from the last two closes of each payload, rounded to cents.

    Both 0.0 (and ``return_available`` false) with fewer than two closes or a
    zero second-to-last close.
    """
    c1 = F.try_element_at(F.col("closes"), F.lit(-1))
    c0 = F.try_element_at(F.col("closes"), F.lit(-2))
    ok = F.coalesce((F.size("closes") >= 2) & (c0 != 0) & c0.isNotNull() & c1.isNotNull(), F.lit(False))
    return chart.select(
        "series_id",
        "fetched_at",
        F.when(ok, round_half_even((c1 - c0) / c0 * 100, 2)).otherwise(F.lit(0.0)).alias("market_return"),
        F.when(ok, round_half_even(c1, 2)).otherwise(F.lit(0.0)).alias("close"),
        ok.alias("return_available"),
    )


def distinct_ticks(snapshots: DataFrame) -> DataFrame:
    """One row per ``(series_id, tick_ts)``; copies written twice or late are identical."""
    return snapshots.dropDuplicates(["series_id", "tick_ts"])


def latest_volatility(ticks: DataFrame, volatility: DataFrame) -> DataFrame:
    """Volatility in force at each tick: newest observation in ``[tick day - 7, tick day]``, else 20."""
    keyed = ticks.select("series_id", "tick_ts").withColumn("_tick_day", utc_date(F.col("tick_ts")))
    joined = asof_join(keyed, volatility, ["series_id"], "_tick_day", "obs_date", ["vix"], 0, 7, "_v")
    return joined.select(
        "series_id",
        "tick_ts",
        F.coalesce(F.col("_v.vix"), F.lit(DEFAULT_VIX)).alias("vix"),
        F.col("_v.vix").isNull().alias("vix_imputed"),
    )


def tick_signals(ticks: DataFrame) -> DataFrame:
    """The signals a tick observed, with missing values read as the defaults."""
    return ticks.select(
        "series_id",
        "tick_ts",
        F.coalesce(F.col("sources.gdelt.sentiment"), F.lit(DEFAULT_SENTIMENT)).alias("sentiment"),
        F.coalesce(F.col("sources.market.return"), F.lit(DEFAULT_RETURN)).alias("market_return"),
        F.coalesce(F.col("sources.vix.value"), F.lit(DEFAULT_VIX)).alias("vix"),
        (
            F.col("sources.gdelt.sentiment").isNotNull()
            & F.col("sources.market.return").isNotNull()
            & F.col("sources.vix.value").isNotNull()
        ).alias("has_features"),
    )


def score_fixed(frame: DataFrame, t: sc.Thresholds = sc.FIXED) -> DataFrame:
    """Add the rule score with the fixed thresholds."""
    cols = sc.score_columns(F.col("sentiment"), F.col("market_return"), F.col("vix"), t=t)
    return frame.withColumns(cols)


def serving_features(signals: DataFrame, keys: tuple[str, ...] = ("series_id", "tick_ts")) -> DataFrame:
    """The 29 model features of a tick without history.

    The three pattern flags are 0, ``div_high_vix`` is ``vix > 25``, the
    averages and previous-day values equal the current values: this is what a
    single live observation can offer.
    """
    scored = score_fixed(signals)
    s, r, v = F.col("sentiment"), F.col("market_return"), F.col("vix")
    m = F.col("divergence_magnitude")
    cols = {
        "is_anomaly": fl.flag(F.col("is_anomaly")),
        **fl.risk_flags(F.col("risk_level")),
        "div_positive_news_negative_market": F.lit(0),
        "div_negative_news_positive_market": F.lit(0),
        "div_moderate_divergence": F.lit(0),
        "div_high_vix": fl.flag(v > 25),
        **fl.volatility_bands(v),
        "sentiment_3day_avg": s,
        "vix_3day_avg": v,
        "market_return_3day_avg": r,
        "sentiment_7day_avg": s,
        "vix_7day_avg": v,
        "market_return_7day_avg": r,
        **fl.interaction_terms(s, r, v, m),
        "prev_day_sentiment": s,
        "prev_day_market": r,
        "prev_day_vix": v,
    }
    carried = [c for c in ("risk_level", "divergence_type", "has_features") if c in scored.columns]
    out = scored.withColumns(cols)
    return out.select(
        *keys,
        *[F.col(c).cast("int" if c in INT_FEATURES else "double").alias(c) for c in GOLD_FEATURES],
        *carried,
    )


def prediction_confidence(frame: DataFrame, probability: str = "crash_probability") -> DataFrame:
    """Predicted flag and confidence grade; ``unavailable`` when there is no probability."""
    p = F.col(probability)
    return frame.withColumns(
        {
            "crash_predicted": F.coalesce(p > 0.5, F.lit(False)),
            "confidence": F.when(p.isNull(), F.lit("unavailable"))
            .when((p > 0.7) | (p < 0.3), F.lit("high"))
            .otherwise(F.lit("medium")),
        }
    )


def stand_in_probability(frame: DataFrame) -> DataFrame:
    """``anomaly_score / 100`` as a probability, null for ticks without features."""
    return frame.withColumn(
        "crash_probability", F.when(F.col("has_features"), F.col("anomaly_score") / 100.0)
    )


def tick_status(frame: DataFrame, probability: str = "crash_probability") -> DataFrame:
    """Result record of each tick: status, scored signals, probability and data source."""
    return frame.select(
        "series_id",
        "tick_ts",
        F.when(F.col("anomaly_score") >= 50, F.lit("anomaly")).otherwise(F.lit("normal")).alias("status"),
        "sentiment",
        "market_return",
        "vix",
        F.col(probability).alias("ml_crash_prob"),
        F.lit(LIVE_FEED).alias("data_source"),
    )


def latest_archive_sentiment(tick_times: DataFrame, archives: DataFrame) -> DataFrame:
    """For each distinct tick time, the sentiment of the newest archive published at or before it.

    Ties on ``published_at`` go to the greatest ``archive_name``.  The lookback
    is unbounded, so it runs in two parts: within a UTC day a window over that
    day's archives and ticks (a partition bounded by one day's deliveries);
    across days a running maximum over one row per day.
    """
    arch = archives.select(
        F.col("published_at").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct("published_at", "archive_name", "sentiment").alias("_a"),
    )
    ticks = tick_times.select(F.col("tick_ts").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).alias("_a"))
    ticks = ticks.withColumn("_a", F.col("_a").cast(arch.schema["_a"].dataType))
    events = arch.unionByName(ticks).withColumn("_day", utc_date(F.col("_t")))
    w = Window.partitionBy("_day").orderBy("_t", "_kind", F.col("_a.archive_name")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    within = events.withColumn("_same_day", F.max("_a").over(w)).where(F.col("_kind") == 1)
    # Carry across days: one row per day with archives (its newest archive) and
    # one per tick day asking for the newest archive up to the day before.  The
    # running maximum runs over a table bounded by the number of calendar days.
    per_day = arch.groupBy(utc_date(F.col("_t")).alias("_k")).agg(F.max("_a").alias("_a")).withColumn("_kind", F.lit(0))
    asks = within.select(F.date_sub("_day", 1).alias("_k"), F.col("_day").alias("_ask")).distinct()
    asks = asks.withColumn("_kind", F.lit(1)).withColumn("_a", F.lit(None).cast(arch.schema["_a"].dataType))
    run = per_day.withColumn("_ask", F.lit(None).cast("date")).unionByName(asks)
    run = run.withColumn(
        "_prior", F.max("_a").over(Window.orderBy("_k", "_kind").rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("_kind") == 1)
    joined = within.join(run.select(F.col("_ask").alias("_day"), "_prior"), "_day", "left")
    best = F.coalesce(F.col("_same_day"), F.col("_prior"))
    return joined.select(
        F.col("_t").alias("tick_ts"),
        F.coalesce(best.getField("sentiment"), F.lit(DEFAULT_SENTIMENT)).alias("sentiment"),
        best.getField("archive_name").alias("archive_name"),
    )


def payload_for_ticks(ticks: DataFrame, returns: DataFrame, window_seconds: int = PAYLOAD_WINDOW_SECONDS) -> DataFrame:
    """For each tick, the series' payload with the latest ``fetched_at`` in ``[tick_ts, tick_ts + 30 min)``.

    Payloads and ticks meet on ``(series_id, 30-minute slot)``; a tick spans
    at most two slots, so each payload pairs with a bounded number of ticks.
    """
    slot = F.floor(F.unix_seconds("tick_ts") / window_seconds)
    tb = ticks.select("series_id", "tick_ts", F.explode(F.array(slot, slot + 1)).alias("_slot"))
    pb = returns.select(
        "series_id",
        F.floor(F.unix_seconds("fetched_at") / window_seconds).alias("_slot"),
        F.struct("fetched_at", "market_return", "close").alias("_p"),
    )
    j = tb.join(pb, ["series_id", "_slot"]).where(
        (F.col("_p.fetched_at") >= F.col("tick_ts"))
        & (F.unix_micros(F.col("_p.fetched_at")) < F.unix_micros(F.col("tick_ts")) + window_seconds * 1_000_000)
    )
    best = j.groupBy("series_id", "tick_ts").agg(F.max("_p").alias("_p"))
    return ticks.select("series_id", "tick_ts").join(best, ["series_id", "tick_ts"], "left").select(
        "series_id",
        "tick_ts",
        F.coalesce(F.col("_p.market_return"), F.lit(DEFAULT_RETURN)).alias("market_return"),
        F.coalesce(F.col("_p.close"), F.lit(0.0)).alias("close"),
    )
