"""What the backfill would have said at the time: scores without late data, and without hindsight in the thresholds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegap.functions import scoring as sc
from tonegap.operators import align, scoring, sentiment
from tonegap.plans import backfill
from tonegap.sources import market
from tonegap.sources.tables import read_table


def point_in_time_backfill(
    spark: SparkSession, tables_dir: str, start_day: dt.date = backfill.START_DAY, end_day: dt.date = backfill.END_DAY
) -> DataFrame:
    """Which alerts did late or corrected data create or remove?

    Every weekday is scored twice with the fixed thresholds: on what had
    arrived by its end (``known_``), and on all data (``final_``).
    """
    articles, bars, observations = (read_table(spark, tables_dir, t) for t in ("news_articles", "price_bars", "vol_observations"))
    calendar = backfill.weekday_calendar(spark, tables_dir, start_day, end_day)
    known = align.known_signals(
        calendar,
        sentiment.known_daily_sentiment(articles),
        market.bar_versions(bars, start_day, end_day),
        market.volatility_versions(observations),
    )
    daily = align.lookup_sentiment(calendar, sentiment.daily_sentiment(articles))
    final = align.asof_volatility(
        align.daily_return(daily, market.read_price_bars(bars, start_day, end_day)), market.read_volatility(observations)
    )
    return _scored(known, "known").join(_scored(final, "final"), ["series_id", "day"])


def _scored(signals: DataFrame, name: str) -> DataFrame:
    scored = scoring.anomaly_score(signals, calibrated=False)
    columns = {"sentiment": "sentiment", "market_return": "return", "vix": "vix", "anomaly_score": "score", "risk_level": "risk"}
    return scored.select("series_id", "day", *[F.col(c).alias(f"{name}_{short}") for c, short in columns.items()])


def backfill_without_hindsight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which alerts depend on thresholds that later news has set?

    Each day is scored with thresholds from the news of earlier days alone, and
    ``hindsight_score`` is its score under those of the whole history.
    """
    daily = backfill.shared_daily_sentiment(spark, tables_dir)
    signals = backfill.signals_from(spark, tables_dir, daily)
    known = sentiment.thresholds_so_far(backfill.weekday_calendar(spark, tables_dir), daily)
    signals = signals.join(known, ["series_id", "day"])
    s, r, v = F.col("sentiment"), F.col("market_return"), F.col("vix")
    own = sc.score_columns(s, r, v, F.col("known_high"), F.col("known_low"))
    hindsight = sc.score_columns(s, r, v, F.col("sentiment_high"), F.col("sentiment_low"))
    return signals.select(
        "series_id",
        "day",
        "sentiment",
        "market_return",
        "vix",
        "known_days",
        "known_high",
        "known_low",
        *[own[c].alias(c) for c in ("anomaly_score", "is_anomaly", "risk_level", "divergence_type", "divergence_magnitude")],
        hindsight["anomaly_score"].alias("hindsight_score"),
    )
