"""Backfill side: news sentiment, calibration, alignment, scoring and reports.

Each function reads the input tables it needs from ``tables_dir`` and returns
a lazy DataFrame.  The chain is: articles -> economic tones -> daily sentiment
-> calibrated thresholds; calendar + sentiment + bars + volatility -> aligned
signals -> scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tonegap.operators import align, calendar, reports, scoring, sentiment
from tonegap.sources import market, news
from tonegap.sinks.tables import materialize
from tonegap.sources.tables import read_table

START_DAY = market.DEFAULT_START
END_DAY = market.DEFAULT_END


def scan_news_range(
    spark: SparkSession, tables_dir: str, start_day: dt.date = START_DAY, end_day: dt.date = END_DAY
) -> DataFrame:
    """Distinct articles published in the inclusive day range."""
    return news.scan_news_range(read_table(spark, tables_dir, "news_articles"), start_day, end_day)


def filter_economic_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill and live economic-theme flags per distinct article."""
    return news.article_themes(read_table(spark, tables_dir, "news_articles"))


def extract_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed tone (first packed field) per distinct article."""
    return news.article_tone(read_table(spark, tables_dir, "news_articles"))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean economic tone per series and day, over every day in the data."""
    return sentiment.daily_sentiment(read_table(spark, tables_dir, "news_articles"))


def low_confidence_days(spark: SparkSession, tables_dir: str, min_articles: int = sentiment.MIN_ARTICLES) -> DataFrame:
    """Per series, days whose sentiment rests on too few articles or no parsed tone."""
    return sentiment.low_confidence_days(daily_sentiment(spark, tables_dir), min_articles)


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of non-zero daily sentiment per series."""
    return sentiment.sentiment_distribution(daily_sentiment(spark, tables_dir))


def thresholds_from(spark: SparkSession, tables_dir: str, daily: DataFrame) -> DataFrame:
    """Per-series news thresholds from a given daily sentiment table."""
    instruments = read_table(spark, tables_dir, "instruments")
    return sentiment.calibrate_thresholds(instruments, sentiment.sentiment_distribution(daily))


def calibrate_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series news thresholds from the whole sentiment history."""
    return thresholds_from(spark, tables_dir, daily_sentiment(spark, tables_dir))


def weekday_calendar(
    spark: SparkSession, tables_dir: str, start_day: dt.date = START_DAY, end_day: dt.date = END_DAY
) -> DataFrame:
    """Every weekday of the range for every instrument."""
    return calendar.weekday_calendar(read_table(spark, tables_dir, "instruments"), start_day, end_day)


def read_price_bars(
    spark: SparkSession, tables_dir: str, start_day: dt.date = START_DAY, end_day: dt.date = END_DAY
) -> DataFrame:
    """One current bar per series and day."""
    return market.read_price_bars(read_table(spark, tables_dir, "price_bars"), start_day, end_day)


def read_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numeric volatility value per series and day."""
    return market.read_volatility(read_table(spark, tables_dir, "vol_observations"))


def lookup_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days with their sentiment, 0.0 when the day has none."""
    return align.lookup_sentiment(weekday_calendar(spark, tables_dir), daily_sentiment(spark, tables_dir))


def asof_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days with the latest close of the last seven days."""
    return align.asof_close(weekday_calendar(spark, tables_dir), read_price_bars(spark, tables_dir))


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days with the percent change between the previous and the as-of close."""
    out = align.daily_return(weekday_calendar(spark, tables_dir), read_price_bars(spark, tables_dir))
    return out.select("series_id", "day", "market_return", "return_imputed")


def asof_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days with the latest volatility value of the last seven days, else 20."""
    return align.asof_volatility(weekday_calendar(spark, tables_dir), read_volatility(spark, tables_dir))


def shared_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment written once to the shared folder, for jobs that read it more than once.

    Calibration and the calendar lookup both need it; a written copy keeps the
    article table (the only input that grows with data volume) to one scan.
    """
    return materialize(daily_sentiment(spark, tables_dir), "daily-sentiment")


def signals_from(
    spark: SparkSession,
    tables_dir: str,
    daily: DataFrame,
    start_day: dt.date = START_DAY,
    end_day: dt.date = END_DAY,
) -> DataFrame:
    """Aligned signals built from a given daily sentiment table."""
    return align.daily_signals(
        weekday_calendar(spark, tables_dir, start_day, end_day),
        daily,
        read_price_bars(spark, tables_dir, start_day, end_day),
        read_volatility(spark, tables_dir),
        thresholds_from(spark, tables_dir, daily),
    )


def daily_signals(
    spark: SparkSession, tables_dir: str, start_day: dt.date = START_DAY, end_day: dt.date = END_DAY
) -> DataFrame:
    """Aligned sentiment, return and volatility per calendar day, with calibrated thresholds."""
    return signals_from(spark, tables_dir, shared_daily_sentiment(spark, tables_dir), start_day, end_day)


def divergence_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First matching divergence rule per day, with calibrated thresholds."""
    return scoring.divergence_pattern(daily_signals(spark, tables_dir))


def volatility_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility points and the type given when no divergence rule matched."""
    return scoring.volatility_points(daily_signals(spark, tables_dir))


def divergence_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between tone and return per day and its bonus points."""
    return scoring.divergence_magnitude(daily_signals(spark, tables_dir))


def anomaly_score(spark: SparkSession, tables_dir: str, calibrated: bool = True) -> DataFrame:
    """Score per aligned day (calibrated thresholds by default)."""
    return scoring.anomaly_score(daily_signals(spark, tables_dir), calibrated=calibrated)


def anomaly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous scored days, the rows that go to the event sinks."""
    return scoring.anomaly_rows(anomaly_score(spark, tables_dir))


def anomaly_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which themes did the articles of each anomalous day carry, and how did their tone differ from usual?"""
    return sentiment.anomaly_themes(anomaly_rows(spark, tables_dir), read_table(spark, tables_dir, "news_articles"))


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored days in series and date order."""
    return scoring.ordered_series(anomaly_score(spark, tables_dir))


def backfill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill report per series and overall."""
    daily = shared_daily_sentiment(spark, tables_dir)
    scored = scoring.anomaly_score(signals_from(spark, tables_dir, daily))
    return reports.backfill_summary(scored, sentiment.low_confidence_days(daily))


def source_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and imputed day counts per series and signal source."""
    return reports.source_quality(daily_signals(spark, tables_dir))


def divergence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive anomalous weekdays per series, for alert de-duplication."""
    return reports.divergence_streaks(anomaly_score(spark, tables_dir))
