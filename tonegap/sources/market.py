"""Daily price bars, landed quote payloads and volatility observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegap.functions.text import parse_double
from tonegap.functions.timefmt import iso_date, utc_date

DEFAULT_START = dt.date(2023, 1, 2)
DEFAULT_END = dt.date(2024, 12, 31)
BAR_LOOKBACK_DAYS = 10


def read_price_bars(
    bars: DataFrame,
    start_day: dt.date = DEFAULT_START,
    end_day: dt.date = DEFAULT_END,
    lookback_days: int = BAR_LOOKBACK_DAYS,
) -> DataFrame:
    """One current bar per ``(series_id, bar_date)``.

    Keeps bars from ``lookback_days`` before ``start_day`` through ``end_day``
    with a non-null close (the date filter reaches the Parquet scan).  A later
    ``loaded_at`` replaces an earlier row, so corrections win; exact copies
    collapse.  ``max`` over a struct led by ``loaded_at`` picks the latest row
    in one hash aggregation with map-side combining.
    """
    latest = _usable_bars(bars, start_day, end_day, lookback_days).groupBy("series_id", "bar_date").agg(
        F.max(F.struct("loaded_at", "close", "open", "high", "low", "volume")).alias("b")
    )
    return latest.select(
        "series_id",
        "bar_date",
        F.col("b.open").alias("open"),
        F.col("b.high").alias("high"),
        F.col("b.low").alias("low"),
        F.col("b.close").alias("close"),
        F.col("b.volume").alias("volume"),
    )


def _usable_bars(bars: DataFrame, start_day: dt.date, end_day: dt.date, lookback_days: int) -> DataFrame:
    lo = start_day - dt.timedelta(days=lookback_days)
    return bars.where(
        (F.col("bar_date") >= F.lit(lo)) & (F.col("bar_date") <= F.lit(end_day)) & F.col("close").isNotNull()
    )


def bar_versions(
    bars: DataFrame,
    start_day: dt.date = DEFAULT_START,
    end_day: dt.date = DEFAULT_END,
    lookback_days: int = BAR_LOOKBACK_DAYS,
) -> DataFrame:
    """Every version of the bars that ``read_price_bars`` chooses from, with the UTC date it arrived."""
    kept = _usable_bars(bars, start_day, end_day, lookback_days)
    return kept.select("series_id", "bar_date", "loaded_at", "close", utc_date(F.col("loaded_at")).alias("arrived_on"))


def read_volatility(observations: DataFrame) -> DataFrame:
    """One numeric value per ``(series_id, obs_date)``, dropping the ``.`` sentinel.

    Values are trimmed; empty, ``.`` or non-numeric text is dropped.  Among
    differing values for a key the latest ``realtime_start`` wins.
    """
    latest = volatility_versions(observations).groupBy("series_id", "obs_date").agg(F.max(F.struct("realtime_start", "vix")).alias("o"))
    return latest.select("series_id", "obs_date", F.col("o.vix").alias("vix"))


def volatility_versions(observations: DataFrame) -> DataFrame:
    """Every numeric version of the observations, with the date it was published as ``arrived_on``."""
    return observations.select(
        "series_id",
        iso_date(F.col("obs_date")).alias("obs_date"),
        parse_double(F.col("value")).alias("vix"),
        "realtime_start",
        F.col("realtime_start").alias("arrived_on"),
    ).where(F.col("vix").isNotNull() & F.col("obs_date").isNotNull())


def read_price_chart(payloads: DataFrame) -> DataFrame:
    """Ordered non-null closes of each landed quote payload, once per fetch.

    ``closes`` is ``chart.result[0].indicators.quote[0].close`` without nulls,
    oldest first, or empty when any level is missing.  Landed copies are
    identical; the de-duplication key is ``(series_id, fetched_at)``.
    """
    first_close = F.get(F.get(F.col("payload.chart.result"), 0).getField("indicators").getField("quote"), 0).getField(
        "close"
    )
    closes = F.coalesce(F.array_compact(first_close), F.array().cast("array<double>"))
    return (
        payloads.select(
            "series_id",
            "fetched_at",
            closes.alias("closes"),
            F.col("payload.chart.error.code").alias("error_code"),
        )
        .dropDuplicates(["series_id", "fetched_at"])
        .withColumn("n_closes", F.size("closes"))
        .select("series_id", "fetched_at", "closes", "n_closes", "error_code")
    )
