"""Align sentiment, market return and volatility on the weekday calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegap.functions.numeric import round_half_even
from tonegap.operators.asof import asof_join, asof_join_windows, known_asof_join_windows

DEFAULT_SENTIMENT = 0.0
DEFAULT_RETURN = 0.0
DEFAULT_VIX = 20.0
CLOSE_WINDOW_DAYS = 7
PREV_CLOSE_WINDOW_DAYS = 14
VIX_WINDOW_DAYS = 7


def lookup_sentiment(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Each calendar day's sentiment; 0.0 and imputed when the day has none (no carry-forward)."""
    joined = calendar.join(
        daily.select("series_id", "day", F.col("sentiment").alias("_s"), F.col("article_count").alias("_n")),
        ["series_id", "day"],
        "left",
    )
    return joined.select(
        *calendar.columns,
        F.coalesce(F.col("_s"), F.lit(DEFAULT_SENTIMENT)).alias("sentiment"),
        F.col("_s").isNull().alias("sentiment_imputed"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("article_count"),
    )


def asof_close(calendar: DataFrame, bars: DataFrame, window_days: int = CLOSE_WINDOW_DAYS) -> DataFrame:
    """Latest close of the series within ``[day - 7, day]``; nulls when there is none."""
    joined = asof_join(calendar, bars, ["series_id"], "day", "bar_date", ["close"], 0, window_days, "c")
    return joined.select(
        *calendar.columns, F.col("c.bar_date").alias("close_date"), F.col("c.close").alias("close")
    )


def daily_return(
    frame: DataFrame,
    bars: DataFrame,
    window_days: int = CLOSE_WINDOW_DAYS,
    prev_window_days: int = PREV_CLOSE_WINDOW_DAYS,
) -> DataFrame:
    """Add the percent change from the previous close (``[day-14, day-1]``) to the
    as-of close (``[day-7, day]``), with the as-of ``close``.

    Both lookups start from the day itself, so a day without its own bar
    compares the same close with itself.  0.0 and imputed when either close is
    missing or the previous close is 0.
    """
    both = asof_join_windows(
        frame,
        bars,
        ["series_id"],
        "day",
        "bar_date",
        ["close"],
        {"_cur": (0, window_days), "_prev": (1, prev_window_days)},
    )
    pct = percent_change(F.col("_prev.close"), F.col("_cur.close"))
    return both.select(
        *frame.columns,
        F.coalesce(pct, F.lit(DEFAULT_RETURN)).alias("market_return"),
        pct.isNull().alias("return_imputed"),
        F.col("_cur.close").alias("close"),
    )


def percent_change(before: Column, after: Column) -> Column:
    """Percent change rounded to cents; null when a value is missing or the first is 0."""
    ok = after.isNotNull() & before.isNotNull() & (before != 0)
    return F.when(ok, round_half_even((after - before) / before * 100, 2))


def asof_volatility(
    frame: DataFrame, volatility: DataFrame, window_days: int = VIX_WINDOW_DAYS, day_col: str = "day"
) -> DataFrame:
    """Add the latest volatility value within ``[day - 7, day]``; 20.0 and imputed when there is none."""
    joined = asof_join(frame, volatility, ["series_id"], day_col, "obs_date", ["vix"], 0, window_days, "_v")
    return joined.select(
        *frame.columns,
        F.coalesce(F.col("_v.vix"), F.lit(DEFAULT_VIX)).alias("vix"),
        F.col("_v.vix").isNull().alias("vix_imputed"),
    )


def daily_signals(
    calendar: DataFrame,
    daily: DataFrame,
    bars: DataFrame,
    volatility: DataFrame,
    thresholds: DataFrame,
) -> DataFrame:
    """One row per calendar day with the three signals, imputation flags, close and thresholds.

    Every lookup is an equi-join on ``(series_id, day)`` (the as-of lookups are
    rewritten as such), so the calendar side is shuffled once and the joins
    chain on that partitioning.  The thresholds hold one row per series;
    adaptive execution broadcasts them once their size is known to be small.
    """
    out = asof_volatility(daily_return(lookup_sentiment(calendar, daily), bars), volatility)
    out = out.join(thresholds.select("series_id", "sentiment_high", "sentiment_low"), "series_id", "left")
    return out.select(
        "series_id",
        "day",
        "sentiment",
        "market_return",
        "vix",
        "close",
        "article_count",
        "sentiment_imputed",
        "return_imputed",
        "vix_imputed",
        "sentiment_high",
        "sentiment_low",
    )


def known_signals(calendar: DataFrame, daily: DataFrame, bars: DataFrame, volatility: DataFrame) -> DataFrame:
    """The three signals of each calendar day from what had arrived by its end.

    ``daily`` is ``known_daily_sentiment``; ``bars`` and ``volatility`` hold
    every version with the UTC date on which it arrived (``bar_versions``,
    ``volatility_versions``).
    """
    frame = calendar.join(daily.select("series_id", "day", F.col("sentiment").alias("_s")), ["series_id", "day"], "left")
    closes = {"_cur": (0, CLOSE_WINDOW_DAYS), "_prev": (1, PREV_CLOSE_WINDOW_DAYS)}
    frame = known_asof_join_windows(frame, bars, ["series_id"], "day", "bar_date", "loaded_at", "arrived_on", ["close"], closes)
    window = {"_vix": (0, VIX_WINDOW_DAYS)}
    frame = known_asof_join_windows(
        frame, volatility, ["series_id"], "day", "obs_date", "realtime_start", "arrived_on", ["vix"], window
    )
    return frame.select(
        *calendar.columns,
        F.coalesce("_s", F.lit(DEFAULT_SENTIMENT)).alias("sentiment"),
        F.coalesce(percent_change(F.col("_prev.close"), F.col("_cur.close")), F.lit(DEFAULT_RETURN)).alias("market_return"),
        F.coalesce("_vix.vix", F.lit(DEFAULT_VIX)).alias("vix"),
    )
