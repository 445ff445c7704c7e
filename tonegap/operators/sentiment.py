"""Daily and per-archive news sentiment, confidence and calibration."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegap.functions.numeric import clamp_decimal, exact_mean, round_decimal_half_even, round_half_even
from tonegap.functions.timefmt import compact_day_to_date, utc_date
from tonegap.sources.news import economic_tones, usable_live_lines

TONE_LIMIT = 10
MIN_ARTICLES = 100
MIN_CALIBRATION_DAYS = 10
HIGH_FLOOR = -0.15
LOW_CEILING = -0.45
UNCALIBRATED_HIGH = 0.0
UNCALIBRATED_LOW = -0.5


def mean_tone(total, count):
    """Exact mean clamped to the tone range and rounded to cents; 0.0 without tones."""
    mean = clamp_decimal(exact_mean(total, count), -TONE_LIMIT, TONE_LIMIT)
    return F.coalesce(round_decimal_half_even(mean, 2), F.lit(0.0))


def daily_sentiment(articles: DataFrame) -> DataFrame:
    """Mean tone of economic articles per ``(series_id, day)``.

    One shuffle de-duplicates deliveries by ``record_id`` (spread by the article
    id, so no series or day is hot); the daily aggregate is then combined
    map-side before its own, tiny shuffle.  Tones are summed as decimals, so
    the mean does not depend on partitioning.
    """
    tones = economic_tones(articles)
    agg = tones.groupBy("series_id", "day").agg(
        F.sum("tone_exact").alias("_total"),
        F.count(F.lit(1)).alias("article_count"),
        F.count("tone_exact").alias("parsed_count"),
    )
    return agg.select(
        "series_id",
        "day",
        mean_tone(F.col("_total"), F.col("parsed_count")).alias("sentiment"),
        "article_count",
        "parsed_count",
    )


def known_daily_sentiment(articles: DataFrame) -> DataFrame:
    """``daily_sentiment`` as it was known at the end of each day: only articles that had arrived by then (UTC) count.

    Copies of an article count from the first one's arrival.
    """
    arrived = utc_date(F.col("ingested_at")) <= compact_day_to_date(F.col("gkg_date").cast("string"))
    return daily_sentiment(articles.where(arrived))


def anomaly_themes(anomalies: DataFrame, articles: DataFrame) -> DataFrame:
    """The themes of each anomalous day's economic articles, with their tone that day and usually.

    Articles are counted per day and theme first; the usual tone adds up those
    counts, at most one per calendar day, so no frequent theme gathers its
    articles in one task.
    """
    tones = economic_tones(articles, "themes").where(F.col("tone_exact").isNotNull())
    names = F.transform(F.split("themes", ";"), lambda part: F.btrim(F.split_part(part, F.lit(","), F.lit(1)), F.lit(" \t\r\n\f\v")))
    themes = F.array_distinct(F.filter(names, lambda name: name != ""))
    totals = tones.groupBy("series_id", "day").agg(F.count(F.lit(1)).alias("_all"))
    per_day = (
        tones.select("series_id", "day", "tone_exact", F.explode(themes).alias("theme"))
        .groupBy("series_id", "day", "theme")
        .agg(F.count(F.lit(1)).alias("articles"), F.sum("tone_exact").alias("_total"))
    )
    always = Window.partitionBy("series_id", "theme")
    usual = F.sum("_total").over(always).cast("double") / F.sum("articles").over(always)
    return (
        per_day.withColumn("usual_tone", usual)
        .join(anomalies.select("series_id", "day", "divergence_type"), ["series_id", "day"])
        .join(totals, ["series_id", "day"])
        .select(
            "series_id",
            "day",
            "theme",
            "divergence_type",
            "articles",
            (F.col("articles") / F.col("_all")).alias("article_share"),
            (F.col("_total").cast("double") / F.col("articles")).alias("mean_tone"),
            "usual_tone",
        )
    )


def low_confidence_days(daily: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """Per series: days with a sentiment row, and those resting on too few or no parsed tones."""
    low = (F.col("article_count") < min_articles) | (F.col("parsed_count") == 0)
    return daily.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(low).alias("low_confidence_days"),
    )


def sentiment_distribution(daily: DataFrame) -> DataFrame:
    """Distribution of each series' non-zero daily sentiment with positional percentiles.

    ``p10``/``p90`` are the values at 0-based positions ``n // 10`` and
    ``9n // 10`` of the ascending order.  A series holds at most one row per
    day, so its window partition is bounded by the calendar, not by the data.
    """
    nz = daily.where(F.col("sentiment") != 0.0).select("series_id", "sentiment")
    ranked = nz.withColumn("_pos", F.row_number().over(Window.partitionBy("series_id").orderBy("sentiment")) - 1)
    ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("series_id")))
    total = F.sum(F.col("sentiment").cast("decimal(26,12)"))
    return ranked.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        (total / F.count(F.lit(1)).cast("decimal(12,0)")).cast("double").alias("mean_sentiment"),
        F.stddev_samp("sentiment").alias("std_sentiment"),
        F.min("sentiment").alias("min_sentiment"),
        F.max("sentiment").alias("max_sentiment"),
        F.max(F.when(F.col("_pos") == F.floor(F.col("_n") / 10), F.col("sentiment"))).alias("p10"),
        F.max(F.when(F.col("_pos") == F.floor(F.col("_n") * 9 / 10), F.col("sentiment"))).alias("p90"),
    )


def calibrate_thresholds(instruments: DataFrame, distribution: DataFrame) -> DataFrame:
    """Per-series news thresholds from the sentiment distribution.

    With at least ten non-zero days: ``high = max(p90, -0.15)`` and
    ``low = min(p10, -0.45)``, rounded to cents; otherwise the uncalibrated
    pair ``(0.0, -0.5)``.  Uses the whole history, later days included.
    """
    counted = instruments.select("series_id").distinct().join(
        distribution.select("series_id", "n", "p10", "p90"), "series_id", "left"
    )
    return counted.select(
        "series_id",
        *_threshold_columns("sentiment_high", "sentiment_low"),
        F.coalesce(F.col("n") >= MIN_CALIBRATION_DAYS, F.lit(False)).alias("calibrated"),
    )


def _threshold_columns(high: str, low: str) -> list[Column]:
    """Both thresholds from the columns ``n``, ``p10`` and ``p90``."""
    ok = F.coalesce(F.col("n") >= MIN_CALIBRATION_DAYS, F.lit(False))
    above = round_half_even(F.greatest(F.col("p90"), F.lit(HIGH_FLOOR)), 2)
    below = round_half_even(F.least(F.col("p10"), F.lit(LOW_CEILING)), 2)
    return [
        F.when(ok, above).otherwise(F.lit(UNCALIBRATED_HIGH)).alias(high),
        F.when(ok, below).otherwise(F.lit(UNCALIBRATED_LOW)).alias(low),
    ]


def thresholds_so_far(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """For each calendar day, its series' thresholds from the non-zero sentiment of earlier days alone.

    ``known_days`` counts those days.  A series' days are taken in order and
    each sentiment is put in its place among the earlier ones, so both
    percentiles are exact at every day without sorting afresh.  A series has at
    most one row a day on either side, so its group is bounded by the calendar.
    """

    def walk(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values(["day", "asks"], ascending=[True, False])
        seen: list[float] = []
        rows = []
        for day, asks, sentiment in zip(days.day, days.asks, days.sentiment, strict=True):
            if not asks:
                insort(seen, sentiment)
            elif seen:
                rows.append((day, len(seen), seen[len(seen) // 10], seen[len(seen) * 9 // 10]))
            else:
                rows.append((day, 0, None, None))
        found = pd.DataFrame(rows, columns=["day", "n", "p10", "p90"])
        return found.assign(series_id=days.series_id.iloc[0])[["series_id", "day", "n", "p10", "p90"]]

    asked = calendar.select("series_id", "day", F.lit(True).alias("asks"), F.lit(None).cast("double").alias("sentiment"))
    told = daily.where("sentiment != 0").select("series_id", "day", F.lit(False).alias("asks"), "sentiment")
    schema = "series_id long, day date, n long, p10 double, p90 double"
    known = asked.union(told).groupBy("series_id").applyInPandas(walk, schema)
    return known.select("series_id", "day", F.col("n").alias("known_days"), *_threshold_columns("known_high", "known_low"))


def recent_tone(ticks: DataFrame, tones: DataFrame, hours: int = 24) -> DataFrame:
    """``sentiment`` and ``tone_count`` of each tick from its series' own tones of the last ``hours``, up to the tick.

    ``tones`` has ``series_id``, ``arrived_at`` and ``tone_exact``.  Tones that
    arrived together are added up first; ticks and sums then stand in one order
    per series, and a frame over time takes in what lies within reach.
    """
    micros = F.unix_micros("arrived_at").alias("at")
    sums = tones.where("series_id is not null and tone_exact is not null").groupBy("series_id", micros).agg(
        F.sum("tone_exact").alias("total"), F.count("*").alias("tones")
    )
    asks = ticks.select("series_id", F.unix_micros("tick_ts").alias("at"), "tick_ts")
    events = sums.withColumn("tick_ts", F.lit(None).cast("timestamp")).unionByName(asks, allowMissingColumns=True)
    reach = Window.partitionBy("series_id").orderBy("at").rangeBetween(1 - hours * 3_600_000_000, 0)
    found = events.withColumns({"_total": F.sum("total").over(reach), "_tones": F.coalesce(F.sum("tones").over(reach), F.lit(0))})
    return found.where("tick_ts is not null").select(
        "series_id", "tick_ts", mean_tone(F.col("_total"), F.col("_tones")).alias("sentiment"), F.col("_tones").alias("tone_count")
    )


def snapshot_sentiment(archives: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean tone of usable economic lines per archive; 0.0 for archives without any."""
    per_archive = usable_live_lines(lines).groupBy("archive_name").agg(
        F.sum("tone_exact").alias("_total"), F.count(F.lit(1)).alias("tone_count")
    )
    return (
        archives.select("archive_name", "published_at")
        .join(per_archive, "archive_name", "left")
        .select(
            "archive_name",
            "published_at",
            mean_tone(F.col("_total"), F.col("tone_count")).alias("sentiment"),
            F.coalesce(F.col("tone_count"), F.lit(0)).cast("bigint").alias("tone_count"),
        )
    )
