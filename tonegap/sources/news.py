"""Article table scans and the landed 15-minute news archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegap.functions.text import first_field, parse_decimal, parse_double
from tonegap.functions.themes import econ_backfill, econ_live
from tonegap.functions.timefmt import compact_day_to_date
from tonegap.sources.archive_codec import ARCHIVE_LINE, archive_lines

def _stamp(day: dt.date, hhmmss: str) -> int:
    return int(day.strftime("%Y%m%d") + hhmmss)


def scan_news_range(articles: DataFrame, start_day: dt.date | None = None, end_day: dt.date | None = None) -> DataFrame:
    """One row per distinct ``record_id`` whose ``gkg_date`` lies in the inclusive day range.

    The range test is an integer comparison on the raw ``gkg_date`` column, so
    it is pushed to the Parquet scan.  Copies of a delivery share the
    ``record_id`` and are identical, so one of them is kept.  ``None`` bounds
    leave that side open.
    """
    cond = F.lit(True)
    if start_day is not None:
        cond = cond & (F.col("gkg_date") >= F.lit(_stamp(start_day, "000000")))
    if end_day is not None:
        cond = cond & (F.col("gkg_date") <= F.lit(_stamp(end_day, "235959")))
    return (
        articles.where(cond)
        .select("record_id", "gkg_date", "series_id", "themes", "v2tone")
        .dropDuplicates(["record_id"])
        .withColumn("day", compact_day_to_date(F.col("gkg_date").cast("string")))
        .select("record_id", "gkg_date", "day", "series_id", "themes", "v2tone")
    )


def article_themes(articles: DataFrame) -> DataFrame:
    """Both economic-theme flags per distinct article."""
    return (
        articles.select(
            "record_id",
            "series_id",
            econ_backfill(F.col("themes")).alias("econ_backfill"),
            econ_live(F.col("themes")).alias("econ_live"),
        )
        .dropDuplicates(["record_id"])
    )


def article_tone(articles: DataFrame) -> DataFrame:
    """The parsed tone (first packed field) per distinct article; null when unparseable."""
    return articles.select("record_id", parse_double(first_field(F.col("v2tone"))).alias("tone")).dropDuplicates(
        ["record_id"]
    )


def economic_tones(articles: DataFrame, *others: str) -> DataFrame:
    """Distinct economic articles (backfill rule) with day, exact decimal tone and the ``others`` columns.

    The theme filter runs before the de-duplication shuffle, and only the four
    needed columns cross it.  Copies are identical, so filtering first is safe.
    """
    return (
        articles.where(econ_backfill(F.col("themes")))
        .select(
            "record_id",
            "series_id",
            compact_day_to_date(F.col("gkg_date").cast("string")).alias("day"),
            parse_decimal(first_field(F.col("v2tone"))).alias("tone_exact"),
            *others,
        )
        .dropDuplicates(["record_id"])
    )


def read_news_archives(archives: DataFrame) -> DataFrame:
    """Decode each landed zip archive into its article lines.

    Only the first member counts; invalid UTF-8 bytes are dropped; lines with
    fewer than 16 tab-separated fields are left out.  ``line_no`` is the 1-based
    position among all lines of the member.
    """
    return archives.select("archive_name", "content").mapInPandas(archive_lines, ARCHIVE_LINE)


def usable_tone(themes: str = "themes", tone: str = "tone_text") -> Column:
    """The exact tone of a line that counts for live sentiment, else null."""
    return F.when(econ_live(F.col(themes)), parse_decimal(first_field(F.col(tone))))


def usable_live_lines(lines: DataFrame) -> DataFrame:
    """Archive lines whose themes match the live rule and whose tone parses."""
    return lines.select(
        "archive_name",
        econ_live(F.col("themes")).alias("econ"),
        parse_decimal(first_field(F.col("tone_text"))).alias("tone_exact"),
    ).where(F.col("econ") & F.col("tone_exact").isNotNull())
