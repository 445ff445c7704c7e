"""Weekday calendar per series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekday_calendar(instruments: DataFrame, start_day: dt.date, end_day: dt.date) -> DataFrame:
    """Every Monday-to-Friday date in ``[start_day, end_day]`` for every series.

    Generated per instrument row with ``sequence``/``explode``, so it needs no
    join and scales with the number of series.  Holidays stay in.
    """
    days = F.explode(F.sequence(F.lit(start_day), F.lit(end_day))).alias("day")
    return (
        instruments.select("series_id").distinct()
        .select("series_id", days)
        .where(F.weekday("day") < 5)
    )
