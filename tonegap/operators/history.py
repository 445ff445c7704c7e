"""Model features of live ticks that continue their series' stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegap.functions.flags import flag
from tonegap.operators.features import GOLD_FEATURES, INT_FEATURES, SIGNALS, row_features

#: Stored rows before a tick that its longest average takes in.
ROWS_BEFORE = 6


def rows_before(ticks: DataFrame, metrics: DataFrame, n: int = ROWS_BEFORE) -> DataFrame:
    """``ticks`` (``series_id``, ``tick_day``, ...) with ``before``: the signals of the last ``n`` stored rows before that day.

    The newest row comes last, and however old the rows are, they count.
    Stored rows and the days that ask stand in one order per series, so each
    day takes over what the newest stored row before it has gathered.  A series
    has a row a day at most, which bounds the window.
    """
    by_day = Window.partitionBy("series_id").orderBy("day")
    signals = F.struct(*SIGNALS)
    gathered = metrics.select("series_id", "day", F.collect_list(signals).over(by_day.rowsBetween(1 - n, 0)).alias("before"))
    asks = ticks.select("series_id", F.col("tick_day").alias("day")).distinct().withColumn("before", F.lit(None).cast(gathered.schema["before"].dataType))
    events = asks.withColumn("stored", F.lit(0)).union(gathered.withColumn("stored", F.lit(1)))
    #: A day asks before its own stored row is in.
    so_far = Window.partitionBy("series_id").orderBy("day", "stored").rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumn("before", F.last("before", ignorenulls=True).over(so_far)).where("stored = 0")
    return ticks.join(known.select("series_id", F.col("day").alias("tick_day"), "before"), ["series_id", "tick_day"])


def _mean_with_before(signal: str, rows: int) -> Column:
    """The exact mean of a tick's signal and those of up to ``rows`` stored rows before it, nulls left out."""
    before = F.coalesce(F.col("before"), F.array().cast("array<struct<sentiment: double, market_return: double, vix: double>>"))
    latest = F.slice(before, F.greatest(F.size(before) - rows + 1, F.lit(1)), rows)
    values = F.array_compact(F.concat(F.array(F.col(signal)), F.transform(latest, lambda row: row[signal])))
    total = F.aggregate(values, F.lit(0).cast("decimal(30,8)"), lambda a, x: (a + x.cast("decimal(30,8)")).cast("decimal(30,8)"))
    return F.try_divide(total.cast("double"), F.size(values))


def history_features(scored: DataFrame, metrics: DataFrame) -> DataFrame:
    """The 29 gold features of each scored tick as the newest row after its series' stored rows of earlier days.

    ``scored`` has ``tick_day``, the signals and the rule score.  Without a
    stored row before it, a tick's previous-day values are null and its
    averages are its own values.
    """
    framed = row_features(rows_before(scored.withColumn("is_anomaly", flag(F.col("is_anomaly"))), metrics))
    last = F.try_element_at("before", F.lit(-1))
    means = {f"{signal}_{rows + 1}day_avg": _mean_with_before(signal, rows) for rows in (2, 6) for signal in SIGNALS}
    previous = {"prev_day_sentiment": last["sentiment"], "prev_day_market": last["market_return"], "prev_day_vix": last["vix"]}
    typed = [F.col(c).cast("int" if c in INT_FEATURES else "double").alias(c) for c in GOLD_FEATURES]
    carried = [c for c in scored.columns if c not in GOLD_FEATURES]
    return framed.withColumns(means | previous).select(*carried, *typed)
