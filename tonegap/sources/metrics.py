"""The daily-metrics store: typed view of its write log and its current state.

The store is kept as an append-only log of writes (``metric_writes``).  Its
state is the result of applying the writes in ``write_id`` order with two
rules: a live write always replaces the day's row; a backfill write is stored
only when the day has no row yet or its row has no ``metric_id`` (a live row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegap.functions.text import parse_double, parse_int_text, truthy_flag
from tonegap.functions.timefmt import iso_date, iso_instant

LIVE_WRITER = "live"
BACKFILL_WRITER = "backfill"


def normalize_types(writes: DataFrame) -> DataFrame:
    """Every write with typed columns; unparseable text becomes null, never an error."""
    return writes.select(
        "write_id",
        "series_id",
        iso_date(F.col("date")).alias("day"),
        iso_instant(F.col("timestamp")).alias("ts"),
        "writer",
        parse_double(F.col("sentiment")).alias("sentiment"),
        parse_double(F.col("market_return")).alias("market_return"),
        parse_double(F.col("vix")).alias("vix"),
        parse_int_text(F.col("anomaly_score")).alias("anomaly_score"),
        truthy_flag(F.col("is_anomaly")).alias("is_anomaly"),
        parse_double(F.col("divergence_magnitude")).alias("divergence_magnitude"),
    )


def surviving_writes(writes: DataFrame) -> DataFrame:
    """The one write per ``(series_id, date)`` that the store holds after all writes.

    Closed form of the replay: start from the last live write ``L`` (if any).
    If ``L`` carries a ``metric_id`` it stays.  Otherwise the first later
    backfill write with a ``metric_id`` wins; failing that the last later
    backfill write; failing that ``L``.  One shuffle on the key; keys hold a
    handful of writes, so the per-key window is small whatever the skew of
    series.
    """
    key = ["series_id", "date"]
    w = Window.partitionBy(*key)
    is_live = F.col("writer") == LIVE_WRITER
    marked = writes.withColumn("_last_live", F.max(F.when(is_live, F.col("write_id"))).over(w))
    after = F.col("_last_live").isNull() | (F.col("write_id") > F.col("_last_live"))
    row = F.struct(*[F.col(c) for c in writes.columns])
    agg = marked.groupBy(*key).agg(
        F.max_by(F.when(F.col("write_id") == F.col("_last_live"), row), F.when(F.col("write_id") == F.col("_last_live"), F.col("write_id"))).alias("live_row"),
        F.min_by(
            F.when(~is_live & after & F.col("metric_id").isNotNull(), row),
            F.when(~is_live & after & F.col("metric_id").isNotNull(), F.col("write_id")),
        ).alias("first_keyed"),
        F.max_by(F.when(~is_live & after, row), F.when(~is_live & after, F.col("write_id"))).alias("last_backfill"),
    )
    chosen = (
        F.when(F.col("live_row.metric_id").isNotNull(), F.col("live_row"))
        .when(F.col("first_keyed").isNotNull(), F.col("first_keyed"))
        .when(F.col("last_backfill").isNotNull(), F.col("last_backfill"))
        .otherwise(F.col("live_row"))
    )
    return agg.select(chosen.alias("w")).select("w.*")


def read_daily_metrics(writes: DataFrame) -> DataFrame:
    """The store's current rows with measures cast to numbers, one per ``(series_id, day)``."""
    s = surviving_writes(writes)
    return s.select(
        "series_id",
        iso_date(F.col("date")).alias("day"),
        parse_double(F.col("sentiment")).alias("sentiment"),
        parse_double(F.col("market_return")).alias("market_return"),
        parse_double(F.col("vix")).alias("vix"),
        parse_int_text(F.col("anomaly_score")).alias("anomaly_score"),
        truthy_flag(F.col("is_anomaly")).alias("is_anomaly"),
        "risk_level",
        "divergence_type",
        parse_double(F.col("divergence_magnitude")).alias("divergence_magnitude"),
        "writer",
        "metric_id",
        "write_id",
        iso_instant(F.col("timestamp")).alias("ts"),
    )
