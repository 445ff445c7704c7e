"""Per-day model features from the daily-metrics store.

All window features share one specification, ``partitionBy(series_id)
.orderBy(day)``, so Spark sorts each series once for every frame.  A series
holds one row per day, so a window partition is bounded by the calendar and not
by the volume of news behind it.  Frames count rows, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegap.functions.flags import divergence_flags, interaction_terms, risk_flags, volatility_bands

SIGNALS = ("sentiment", "market_return", "vix")
HORIZON = 7

# The 29 model features in the order the model sees them.
GOLD_FEATURES = (
    "sentiment",
    "market_return",
    "vix",
    "divergence_magnitude",
    "anomaly_score",
    "is_anomaly",
    "is_high_risk",
    "is_medium_risk",
    "is_low_risk",
    "div_positive_news_negative_market",
    "div_negative_news_positive_market",
    "div_moderate_divergence",
    "div_high_vix",
    "vix_panic",
    "vix_high",
    "vix_elevated",
    "vix_normal",
    "sentiment_3day_avg",
    "vix_3day_avg",
    "market_return_3day_avg",
    "sentiment_7day_avg",
    "vix_7day_avg",
    "market_return_7day_avg",
    "sentiment_x_market",
    "vix_x_divergence",
    "sentiment_x_vix",
    "prev_day_sentiment",
    "prev_day_market",
    "prev_day_vix",
)

GOLD_COLUMNS = (
    "series_id",
    "did_crash",
    "crash_severity",
    "date",
    "timestamp",
    *GOLD_FEATURES,
    "risk_level",
    "divergence_type",
)

INT_FEATURES = {
    "anomaly_score",
    "is_anomaly",
    "is_high_risk",
    "is_medium_risk",
    "is_low_risk",
    "div_positive_news_negative_market",
    "div_negative_news_positive_market",
    "div_moderate_divergence",
    "div_high_vix",
    "vix_panic",
    "vix_high",
    "vix_elevated",
    "vix_normal",
}


def series_window(order_col: str = "day") -> Window:
    return Window.partitionBy("series_id").orderBy(order_col)


def exact_frame_mean(col: str, w: Window) -> Column:
    """Mean over a window frame with an exact decimal sum (nulls left out)."""
    total = F.sum(F.col(col).cast("decimal(30,8)")).over(w)
    n = F.count(col).over(w)
    return total.cast("double") / n


def rolling_mean_columns(order_col: str = "day", names: dict[str, str] | None = None) -> dict[str, Column]:
    """Trailing 3-row and 7-row means of the three signals; partial frames allowed."""
    base = series_window(order_col)
    w3, w7 = base.rowsBetween(-2, 0), base.rowsBetween(-6, 0)
    names = names or {"sentiment": "sentiment", "vix": "vix", "market_return": "market_return"}
    out: dict[str, Column] = {}
    for size, w in ((3, w3), (7, w7)):
        for src in ("sentiment", "vix", "market_return"):
            out[f"{names[src]}_{size}day_avg"] = exact_frame_mean(src, w)
    return out


def lag_columns(order_col: str = "day") -> dict[str, Column]:
    """Previous row's signals; null on each series' first row."""
    w = series_window(order_col)
    return {
        "prev_day_sentiment": F.lag("sentiment", 1).over(w),
        "prev_day_market": F.lag("market_return", 1).over(w),
        "prev_day_vix": F.lag("vix", 1).over(w),
    }


def filled_lag_columns(order_col: str = "day") -> dict[str, Column]:
    """Previous row's signals where every null lag takes the series' first value."""
    w = series_window(order_col)
    first = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {
        f"prev_{short}": F.coalesce(F.lag(src, 1).over(w), F.first(src).over(first))
        for short, src in (("sentiment", "sentiment"), ("market", "market_return"), ("vix", "vix"))
    }


def future_return_columns(order_col: str = "day", horizon: int = HORIZON) -> dict[str, Column]:
    w = series_window(order_col)
    return {f"future_return_day{i}": F.lead("market_return", i).over(w) for i in range(1, horizon + 1)}


def forward_drop_column(order_col: str = "day", horizon: int = HORIZON) -> Column:
    """Sum of the negative returns of the next ``horizon`` rows (missing rows add 0).

    Summed exactly on decimals, so a total of exactly -3 stays -3.0.
    """
    w = series_window(order_col).rowsBetween(1, horizon)
    losses = F.least(F.col("market_return"), F.lit(0.0)).cast("decimal(30,8)")
    return F.coalesce(F.sum(losses).over(w), F.lit(0).cast("decimal(30,8)")).cast("double")


def crash_label_columns(drop: Column, crash_below: float = -3.0, severe_below: float = -5.0) -> dict[str, Column]:
    return {
        "did_crash": F.when(drop < crash_below, F.lit(1)).otherwise(F.lit(0)),
        "crash_severity": F.when(drop < severe_below, F.lit("severe"))
        .when(drop < crash_below, F.lit("moderate"))
        .otherwise(F.lit("none")),
    }


def alert_outcomes(metrics: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """How often a crash followed, per divergence type and risk level, against all days.

    Only days with ``horizon`` later rows in their series count: the outcome of
    the others is not complete.  ``lift`` is null when no crash followed at all.
    """
    later = F.count(F.lit(1)).over(series_window("day").rowsBetween(1, horizon))
    days = metrics.withColumns({"_later": later, "max_future_drop": forward_drop_column(horizon=horizon)})
    days = days.where(F.col("_later") == horizon).withColumns(crash_label_columns(F.col("max_future_drop")))
    groups = days.groupBy("divergence_type", "risk_level").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("did_crash").alias("crash_days"),
        F.count_if(F.col("crash_severity") == "severe").alias("severe_days"),
        F.sum(F.col("max_future_drop").cast("decimal(30,8)")).cast("double").alias("_drop"),
    )
    #: One row per type and level, so this window holds a few dozen rows whatever the input.
    everything = Window.partitionBy()
    usual = F.sum("crash_days").over(everything) / F.sum("days").over(everything)
    rate = F.col("crash_days") / F.col("days")
    return groups.withColumn("_usual", usual).select(
        "divergence_type",
        "risk_level",
        "days",
        "crash_days",
        "severe_days",
        rate.alias("crash_rate"),
        (F.col("_drop") / F.col("days")).alias("mean_future_drop"),
        F.when(F.col("_usual") > 0, rate / F.col("_usual")).alias("lift"),
    )


def same_day_label(metrics: DataFrame, drop_below: float = -2.0) -> DataFrame:
    """The alternative label: a same-day return below ``drop_below`` percent."""
    return metrics.select("series_id", "day", (F.col("market_return") < drop_below).alias("did_crash"))


def row_features(frame: DataFrame) -> DataFrame:
    """Flags, bands and interactions of each stored day (no windows)."""
    s, r, v = F.col("sentiment"), F.col("market_return"), F.col("vix")
    cols = {}
    cols.update(risk_flags(F.col("risk_level")))
    cols.update(divergence_flags(F.col("divergence_type")))
    cols.update(volatility_bands(v))
    cols.update(interaction_terms(s, r, v, F.col("divergence_magnitude")))
    return frame.withColumns(cols)


def gold_frame(metrics: DataFrame) -> DataFrame:
    """Every stored day with the 29 gold features and the forward crash label (nothing dropped).

    Expects ``read_daily_metrics`` columns.  All windows share one sort.
    """
    base = row_features(metrics)
    windowed = base.withColumns({**rolling_mean_columns(), **lag_columns()})
    drop = forward_drop_column()
    labelled = windowed.withColumn("max_future_drop", drop).withColumns(crash_label_columns(F.col("max_future_drop")))
    return labelled.select(
        "series_id",
        "did_crash",
        "crash_severity",
        F.col("day").alias("date"),
        F.col("ts").alias("timestamp"),
        *[F.col(c).cast("int" if c in INT_FEATURES else "double").alias(c) for c in GOLD_FEATURES],
        "risk_level",
        "divergence_type",
    )


def complete_rows(frame: DataFrame) -> Column:
    """True when no output column of the gold frame is null."""
    cond = F.lit(True)
    for c in GOLD_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def gold_training_set(metrics: DataFrame) -> DataFrame:
    """The labelled 35-column gold table (plus ``series_id``): rows with no null output column."""
    frame = gold_frame(metrics)
    return frame.where(complete_rows(frame))


def dataset_summary(metrics: DataFrame) -> DataFrame:
    """Rows in, out and dropped by the gold job with class totals, in one aggregation."""
    return summary_of_frame(gold_frame(metrics))


def summary_of_frame(frame: DataFrame) -> DataFrame:
    """``dataset_summary`` of an already built gold frame (all rows, before dropping incomplete ones)."""
    kept = complete_rows(frame)
    return frame.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(kept).alias("output_rows"),
        F.count_if(~kept).alias("dropped_rows"),
        F.lit(len(GOLD_FEATURES)).alias("feature_count"),
        F.count_if(kept & (F.col("did_crash") == 1)).alias("crash_rows"),
        F.count_if(kept & (F.col("is_anomaly") == 1)).alias("anomaly_rows"),
        F.count_if(kept & (F.col("is_high_risk") == 1)).alias("high_risk_rows"),
        F.count_if(kept & (F.col("is_medium_risk") == 1)).alias("medium_risk_rows"),
    )
