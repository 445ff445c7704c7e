"""The csv feature set: 30 features scored with fixed thresholds from a history file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegap.functions import flags as fl
from tonegap.functions import scoring as sc
from tonegap.operators import features as feat

CSV_FEATURES = (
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
    "div_none",
    "vix_high",
    "vix_panic",
    "vix_elevated_high",
    "vix_elevated",
    "vix_normal",
    "sentiment_3d_avg",
    "market_3d_avg",
    "vix_3d_avg",
    "sentiment_7d_avg",
    "market_7d_avg",
    "vix_7d_avg",
    "sentiment_market_interaction",
    "vix_divergence_interaction",
    "sentiment_vix_interaction",
    "prev_sentiment",
    "prev_market",
    "prev_vix",
)

_DOUBLES = {
    "sentiment",
    "market_return",
    "vix",
    "divergence_magnitude",
    "sentiment_3d_avg",
    "market_3d_avg",
    "vix_3d_avg",
    "sentiment_7d_avg",
    "market_7d_avg",
    "vix_7d_avg",
    "sentiment_market_interaction",
    "vix_divergence_interaction",
    "sentiment_vix_interaction",
    "prev_sentiment",
    "prev_market",
    "prev_vix",
}


def csv_training_set(history: DataFrame, t: sc.Thresholds = sc.FIXED) -> DataFrame:
    """Score each history row (unrounded magnitude) and add the 30 csv features; no row dropped."""
    s, r, v = F.col("sentiment"), F.col("market_return"), F.col("vix")
    scored = history.withColumns(sc.score_columns(s, r, v, t=t, round_magnitude=False)).drop("is_anomaly")
    score, dtype = F.col("anomaly_score"), F.col("divergence_type")
    div = fl.divergence_flags(dtype)
    rolling = feat.rolling_mean_columns(
        names={"sentiment": "sentiment", "vix": "vix", "market_return": "market"}
    )
    cols = {
        **fl.score_risk_flags(score, t),
        "div_positive_news_negative_market": div["div_positive_news_negative_market"],
        "div_negative_news_positive_market": div["div_negative_news_positive_market"],
        "div_moderate_divergence": div["div_moderate_divergence"],
        "div_none": fl.flag(dtype == sc.NO_DIVERGENCE),
        "vix_high": fl.flag(v > t.vix_elevated),
        "vix_panic": fl.flag(v > t.vix_panic),
        "vix_elevated_high": fl.flag((v > t.vix_elevated) & (v <= t.vix_panic)),
        "vix_elevated": fl.flag((v > t.vix_stress) & (v <= t.vix_elevated)),
        "vix_normal": fl.flag(v <= t.vix_stress),
        "sentiment_3d_avg": rolling["sentiment_3day_avg"],
        "market_3d_avg": rolling["market_3day_avg"],
        "vix_3d_avg": rolling["vix_3day_avg"],
        "sentiment_7d_avg": rolling["sentiment_7day_avg"],
        "market_7d_avg": rolling["market_7day_avg"],
        "vix_7d_avg": rolling["vix_7day_avg"],
        "sentiment_market_interaction": s * r,
        "vix_divergence_interaction": v * F.col("divergence_magnitude"),
        "sentiment_vix_interaction": s * v,
        **feat.filled_lag_columns(),
    }
    out = scored.withColumns(cols)
    return out.select(
        "series_id",
        F.col("day").alias("date"),
        *[F.col(c).cast("double" if c in _DOUBLES else "int").alias(c) for c in CSV_FEATURES],
        F.when(F.col("did_crash"), F.lit(1)).when(~F.col("did_crash"), F.lit(0)).alias("did_crash"),
    )
