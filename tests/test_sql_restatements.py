"""Every deterministic job against its DuckDB restatement, on small and dirty tables."""

import os

import pytest

from compare import diff, duck
from tonegap.plans import backfill, csv_features, features, live, sql_restatements, training
from tonegap.plans import backfill_job

JOBS = {
    "scan_news_range": backfill.scan_news_range,
    "filter_economic_themes": backfill.filter_economic_themes,
    "extract_tone": backfill.extract_tone,
    "daily_sentiment": backfill.daily_sentiment,
    "low_confidence_days": backfill.low_confidence_days,
    "sentiment_distribution": backfill.sentiment_distribution,
    "calibrate_thresholds": backfill.calibrate_thresholds,
    "weekday_calendar": backfill.weekday_calendar,
    "read_price_bars": backfill.read_price_bars,
    "read_volatility": backfill.read_volatility,
    "lookup_sentiment": backfill.lookup_sentiment,
    "asof_close": backfill.asof_close,
    "daily_return": backfill.daily_return,
    "asof_volatility": backfill.asof_volatility,
    "daily_signals": backfill.daily_signals,
    "divergence_pattern": backfill.divergence_pattern,
    "volatility_points": backfill.volatility_points,
    "divergence_magnitude": backfill.divergence_magnitude,
    "anomaly_score": backfill.anomaly_score,
    "anomaly_rows": backfill.anomaly_rows,
    "ordered_series": backfill.ordered_series,
    "explanation_prompts": backfill_job.explanation_prompts,
    "backfill_summary": backfill.backfill_summary,
    "source_quality": backfill.source_quality,
    "divergence_streaks": backfill.divergence_streaks,
    "normalize_types": features.normalize_types,
    "read_daily_metrics": features.read_daily_metrics,
    "risk_flags": features.risk_flags,
    "divergence_flags": features.divergence_flags,
    "volatility_bands": features.volatility_bands,
    "interaction_terms": features.interaction_terms,
    "rolling_means": features.rolling_means,
    "lag_features": features.lag_features,
    "future_returns": features.future_returns,
    "forward_drop": features.forward_drop,
    "crash_labels": features.crash_labels,
    "same_day_label": features.same_day_label,
    "gold_training_set": features.gold_training_set,
    "write_gold": features.write_gold,
    "read_training_set": features.read_training_set,
    "dataset_summary": features.dataset_summary,
    "chronological_split": training.chronological_split,
    "class_weights": training.class_weights,
    "label_distribution": training.label_distribution,
    "write_bronze_live": live.write_bronze_live,
    "write_bronze_daily": backfill_job.write_bronze_daily,
    "explain_anomalies": backfill_job.explain_anomalies,
    "write_backfill_events": backfill_job.write_backfill_events,
    "write_live_events": live.write_live_events,
    "merge_backfill_and_live": backfill_job.merge_backfill_and_live,
    "confusion_matrix": training.confusion_matrix,
    "binary_metrics": training.binary_metrics,
    "classification_report": training.classification_report,
    "roc_auc": training.roc_auc,
    "sample_predictions": training.sample_predictions,
    "read_price_chart": live.read_price_chart,
    "latest_return": live.latest_return,
    "latest_volatility": live.latest_volatility,
    "serving_features": live.serving_features,
    "prediction_confidence": live.prediction_confidence,
    "tick_status": live.tick_status,
    "insert_daily_metrics": backfill_job.insert_daily_metrics,
    "upsert_daily_metrics": live.upsert_daily_metrics,
    "read_history_csv": csv_features.read_history_csv,
    "lag_features_filled": csv_features.lag_features_filled,
}


def test_every_statement_has_a_job():
    assert set(sql_restatements.statements()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(sql_restatements.statements()))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    problems = diff(JOBS[name](spark, tables), duck(tables), sql_restatements.statements()[name], ordered=name == "ordered_series")
    assert not problems, "\n".join(problems)
