"""The counts that a backfill run reports of its writes."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tonegap.plans import backfill, backfill_job
from tonegap.sinks.tables import append_batch, rows_written


def test_counts_come_from_the_write(spark, scratch):
    for number, rows in enumerate((0, 1, 5000)):
        written = Observation()
        days = spark.range(0, rows, 1, 4).withColumn("day", F.col("id") % 3)
        append_batch(days, f"{scratch}/days", number, ["day"], cluster=True, written=written)
        assert rows_written(written) == rows
    assert spark.read.parquet(f"{scratch}/days").count() == 5001


def test_report_of_a_whole_backfill(spark, data_root):
    tables = f"{data_root}/sf0.001"
    report = {r.sink: (r.offered, r.written, r.present) for r in backfill_job.backfill_write_report(spark, tables).collect()}
    scored = backfill.anomaly_score(spark, tables).select("series_id", "day", "anomaly_score").cache()
    anomalies, days = backfill.anomaly_rows(spark, tables).count(), scored.count()
    before = backfill_job._initial_store(spark, tables)
    kept = before.where("metric_id IS NOT NULL").join(scored, ["series_id", "day"], "left_semi").count()
    after = before.select("series_id", "day").union(scored.select("series_id", "day")).distinct().count()
    assert 0 < kept < days and anomalies > 0
    assert report == {
        "bronze": (3 * days, 3 * days, 3 * days),
        "daily_metrics": (days, days - kept, after),
        "silver_events": (anomalies,) * 3,
        "event_table": (anomalies,) * 3,
    }


def test_a_second_run_reports_that_nothing_was_new(spark, data_root, scratch):
    tables, last = f"{data_root}/sf0.001", dt.date(2023, 3, 31)
    for _ in range(2):
        backfill_job.run_backfill(spark, tables, scratch, end_day=last)
    report = {r.sink: (r.offered, r.written) for r in spark.read.parquet(f"{scratch}/reports/writes").collect()}
    assert report["bronze"][0] == report["bronze"][1] > 0
    assert report["daily_metrics"][0] > 0 == report["daily_metrics"][1]
    assert report["event_table"][1] == report["silver_events"][1] == 0
