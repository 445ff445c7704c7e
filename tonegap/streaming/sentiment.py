"""Streaming news sentiment per 15-minute slot as archive files arrive.

Each micro-batch decodes its archives and writes, per slot, partial sums:
archive count, usable tone count and the exact decimal tone total.  The
result sums the partials per slot, so it is the same whatever the arrival
order or batch sizes, and late archives simply add to their slot.  No
streaming state is kept, so nothing grows with the number of slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonegap.functions.timefmt import compact_stamp_to_utc
from tonegap.operators.sentiment import mean_tone
from tonegap.session import new_work_dir
from tonegap.sinks.tables import append_batch, read_log
from tonegap.sources.news import read_news_archives, usable_live_lines
from tonegap.sources.tables import NEWS_ARCHIVES
from tonegap.streaming.common import file_stream, landed_files, run_batches

PARTIAL = T.StructType(
    [
        T.StructField("slot_start", T.TimestampType()),
        T.StructField("archives", T.LongType()),
        T.StructField("tone_count", T.LongType()),
        T.StructField("tone_total", T.DecimalType(38, 12)),
    ]
)


def slot_of(archive_name) -> F.Column:
    """The UTC instant in the first 14 characters of the archive name."""
    return compact_stamp_to_utc(archive_name)


def slot_partials(archives: DataFrame) -> DataFrame:
    """Per-slot partial sums of one set of archives."""
    per_archive = archives.select("archive_name", slot_of(F.col("archive_name")).alias("slot_start"))
    counts = per_archive.groupBy("slot_start").agg(F.count(F.lit(1)).alias("archives"))
    lines = usable_live_lines(read_news_archives(archives))
    tones = lines.join(per_archive, "archive_name").groupBy("slot_start").agg(
        F.count(F.lit(1)).alias("tone_count"), F.sum("tone_exact").cast("decimal(38,12)").alias("tone_total")
    )
    joined = counts.join(tones, "slot_start", "left")
    return joined.select(
        "slot_start",
        "archives",
        F.coalesce("tone_count", F.lit(0)).cast("bigint").alias("tone_count"),
        "tone_total",
    )


def combine_partials(partials: DataFrame) -> DataFrame:
    """Final per-slot result from any set of partials."""
    agg = partials.groupBy("slot_start").agg(
        F.sum("archives").alias("archives"),
        F.sum("tone_count").alias("tone_count"),
        F.sum("tone_total").alias("_total"),
    )
    return agg.select(
        "slot_start",
        F.col("archives").cast("bigint").alias("archives"),
        F.col("tone_count").cast("bigint").alias("tone_count"),
        mean_tone(F.col("_total"), F.col("tone_count")).alias("sentiment"),
    )


def run_stream_sentiment(
    spark: SparkSession, source_dir: str, lake_dir: str, glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Process the archive files that have landed in ``source_dir``; return the per-slot result.

    Progress lives in ``lake_dir/checkpoint``; running again resumes from it.
    """
    partial_path = f"{lake_dir}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(slot_partials(batch), partial_path, batch_id)

    run_batches(file_stream(spark, source_dir, NEWS_ARCHIVES, glob, max_files), handle, f"{lake_dir}/checkpoint")
    return combine_partials(read_log(spark, partial_path, PARTIAL))


def stream_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming slot sentiment over the landed ``news_archives`` files."""
    folder, glob = landed_files(spark, tables_dir, "news_archives")
    return run_stream_sentiment(spark, folder, new_work_dir(spark, "stream-sentiment"), glob=glob)
