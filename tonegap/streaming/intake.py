"""Intake of news archives that land as files in a folder, and what is published from them.

A delivery lands as ``drop_id=<number>/dropped_at=<microseconds>/<file name>``
below the folder, so repeated deliveries of one name stay apart.  Spark's file
source finds new files and remembers them in its checkpoint.  Each micro-batch
writes three logs under its id: every delivery with its state, the article
lines of those that are the first readable ones of their name so far, and the
bytes of damaged ones with the reason.  An earlier delivery that comes to light
later takes the place of the one loaded before, so the order of arrival does
not matter.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonegap.functions.timefmt import compact_stamp_to_utc
from tonegap.operators.sentiment import mean_tone
from tonegap.sinks.tables import BATCH_COLUMN, append_batch, file_size, latest_per_key, materialize, next_batch_id, read_log
from tonegap.sources.archive_codec import DELIVERED_LINE, delivered_lines
from tonegap.sources.news import usable_tone
from tonegap.streaming.common import run_batches

#: A slot's length and the time that is waited for its files, in minutes.
SLOT_MINUTES = 15
WAIT_MINUTES = 30

FILE = "path string, modificationTime timestamp, length long, content binary"
DELIVERY = "drop_id long, file_name string, dropped_at timestamp, damage string, article_count long, tone_count long"
ARTICLE = "drop_id long, file_name string, dropped_at timestamp, line_no int, record_id string, article_time long, themes string, tone_text string, series_id long"
DAMAGED = "drop_id long, file_name string, dropped_at timestamp, damage string, content binary"
SLOT = "slot_start timestamp, closes_at timestamp, files long, tone_count long, sentiment double"


def _schema(text: str) -> T.StructType:
    return T.StructType.fromDDL(text)


def _deliveries(files: DataFrame) -> DataFrame:
    """Path, number, name, time and bytes of each landed file."""
    parts = [F.regexp_extract("path", r"drop_id=(\d+)/dropped_at=(\d+)/([^/]+)$", group) for group in (1, 2, 3)]
    return files.select(
        "path", parts[0].cast("long").alias("drop_id"), parts[2].alias("file_name"), F.timestamp_micros(parts[1].cast("long")).alias("dropped_at"), "content"
    )


class ArchiveIntake:
    """The logs of one intake under ``lake_dir``."""

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.spark, self.lake_dir = spark, lake_dir

    def _log(self, name: str, schema: str) -> DataFrame:
        return read_log(self.spark, f"{self.lake_dir}/{name}", _schema(schema))

    def deliveries(self) -> DataFrame:
        """Every delivery once, with its state."""
        return latest_per_key(self._log("deliveries", DELIVERY), ["drop_id"], [BATCH_COLUMN]).drop(BATCH_COLUMN)

    def loaded(self) -> DataFrame:
        """The delivery that counts of each file name: the first readable one."""
        return _first_readable(self.deliveries())

    def articles(self) -> DataFrame:
        """The article lines of the loaded deliveries."""
        return self._log("articles", ARTICLE).drop(BATCH_COLUMN).join(self.loaded().select("drop_id"), "drop_id", "left_semi")

    def quarantine(self) -> DataFrame:
        """Damaged deliveries with their bytes and the reason."""
        return self._log("quarantine", DAMAGED).drop(BATCH_COLUMN)

    def take_in(self, files: DataFrame, batch_id: int) -> None:
        """Store one batch of landed files; a replay replaces what it wrote."""
        files = _deliveries(files)
        lines = files.select("drop_id", "content").mapInPandas(delivered_lines, DELIVERED_LINE)
        lines = materialize(files.select("drop_id", "file_name", "dropped_at").join(lines, "drop_id"), "delivered-lines")
        states = lines.groupBy("drop_id", "file_name", "dropped_at").agg(
            F.max("damage").alias("damage"),
            F.count_if(F.col("line_no") > 0).alias("article_count"),
            F.count_if((F.col("line_no") > 0) & usable_tone().isNotNull()).alias("tone_count"),
        )
        states = materialize(states, "delivery-states")
        known = self._log("deliveries", DELIVERY).where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)
        first = _first_readable(known.unionByName(states)).select("drop_id")
        digits = F.trim("series_text")
        series = F.when(digits.rlike("^[0-9]+$"), digits.try_cast("long"))
        articles = lines.where("line_no > 0").withColumn("series_id", series).join(first, "drop_id", "left_semi")
        append_batch(articles.select(*_schema(ARTICLE).names), f"{self.lake_dir}/articles", batch_id)
        damaged = lines.where("damage is not null").withColumnRenamed("damaged_content", "content")
        append_batch(damaged.select(*_schema(DAMAGED).names), f"{self.lake_dir}/quarantine", batch_id)
        append_batch(states.select(*_schema(DELIVERY).names), f"{self.lake_dir}/deliveries", batch_id)

    def run(self, source_dir: str, max_files: int | None = None) -> None:
        """Take in the files that have landed since the last run."""
        reader = self.spark.readStream.format("binaryFile").schema(FILE).option("recursiveFileLookup", "true")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        run_batches(reader.load(source_dir), self.take_in, f"{self.lake_dir}/checkpoint")
        self._take_in_empty_files(source_dir)

    def _take_in_empty_files(self, source_dir: str) -> None:
        """Deliveries without a byte, which Spark's readers pass over, under batch numbers below zero.

        The file source holds the list of files on the driver as well.  Of
        those not taken in, files that landed just now are left to the next run.
        """
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_dir).inputFiles()
        files = self.spark.createDataFrame([(unquote(path), None) for path in listed], "path string, content binary")
        missing = files.join(_deliveries(files).join(self.deliveries(), "drop_id", "left_anti").select("path"), "path")
        empty = [(row.path, None) for row in missing.collect() if file_size(self.spark, row.path) == 0]
        if empty:
            lowest = self._log("deliveries", DELIVERY).agg(F.min(BATCH_COLUMN)).first()[0] or 0
            self.take_in(self.spark.createDataFrame(empty, files.schema), min(lowest, 0) - 1)

    def report(self) -> DataFrame:
        """A row for each file name: how often it came, how often damaged, and what was loaded of it."""
        names = self.deliveries().groupBy("file_name").agg(
            F.count("*").alias("drops"), F.count_if(F.col("damage").isNotNull()).alias("damaged_drops")
        )
        return names.join(self.loaded(), "file_name", "left").select(
            "file_name",
            slot_start().alias("slot_start"),
            "drops",
            "damaged_drops",
            F.col("drop_id").alias("loaded_drop_id"),
            F.col("dropped_at").alias("loaded_at"),
            "article_count",
            "tone_count",
        )

    def publish_slots(self, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
        """Publish the sentiment of slots that have closed, and return all published ones with their late files.

        The newest delivery of any kind tells the time.  A published slot is
        never revised: files that come after it has closed are only counted.
        """
        files = self.loaded().withColumn("slot_start", slot_start()).where("slot_start is not null")
        files = files.withColumn("closes_at", F.col("slot_start") + F.make_dt_interval(mins=F.lit(SLOT_MINUTES + wait_minutes)))
        files = materialize(files.withColumn("late", F.col("dropped_at") >= F.col("closes_at")), "slot-files")
        now = self.deliveries().agg(F.max("dropped_at")).first()[0]
        slots = files.where(F.col("closes_at") <= F.lit(now)).groupBy("slot_start", "closes_at").agg(
            F.count_if(~F.col("late")).alias("files"), F.sum(F.when(~F.col("late"), F.col("tone_count"))).alias("tone_count")
        )
        tones = self.articles().join(files.where("not late").select("drop_id", "slot_start"), "drop_id")
        totals = tones.groupBy("slot_start").agg(F.sum(usable_tone()).alias("total"))
        closed = slots.join(totals, "slot_start", "left").select(
            "slot_start", "closes_at", "files", F.coalesce("tone_count", F.lit(0)).alias("tone_count"), mean_tone(F.col("total"), F.col("tone_count")).alias("sentiment")
        )
        published = self._log("slots", SLOT)
        append_batch(closed.join(published, "slot_start", "left_anti"), f"{self.lake_dir}/slots", next_batch_id(published))
        late = files.groupBy("slot_start").agg(F.count_if("late").alias("late_files"))
        return self._log("slots", SLOT).join(late, "slot_start", "left").select(
            "slot_start", "closes_at", "files", F.coalesce("late_files", F.lit(0)).alias("late_files"), "tone_count", "sentiment"
        )


def _first_readable(deliveries: DataFrame) -> DataFrame:
    order = F.struct("dropped_at", "drop_id")
    others = [c for c in deliveries.columns if c != "file_name"]
    first = deliveries.where("damage is null").groupBy("file_name").agg(F.min_by(F.struct(*others), order).alias("first"))
    return first.select("file_name", "first.*")


def slot_start(file_name: str = "file_name") -> Column:
    """The UTC instant in the first 14 characters of a file name, null if they are none."""
    stamp = F.substring(file_name, 1, 14)
    return F.when(stamp.rlike("^[0-9]{14}$"), compact_stamp_to_utc(stamp))
