"""Streams equal the batch result across batch splits and restarts."""

import os
from tonegap.sources.tables import read_table
from tonegap.streaming.detect import detect, run_stream_detect
from tonegap.streaming.sentiment import combine_partials, run_stream_sentiment, slot_partials
from tonegap.plans import features


def _land(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` separate files into ``folder`` (simulated arrivals)."""
    chunks = df.randomSplit([1.0] * parts, seed=5)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{start + i}")
        for f in os.listdir(f"{folder}/_tmp{start + i}"):
            if f.endswith(".parquet"):
                os.rename(f"{folder}/_tmp{start + i}/{f}", f"{folder}/part{start + i}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_detect_restart_equals_batch(spark, data_root, scratch):
    snaps = read_table(spark, f"{data_root}/sf0.001", "live_snapshots")
    src = f"{scratch}/src"
    os.makedirs(src)
    first, rest = snaps.randomSplit([0.5, 0.5], seed=1)
    _land(first, src, 2)
    run_stream_detect(spark, src, f"{scratch}/lake", max_files=1)
    _land(rest.unionByName(first.limit(3)), src, 2, start=2)  # includes copies landed again
    out = run_stream_detect(spark, src, f"{scratch}/lake", max_files=1)
    batch = detect(snaps, None)
    assert _rows(out) == _rows(batch.select(*out.columns))


def test_stream_sentiment_equals_batch(spark, data_root, scratch):
    archives = read_table(spark, f"{data_root}/sf0.01", "news_archives")
    src = f"{scratch}/src"
    os.makedirs(src)
    _land(archives, src, 2)
    run_stream_sentiment(spark, src, f"{scratch}/lake", max_files=1)
    out = run_stream_sentiment(spark, src, f"{scratch}/lake", max_files=1)  # a restart with nothing new
    batch = combine_partials(slot_partials(archives))
    assert _rows(out) == _rows(batch)
