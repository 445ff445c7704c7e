"""Token ids of a corpus as ORC files in document order, for training jobs that read by position or by document.

Each file holds one range of document ids, sorted, with its ids in integer
run-length encoding.  The row indexes and Bloom filters on ``doc_id`` let a
reader that wants some documents skip stripes and row groups by metadata
alone, and stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonegap.llm.tokenizing import word_encoder

FILE_SCHEMA = "shard int, doc_id long, shard_start long, n_tokens long, tokens array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "compression": "snappy",
}


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, to ORC files under the new folder ``path``.

    ``shard`` numbers the files in document order and ``shard_start`` counts
    the ids before a document in its file.  Null texts count as empty, rows
    without a ``doc_id`` come first, and rows alike in ``doc_id`` stay together.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") + end for text in batch.column("text")]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            tokens = pa.ListArray.from_arrays(
                pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))
            )
            columns = [pa.array(np.full(len(ids), shard, np.int32)), batch.column("doc_id"), pa.array(before + ends[:-1])]
            names = ["shard", "doc_id", "shard_start", "n_tokens", "tokens"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes), tokens], names)
            before += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files, with ``start``: the ids of all documents before each.  Unread columns cost nothing."""
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    totals = files.groupBy("shard").agg(F.max(F.col("shard_start") + F.col("n_tokens")).alias("_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    starts = totals.select("shard", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return files.join(starts, "shard").select(
        "doc_id", (F.col("_before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the checksum of each row's ids as little-endian 32-bit numbers, in their place."""
    names = [c for c in tokens.columns if c != "tokens"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crcs = [zlib.crc32(x.values.to_numpy(zero_copy_only=False).astype("<u4")) for x in batch.column("tokens")]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(crcs, pa.int64())], [*names, "ids_crc32"])

    schema = tokens.select(*names, F.lit(0).cast("long").alias("ids_crc32")).schema
    return tokens.mapInArrow(sums, schema)
