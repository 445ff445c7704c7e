"""Best-fit packing of documents into training sequences of fixed length.

Only the lengths decide how documents share sequences, and there are at most
``capacity`` different lengths.  So the packing is worked out once on the
counts per length, which stay small however large the corpus is, and every
piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegap.llm.tokenizing import word_encoder
from tonegap.sinks.tables import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Ranks are counted in so many groups of pieces, dealt by a hash.
RANK_GROUPS = 4096
#: Words whose ids a Python worker remembers, some 60 MB.
MOST_WORDS = 250_000


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """The token pieces of each row's ``text``: its ids and ``end_id``, cut where longer than ``capacity``.

    A longer document gives pieces of exactly ``capacity`` ids, but for the
    first, which takes the rest.  Null and empty texts give one piece of one
    id.  Repeated rows give pieces of their own; other columns are left out.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, MOST_WORDS)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encoder.encode(text.as_py() or "") + end)
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows of length, first rank, pieces a sequence, first sequence, offset.

    Pieces over a third of the capacity come first: two of them at most share
    a sequence, so each, from the longest, is matched with the longest other
    that fits.  Shorter pieces, from the longest, go to the sequences whose gap
    is the smallest that holds them.  Equal lengths are placed together: a row
    covers a run of ranks and of sequences.  Every step splits one run at most
    and more than halves a gap that it fills, so the plan has at most some
    dozen rows for each length.
    """
    left = defaultdict(int, counts)
    placed: dict[int, int] = defaultdict(int)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, each: int, first: int, n: int, offset: int) -> None:
        plan.append((length, placed[length], each, first, offset))
        placed[length] += each * n
        left[length] -= each * n

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        for other in large:
            if not left[length]:
                break
            if other > length or length + other > capacity or not left[other]:
                continue
            n = left[length] // 2 if other == length else min(left[length], left[other])
            if n:
                place(length, 1 + (other == length), sequences, n, 0)
                if other != length:
                    place(other, 1, sequences, n, length)
                gaps[capacity - length - other].append((sequences, n))
                sequences += n
        if n := left[length]:
            place(length, 1, sequences, n, 0)
            gaps[capacity - length].append((sequences, n))
            sequences += n

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        gap = length
        while left[length]:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:  # nothing holds it: open as many sequences as the rest fills
                gap, n = capacity, -(-left[length] // (capacity // length))
                gaps[gap].append((sequences, n))
                sequences += n
            first, n = gaps[gap].pop()
            each = min(gap // length, left[length])
            used = min(n, left[length] // each)
            place(length, each, first, used, capacity - gap)
            gaps[gap - each * length].append((first, used))
            if used < n:
                gaps[gap].append((first + used, n - used))
            gap = length
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of ``capacity`` at most, without holes.

    ``length`` must lie from 1 to ``capacity``.  ``keys`` tell pieces apart;
    pieces alike in them keep places of their own.  ``pieces`` is read three
    times, so pass a written table.  An empty table gives an empty one.
    """
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(RANK_GROUPS)))
    counts = grouped.groupBy("_group", "length").agg(F.count("*").alias("_n"))
    totals = {r["length"]: r["_n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("_n")).collect()}
    plan = packing_plan(totals, capacity)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_group", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    in_group = Window.partitionBy("_group", "length").orderBy(*keys)
    ranked = (
        grouped.repartition("_group")
        .withColumn("_row", F.row_number().over(in_group))
        .join(bases, ["_group", "length"])
        .select(*pieces.columns, (F.col("_base") + F.col("_row") - 1).alias("_rank"))
    )
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    names = schema.names

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            row = np.empty(len(rank), np.int64)
            for n in np.unique(length):
                own = length == n
                low, high = np.searchsorted(plan[:, 0], [n, n + 1])
                row[own] = low + np.searchsorted(plan[low:high, 1], rank[own], "right") - 1
            _, first_rank, each, first, offset = plan[row].T
            nth = rank - first_rank
            found = [pa.array(first + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-2]), *found], names)

    return ranked.mapInArrow(look_up, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document of ``docs`` as token pieces with their place in the packed sequences."""
    pieces = materialize(document_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces")
    return pack(pieces, ["doc_id", "piece"], capacity)
