"""Removal of long passages that occur earlier in the corpus, byte by byte.

Every string of ``length`` bytes that starts in a text is a suffix cut at that
depth; two such windows are repeats of one another just when they sort as
equal.  They are ordered by a radix sort whose digits are hashes, most
significant first, and a window leaves the sort as soon as it is alone.

Neighbouring windows move through the sort together.  In the first pass a run
is all windows with the same minimizer: of the short strings inside a window,
the one with the smallest hash.  Equal windows have equal minimizers, so the
minimizer is the first digit and the whole run the second: where both are
equal, so are all windows in it.  Runs that share only the minimizer, as at the
edges of a repeated passage, are cut into blocks for the second pass, and
blocks that again share only their first digit into single windows for the
third.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegap.llm.columns import unused_name
from tonegap.sinks.tables import materialize

#: Bytes of the short strings among which a window's minimizer is chosen.
DIGIT = 32
#: Windows in a block of the second pass.
BLOCK = 8
_WINDOWS_AT_ONCE = 1 << 20
SORTED = ["digit", "run", "doc_id", "place"]
SORTED_SCHEMA = "digit long, run long, doc_id long, place long"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASHES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _short_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``DIGIT`` bytes, a power of two, from those of half the size each time."""
    hashes, size = _BYTE_HASHES[data], 1
    while size < DIGIT:
        hashes = hashes[:-size] * _MIX + (hashes[size:] ^ np.uint64(size))
        size *= 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= _MIX
    return hashes


def window_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one minimizer: its hash, the first start and the one after the last."""
    found = []
    windows = len(data) - length + 1
    for base in range(0, windows, _WINDOWS_AT_ONCE):
        until = min(base + _WINDOWS_AT_ONCE, windows)
        hashes = _short_hashes(np.frombuffer(data, np.uint8, until - base + length - 1, base))
        #: The position in the low bits makes the leftmost of equal hashes the smallest.
        low = hashes & np.uint64(~0xFFFFFF & (1 << 64) - 1) | np.arange(len(hashes), dtype=np.uint64)
        choices, size = length - DIGIT + 1, 1
        while 2 * size <= choices:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        if size < choices:
            low = np.minimum(low[: until - base], low[choices - size :])
        place = (low & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        found.append((hashes[place[first]].view(np.int64), first + base, np.append(first[1:], until - base) + base))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _one_batch(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The parts' columns put together, if there are any."""
    if parts:
        columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs of all texts with their two digits.

    ``place`` holds a run's first window and how many follow it: a run has
    fewer windows than ``length``, and one number shuffles in less space.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                digit, start, stop = window_runs(data, length)
                ends = (stop + length - 1).tolist()
                runs = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends, strict=True)]
                found.append((digit, _signed(runs), np.full(len(start), doc_id), start * length + stop - start - 1))
            yield from _one_batch(found, SORTED)

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(scan, SORTED_SCHEMA)


def _sort_out(runs: DataFrame) -> DataFrame:
    """Sort ``runs`` and return those that are not alone.

    ``again`` marks runs that are equal to an earlier one.  The others come
    first among their equals and share their digit with a different run.  A
    task does not see its neighbours' rows, so the first and the last run it
    has are returned as well; the next pass finds out whether they are alone.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared = [np.zeros(0, np.int64)] * 4, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            digit, run, doc_id, place = rows
            equal = np.append(False, (digit[1:] == digit[:-1]) & (run[1:] == run[:-1]))
            #: Rows of one document that came twice are no repeats of each other.
            moved = np.append(False, (doc_id[1:] != doc_id[:-1]) | (place[1:] != place[:-1]))
            again = equal & moved
            firsts = [column[~equal] for column in rows]
            alike = firsts[0][1:] == firsts[0][:-1]
            kept = (np.append(shared, alike[:-1]) | alike) if len(alike) else alike
            held, shared = [column[-1:] for column in firsts], alike[-1] if len(alike) else shared
            n = int(again.sum())
            parts = [(np.zeros(n, np.int64), doc_id[again], place[again], np.ones(n, bool))]
            parts.append((firsts[0][:-1][kept], firsts[2][:-1][kept], firsts[3][:-1][kept], np.zeros(int(kept.sum()), bool)))
            yield from _one_batch(parts, ["digit", "doc_id", "place", "again"])
        yield from _one_batch([(held[0], held[2], held[3], np.zeros(len(held[0]), bool))], ["digit", "doc_id", "place", "again"])

    return runs.sort(*SORTED).mapInArrow(scan, "digit long, doc_id long, place long, again boolean")


def _take_apart(docs: DataFrame, runs: DataFrame, split: Callable[[bytes, int, int], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """What ``split`` makes of the text, digit and place of every run still open: digits, and a place."""
    #: A left join, like that of the removal, lets Spark shuffle the texts once for all passes.
    opened = runs.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("digit", "place")).alias("runs"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, runs in zip(*batch.columns, strict=True):
                if runs.is_valid:
                    data = (text.as_py() or "").encode()
                    digits, places = (runs.values.field(i).to_pylist() for i in range(2))
                    parts = [part for digit, place in zip(digits, places, strict=True) for part in split(data, digit, place)]
                    digit, run, place = zip(*parts, strict=True)
                    found.append((_signed(digit), _signed(run), np.full(len(place), doc_id.as_py()), np.array(place, np.int64)))
            yield from _one_batch(found, SORTED)

    return docs.select("doc_id", "text").join(opened, "doc_id", "left").mapInArrow(scan, SORTED_SCHEMA)


def _blocks_of(length: int) -> Callable[[bytes, int, int], Iterator[tuple[int, int, int]]]:
    """Cut a run into blocks, counted from its minimizer, so that equal windows fall in the same block.

    A block's first digit is what all its windows have in common, those
    included that lie beyond the run's ends.
    """

    def split(data: bytes, digit: int, place: int) -> Iterator[tuple[int, int, int]]:
        start, more = divmod(place, length)
        last = start + more
        hashes = _short_hashes(np.frombuffer(data, np.uint8, more + length, start)).view(np.int64)
        top = start + int((hashes == digit).argmax())
        top -= (top - last) // BLOCK * BLOCK
        while top >= start:
            a, b = max(top - BLOCK + 1, start), min(top, last)
            core = xxhash.xxh3_64_intdigest(data[top : top - BLOCK + 1 + length])
            yield core, xxhash.xxh3_64_intdigest(data[a : b + length]), a * length + b - a
            top -= BLOCK

    return split


def _windows_of(length: int) -> Callable[[bytes, int, int], Iterator[tuple[int, int, int]]]:
    """Cut a block into its windows, with a hash of 128 bits in two halves."""

    def split(data: bytes, digit: int, place: int) -> Iterator[tuple[int, int, int]]:
        start, more = divmod(place, length)
        for a in range(start, start + more + 1):
            yield *divmod(xxhash.xxh3_128_intdigest(data[a : a + length]), 1 << 64), a * length

    return split


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id`` and ``spans``: byte ranges covered by strings of ``length`` bytes that also start earlier.

    Earlier is in a document with a smaller ``doc_id``, or before in the same.
    Overlapping occurrences count.  Spans may touch or overlap.
    """
    #: Written out, as the marks depend on where tasks begin and each table is read twice.
    runs = materialize(_sort_out(_runs(docs, length)), "repeated-runs")
    blocks = materialize(_sort_out(_take_apart(docs, runs, _blocks_of(length))), "repeated-blocks")
    windows = materialize(_take_apart(docs, blocks, _windows_of(length)), "repeated-windows")
    #: The first of equal windows is found by a combined minimum, so one that very many documents have fills no task.
    at = F.struct("doc_id", "place")
    first = windows.groupBy("digit", "run").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first < last")
    first = materialize(first.select("digit", "run", "first"), "first-windows")
    repeated = windows.join(first, ["digit", "run"]).where(at != F.col("first"))

    places = runs.where("again").select("doc_id", "place").union(blocks.where("again").select("doc_id", "place"))
    start = F.floor(F.col("place") / length)
    span = F.struct(start.alias("start"), (start + F.col("place") % length + length).alias("stop"))
    return places.union(repeated.select("doc_id", "place")).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def merged_spans(spans: list[tuple[int, int]] | np.ndarray) -> list[tuple[int, int]]:
    """``spans`` in order, with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _placed(docs: DataFrame, place: str) -> DataFrame:
    """``docs`` with a number in ``place`` that puts them in order and tells different texts apart.

    It is ``doc_id``, but for rows that have none or share theirs with another
    text: those take a hash of id and text.
    """
    own = F.xxhash64("doc_id", "text")
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(own).alias("_least"), F.max(own).alias("_most"))
    shared = materialize(ids.where("_least < _most").select(F.col("doc_id").alias("_shared_id")), "shared-ids")
    found = docs.join(shared, F.col("doc_id") == F.col("_shared_id"), "left")
    hashed = F.col("doc_id").isNull() | F.col("_shared_id").isNotNull()
    return found.withColumn(place, F.when(hashed, own).otherwise(F.col("doc_id").cast("long"))).drop("_shared_id")


def remove_repeats(docs: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """``docs`` with the bytes that remain of each text in ``kept``, and ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``as_text``, ``kept`` is text, and characters that an edge has cut in
    two are gone.

    All strings are judged on the texts as they came.  Null texts count as
    empty, and texts below ``length`` bytes stay whole.  Rows alike in
    ``doc_id`` and ``text`` are taken for copies of one document.  Different
    texts under one id, or under none, are documents of their own whose place
    in the order is set by a hash.  Other columns pass through, but for those
    named like the new ones.
    """
    new = {"kept": "string" if as_text else "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    docs = docs.drop(*new)
    names = docs.columns
    place, found = unused_name(docs, "place_in_order"), unused_name(docs, "repeated_spans")
    placed = _placed(docs, place)
    spans = repeated_spans(placed.select(F.col(place).alias("doc_id"), "text"), length)
    spans = spans.select(F.col("doc_id").alias(place), F.col("spans").alias(found))
    schema = docs.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in new.items()]).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column(found), strict=True):
                data = (text.as_py() or "").encode()
                gone = []
                if spans.is_valid:
                    gone = merged_spans(zip(*(spans.values.field(i).to_pylist() for i in range(2)), strict=True))
                edges = [0, *(edge for span in gone for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((kept.decode("utf-8", "ignore") if as_text else kept, len(data), len(data) - len(kept), len(gone)))
            kinds = [pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns], [*names, *new])

    return placed.join(spans, place, "left").select(*names, found).mapInArrow(cut, schema)
