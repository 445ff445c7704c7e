"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

A fingerprint sums up a document's word shingles in 64 bits, and documents are
linked where theirs differ in two bits at most.  Fingerprints are cut into
three segments.  Of two errors, some segment has none, and the one after it
(the first after the last) has one at most.  So two linked fingerprints share
a key of one exact segment and a Golay codeword near the next.  The perfect
(23, 12) Golay code puts every word within three bits of one codeword only.

A fingerprint without a key in common with another is done with.  The others
are verified without comparing all pairs of a group: two fingerprints differ
in two bits at most just when some 64-bit word is within one bit of both, and
no more than 65 fingerprints are that close to any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegap.llm.components import connected_components
from tonegap.sinks.tables import materialize

#: Bits of the three segments, from the highest bit down.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the (23, 12) Golay code.
GOLAY_POLYNOMIAL = 0b110001110101
_SHINGLES_AT_ONCE = 50_000


def fingerprint(text: str, words_a_shingle: int = 3) -> int:
    """Each bit is 1 if more than half the shingle hashes have it; shingles count as often as they occur.

    Words are what white space leaves, with A-Z in lower case.  Fewer words
    than a shingle has make one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(len(words), words_a_shingle)
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, _SHINGLES_AT_ONCE):
        stop = min(start + _SHINGLES_AT_ONCE, total)
        shingles = map(b" ".join, zip(*(words[start + i : stop + i] for i in range(size)), strict=True))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, stop - start)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words_a_shingle: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint of the whole ``text`` (null: empty) as a signed 64-bit ``fingerprint``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "", words_a_shingle) for text in batch.column(1)]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of 23-bit words as polynomials, divided by the generator: the syndrome."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GOLAY_POLYNOMIAL << bit - 11)
    return rest


@lru_cache(maxsize=1)
def _errors_of_syndromes() -> np.ndarray:
    """The error of up to three bits behind each of the 2048 syndromes."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int64)
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """The 12 data bits of the Golay codeword nearest to each 23-bit word."""
    return (words ^ _errors_of_syndromes()[_remainder(words)]) >> 11


def segment_keys(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``values`` and codeword indices, so that words one bit apart at most share an index.

    Two words one bit apart differ in parity.  An even word gives the codeword
    nearest to itself, an odd one those nearest to its neighbours.
    """
    odd = np.bitwise_count(values) % 2 == 1
    rows = np.flatnonzero(~odd)
    near = codeword_indices(values[odd][:, None] ^ (1 << np.arange(bits)))
    near.sort(axis=1)
    first = np.ones(near.shape, bool)
    first[:, 1:] = near[:, 1:] != near[:, :-1]
    return (
        np.concatenate([rows, np.repeat(np.flatnonzero(odd), first.sum(1))]),
        np.concatenate([codeword_indices(values[rows]), near[first]]),
    )


def golay_keys(prints: DataFrame) -> DataFrame:
    """The ``key`` values of each ``fingerprint``: segment number, that segment, and a codeword near the next."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = values.view(np.uint64)
            ends = np.cumsum(SEGMENTS[::-1])[::-1]
            parts = [
                (bits >> np.uint64(end - size) & np.uint64((1 << size) - 1)).astype(np.int64)
                for end, size in zip(ends, SEGMENTS, strict=True)
            ]
            for number in range(3):
                after = (number + 1) % 3
                rows, indices = segment_keys(parts[after], SEGMENTS[after])
                key = number << 34 | parts[number][rows] << 12 | indices
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[rows])], ["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(keys, "key long, fingerprint long")


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints two bits apart at most, directly or by others."""
    keys = golay_keys(prints.select("fingerprint").distinct())
    shared = keys.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    likely = keys.join(shared.where("low < high"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    near = likely.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"), "fingerprint"
    )
    groups = near.groupBy("between").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
    return groups.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, words_a_shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hexadecimal digits and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included.  Null and empty texts are alike.  Repeated rows give repeated
    results, an empty table none; other columns are left out.
    """
    prints = materialize(fingerprints(docs, words_a_shingle), "fingerprints")
    stars = connected_components(linked_fingerprints(prints))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = distinct.join(stars, distinct.fingerprint == stars.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
