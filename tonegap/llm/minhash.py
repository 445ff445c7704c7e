"""Near-duplicate documents by Jaccard similarity of their word shingles, found with HyperMinHash sketches.

The hash of a shingle picks one of a sketch's buckets, and a bucket keeps its
smallest hash in one byte: the number of leading zeros and a few bits of the
mantissa after them.  A bucket that no shingle picks takes the register of
another one, so small sets fill their sketch as well.  Eight registers make a
band.  Documents that agree in a band are candidates, and chains of candidates
make clusters.

Within a cluster, registers that agree estimate the similarity; the agreement
that different sets reach by chance is taken off.  What may pass is then
verified on the full sets.  Large clusters are compared in blocks, and each
block returns no more links than connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegap.llm.components import connected_components
from tonegap.sinks.tables import materialize

#: A register holds one more than its leading zeros in the high half, 14 at most, and the inverted mantissa in the low.
BANDS = 48
REGISTERS = 8 * BANDS
MANTISSA_BITS = 4
_HASH_BITS = 40
#: Bounds of a block: documents, and shingles in all of them together.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 2_000_000
_COLUMNS_AT_ONCE = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: The buckets from which each bucket borrows if it is empty, in the order in which they are tried.
_LENDERS = np.random.default_rng(5).integers(0, REGISTERS, (4 * REGISTERS, REGISTERS), np.uint16)


def shingle_set(text: str, words_a_shingle: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``text``; fewer words than a shingle has make a single one.

    Words are what white space leaves, with A-Z in lower case.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(len(words), words_a_shingle)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(size)), np.uint64, len(words))
    shingles = hashes[: len(words) - size + 1].copy()
    for place in range(1, size):
        shingles = (shingles ^ shingles >> np.uint64(31)) * _MIX + hashes[place : len(words) - size + 1 + place]
    shingles = (shingles ^ shingles >> np.uint64(32)) * _MIX
    return np.unique(shingles ^ shingles >> np.uint64(29))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set; all are 0 if it is empty."""
    buckets = (shingles >> np.uint64(_HASH_BITS)) * np.uint64(REGISTERS) >> np.uint64(64 - _HASH_BITS)
    low = (shingles & np.uint64((1 << _HASH_BITS) - 1)) | np.uint64(1)
    fraction, exponent = np.frexp(low.astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    zeros = np.minimum(_HASH_BITS - exponent, 14)
    packed = (zeros + 1 << MANTISSA_BITS) + (1 << MANTISSA_BITS) - 1 - mantissa
    registers = np.zeros(REGISTERS, np.uint8)
    np.maximum.at(registers, buckets.astype(np.int64), packed.astype(np.uint8))
    return _densified(registers) if len(shingles) else registers


def _densified(registers: np.ndarray) -> np.ndarray:
    """``registers`` with every empty one taken from the first lender that is not."""
    full, empty = registers > 0, np.flatnonzero(registers == 0)
    dense, start = registers.copy(), 0
    while len(empty) and start < len(_LENDERS):
        stop = 2 * start or 8
        lenders = _LENDERS[start:stop, empty]
        lends = full[lenders]
        found = lends.any(0)
        first = lenders[lends.argmax(0), np.arange(len(empty))]
        dense[empty[found]] = registers[first[found]]
        empty, start = empty[~found], stop
    dense[empty] = registers[full.argmax()]
    return dense


def chance_agreement(sizes: np.ndarray) -> np.ndarray:
    """The share of registers in which two different sets of about so many shingles agree by chance."""
    load = np.maximum(sizes, 1)[:, None] / REGISTERS
    upper = 0.5 ** np.arange(15)
    lower = np.append(upper[1:], 0.0)
    width = (upper - lower) / (1 << MANTISSA_BITS)
    both = load / 2 * width * (np.exp(-2 * load * lower) - np.exp(-2 * load * upper))
    return (both / np.expm1(-load) ** 2).sum(1)


def estimated_similarity(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The corrected estimate for all pairs of two lists of sketches, and a bound of its error for each of ``left``.

    ``sizes`` are those of the left sets.  The bound is five standard
    deviations at the least favourable similarity; a small set fills few
    buckets of its own and is known less well.
    """
    agree = np.zeros((len(left), len(right)), np.int16)
    for a, b in zip(left.T, right.T, strict=True):
        agree += a[:, None] == b
    chance = chance_agreement(sizes)[:, None]
    own = -np.expm1(-sizes / REGISTERS) * REGISTERS
    return (agree / REGISTERS - chance) / (1 - chance), 2.5 / np.sqrt(own)


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The exact size of the intersection of every pair of sets."""
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(known), _COLUMNS_AT_ONCE):
        some = known[start : start + _COLUMNS_AT_ONCE]
        marks = []
        for sets in (left, right):
            marks.append(np.zeros((len(sets), len(some)), np.float32))
            for row, own in zip(marks[-1], sets, strict=True):
                own = own[np.searchsorted(own, some[0]) : np.searchsorted(own, some[-1], "right")]
                at = np.searchsorted(some, own)
                row[at[some[at] == own]] = 1
        counts += marks[0] @ marks[1].T
    return counts.astype(np.int64)


def _spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all that ``linked``, a row for each of ``left``, connects; one fewer than documents at most."""
    root: dict[int, int] = {}

    def top(node: int) -> int:
        while root.setdefault(node, node) != node:
            root[node] = node = root[root[node]]
        return node

    for row, column in zip(*np.nonzero(linked), strict=True):
        a, b = int(left[row]), int(right[column])
        if top(a) != top(b):
            root[top(a)] = top(b)
            yield a, b


def _text_key() -> Column:
    """16 bytes that tell texts apart; a null text is an empty one."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def _sketched(docs: DataFrame, words_a_shingle: int) -> DataFrame:
    """``doc_id``, the text's ``key``, set size, two halves of the set's 128-bit hash, and its bands."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py() or "", words_a_shingle) for text in batch.column("text")]
            hashes = b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets)
            halves = np.frombuffer(hashes, np.int64).reshape(-1, 2)
            bands = np.concatenate([sketch(s) for s in sets]).view(np.int64) if sets else np.zeros(0, np.int64)
            ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
            columns = [pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, halves.T.copy()), pa.ListArray.from_arrays(ends, pa.array(bands))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), *columns], names)

    schema = "doc_id long, key binary, n_shingles long, high long, low long, bands array<long>"
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), _text_key().alias("key"), "text").mapInArrow(scan, schema)


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each ``node`` to the smallest one that has the same registers in one of its ``bands``."""
    keys = sets.select("node", F.posexplode("bands").alias("band", "value")).where("value != 0")
    keys = keys.select("node", F.xxhash64("band", "value").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    #: Written first, so that its size is known when the join is planned.
    shared = materialize(shared.select("band", "least"), "shared-bands")
    return keys.join(shared, "band").where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def clustered_texts(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that have a candidate, with one of their texts, their ``cluster`` and the ``blocks`` that it is cut into."""
    stars = connected_components(candidate_links(sets))
    clusters = stars.select("node", F.col("component").alias("cluster")).union(stars.select("component", "component").distinct())
    members = materialize(sets.select("node", "key", "n_shingles", "bands").join(clusters, "node"), "clustered-sets")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    sized = materialize(members.join(members.groupBy("cluster").agg(blocks.alias("blocks")), "cluster"), "clusters-with-size")
    texts = docs.select(_text_key().alias("key"), "text").join(members.select("key"), "key", "left_semi")
    return texts.groupBy("key").agg(F.any_value("text").alias("text")).join(sized, "key")


def verified_links(members: DataFrame, similarity: float, words_a_shingle: int) -> DataFrame:
    """Links between documents of a cluster whose full sets are at least so similar, enough to connect them all.

    ``members`` has ``cluster``, ``blocks``, ``node``, ``text``, ``n_shingles``
    and ``bands``.  A cluster is dealt to its blocks, and each pair of blocks
    is one group, so no task holds more than two blocks at a time.
    """
    #: Compared in whole numbers, as 0.85 has no exact double.
    hundredths = round(similarity * 100)

    def compare(group: pa.Table) -> pa.Table:
        own, pair = group["own"].to_numpy(), group["pair"].to_numpy()[0]
        sides = [np.flatnonzero(own == block) for block in (pair >> 32, pair & 0xFFFFFFFF)]
        nodes, sizes = group["node"].to_numpy(), group["n_shingles"].to_numpy()
        registers = group["bands"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(len(nodes), REGISTERS)
        left, right = sides
        likeness, error = estimated_similarity(registers[left], registers[right], sizes[left])
        likely = likeness >= similarity - error[:, None]
        likely &= 100 * np.minimum.outer(sizes[left], sizes[right]) >= hundredths * np.maximum.outer(sizes[left], sizes[right])
        likely &= nodes[left][:, None] != nodes[right]
        left, right = left[likely.any(1)], right[likely.any(0)]
        links: list[tuple[int, int]] = []
        if len(left):
            sets = {i: shingle_set(group["text"][i].as_py() or "", words_a_shingle) for i in {*left.tolist(), *right.tolist()}}
            both = shared_shingles([sets[i] for i in left.tolist()], [sets[i] for i in right.tolist()])
            union = np.add.outer(sizes[left], sizes[right]) - both
            linked = (100 * both >= hundredths * union) & (nodes[left][:, None] != nodes[right])
            links = list(_spanning_links(linked, nodes[left], nodes[right]))
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in range(2)], ["a", "b"])

    dealt = members.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")
    dealt = dealt.select("cluster", pair.alias("pair"), "own", "node", "text", "n_shingles", "bands")
    return dealt.groupBy("cluster", "pair").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, similarity: float = 0.8, words_a_shingle: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` (the set's size), ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked when their sets' intersection is at least
    ``similarity``, in whole hundredths, of their union.  ``component_id`` is
    the smallest ``doc_id`` that links lead to, the row's own included, and
    ``kept`` marks the rows that have it.  Null, empty and blank texts have an
    empty set and no link.  Rows without ``doc_id`` link others, but take
    another row's id for their group and are kept only if no row of it has one.
    Repeated rows give repeated results, an empty table none; other columns
    are left out.
    """
    rows = materialize(_sketched(docs, words_a_shingle), "sketches")
    filled = rows.where("n_shingles > 0")
    same = [F.any_value(c).alias(c) for c in ("n_shingles", "key", "bands")]
    sets = filled.groupBy("high", "low").agg(F.min("doc_id").alias("first"), *same)
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    linked = connected_components(verified_links(clustered_texts(docs, sets), similarity, words_a_shingle))

    rooted = sets.join(linked, "node", "left").select("high", "low", "first", F.coalesce("component", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("high", "low", "component_id")
    found = filled.select("doc_id", "n_shingles", "high", "low").join(named, ["high", "low"]).select("doc_id", "n_shingles", "component_id")
    bare = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(bare).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
