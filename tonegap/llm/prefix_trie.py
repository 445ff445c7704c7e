"""The trie of conversations that begin alike, with what training on each shared beginning only once saves.

A turn is known by 16 bytes: a digest of role and text, and its number of words
as a big-endian integer.  A conversation is the string of its turns' bytes.
Every task gathers the conversations that it reads in adaptive radix trees and
returns a row for each depth that ends a turn, so a beginning shared by many
conversations leaves a task as one row.  Rows of the same beginning are then
added up across tasks.

What a node sums up over its subtree is found without walking the trie level by
level.  A node belongs to its smallest conversation, and a conversation's own
nodes are the last stretch of its path.  So a conversation adds the sums along
its own stretch there, and their total to each node above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegap.llm.radix_tree import RadixTree
from tonegap.sinks.tables import materialize

TURN_BYTES = 16
#: The beginning that has no turn.
START = bytes(TURN_BYTES)
#: Turns that a task's trees take in before their rows are handed on.
MOST_TURNS = 200_000


def _after(beginning: bytes, turn: bytes) -> bytes:
    """The digest of a beginning that is longer by one turn."""
    return xxhash.xxh3_128_digest(beginning + turn)


def turn_bytes(role: Column, text: Column) -> Column:
    """The 16 bytes that stand for a turn."""
    words = F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    digest = F.substring(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")), 1, 24)
    return F.unhex(F.concat(digest, F.lpad(F.hex(words), 8, "0")))


def _paths(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` and the digests of the beginnings before it and with it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, depth, beginning = None, 0, START
        for batch in batches:
            depths, before, beginnings = [], [], []
            for conv_id, turn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if conv_id != current:
                    current, depth, beginning = conv_id, 0, START
                before.append(beginning)
                depth, beginning = depth + 1, _after(beginning, turn)
                depths.append(depth)
                beginnings.append(beginning)
            columns = [pa.array(depths, pa.int64()), pa.array(before, pa.binary()), pa.array(beginnings, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["conv_id", "turn", "depth", "before", "beginning"])

    return turns.mapInArrow(scan, "conv_id long, turn binary, depth long, before binary, beginning binary")


def _counted(paths: DataFrame) -> DataFrame:
    """Beginnings with the number of conversations that have them and the smallest, as each task finds them."""
    schema = "beginning binary, before binary, depth long, words long, count long, least long"
    names = [part.split()[0] for part in schema.split(", ")]

    def rows(trees: dict[tuple[bytes, int], RadixTree]) -> Iterator[pa.RecordBatch]:
        found = []
        for (start, above), tree in trees.items():
            digests = {0: start}
            for turn, units, count, least in tree.prefixes(TURN_BYTES):
                before = digests[units - 1]
                digests[units] = _after(before, turn)
                found.append((digests[units], before, above + units, int.from_bytes(turn[-4:], "big"), count, least))
        if found:
            kinds = [pa.binary()] * 2 + [pa.int64()] * 4
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[tuple[bytes, int], RadixTree] = {}
        taken = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            conv_ids, depths = (batch.column(i).to_numpy() for i in range(2))
            turns, before = batch.column(2).to_pylist(), batch.column(3)
            #: A conversation may reach over several batches; each part hangs from the beginning before it.
            edges = np.flatnonzero((np.diff(conv_ids) != 0) | (np.diff(depths) != 1)) + 1
            for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(turns)], strict=True):
                root = (before[start].as_py(), int(depths[start]) - 1)
                trees.setdefault(root, RadixTree()).add(b"".join(turns[start:stop]), int(conv_ids[start]))
            taken += len(turns)
            if taken > MOST_TURNS:
                yield from rows(trees)
                trees, taken = {}, 0
        yield from rows(trees)

    return paths.select("conv_id", "depth", "turn", "before").mapInArrow(scan, schema)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each beginning that is some conversation's whole, the SHA-256 of their ids, ascending and comma-joined."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            beginnings, conv_ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for beginning, conv_id in zip(beginnings, conv_ids, strict=True):
                if beginning == current:
                    digest.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = beginning, hashlib.sha256(b"%d" % conv_id)
            yield _ended(done)
        if current is not None:
            yield _ended([(current, digest.hexdigest())])

    def _ended(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        columns = [pa.array([row[i] for row in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["beginning", "ends_sha256"])

    dealt = ends.select("beginning", "conv_id").repartition("beginning").sortWithinPartitions("beginning", "conv_id")
    return dealt.mapInArrow(scan, "beginning binary, ends_sha256 string")


def prefix_nodes(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the conversations: the empty one, one turn, two turns and so on.

    ``conversations`` lists every ``conv_id``, those without turns too.
    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, where null
    roles and texts count as empty.  Turns are in order of ``turn``, without a
    number first; those alike in it are put in an order set by their content.
    Rows without ``conv_id`` are left out, as are other columns, and repeated
    ids count once.  Without conversations there is no node.

    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` their
    number and ``parent_conv_id`` the smallest of the beginning that is shorter
    by a turn.  ``n_leaves`` counts the childless nodes from here on, and
    ``saved_tokens`` the words that need not be repeated there when each node
    is stored once.  ``ends_sha256`` is taken of the conversations that end here.
    """
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", turn_bytes(role, text).alias("bytes"))
    ordered = known.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "bytes")
    paths = materialize(_paths(ordered.select("conv_id", F.col("bytes").alias("turn"))), "conversation-paths")

    start = F.lit(START)
    root = every.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(start.alias("beginning"), F.lit(None).cast("binary").alias("before"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    same = [F.any_value(c).alias(c) for c in ("before", "depth", "words")]
    nodes = _counted(paths).groupBy("beginning").agg(*same, F.sum("count").alias("n_convs"), F.min("least").alias("conv_id")).union(root)
    nodes = materialize(nodes, "conversation-nodes")

    children = nodes.where("before is not null").groupBy(F.col("before").alias("beginning")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "beginning", "left").na.fill(0, ["n_children"])
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = materialize(nodes.withColumns({"leaves": F.sum(leaf).over(onward), "saved": F.sum(saved).over(onward)}), "conversation-sums")

    tops = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("leaves").alias("more_leaves"), F.max("saved").alias("more_saved"))
    more = [F.sum(c).alias(c) for c in ("more_leaves", "more_saved")]
    above = paths.select("conv_id", "depth", "beginning").join(tops, "conv_id").where("depth < top").groupBy("beginning").agg(*more)
    above = above.union(tops.where("top > 0").agg(*more).select(start, "more_leaves", "more_saved"))

    last = paths.groupBy("conv_id").agg(F.max_by("beginning", "depth").alias("beginning"))
    ends = every.join(last, "conv_id", "left").select("conv_id", F.coalesce("beginning", start).alias("beginning"))
    parents = nodes.where("n_children > 0").select(F.col("beginning").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(above, "beginning", "left").join(_digests_of_ends(ends), "beginning", "left").join(parents, "before", "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
