"""Approximate nearest neighbours by inner product, with a tree of k-means clusters.

The tree is fitted on a bounded sample: each node splits its vectors into a
few clusters until the leaves are small enough.  Every vector of the table is
then filed under a leaf.  A query walks the tree best bin first: a priority
queue holds the branches not yet entered, and the one whose centre is nearest
to the query comes next.

How many leaves to visit is calibrated.  For a bounded set of queries the true
neighbours are found by brute force over the whole table, and the visits are
widened until the wanted share of them lies in the visited leaves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegap.sinks.tables import materialize

#: Bounds of what is fitted on the Spark driver: sampled vectors, calibration queries and leaves.
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
LEAST_LEAVES, MOST_LEAVES = 8, 2048
ROWS_A_LEAF = 4000
#: Vectors or queries of a leaf that are compared in one task.
ROWS_A_BLOCK = 20_000
BRANCHES = 8


@dataclass
class ClusterTree:
    """``children[n]`` and ``centres[n]`` belong to inner node ``n``; a child below zero is leaf ``-1 - child``."""

    children: list[list[int]] = field(default_factory=list)
    centres: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, leaves: int) -> ClusterTree:
        tree, largest = cls(), max(1, len(sample) // leaves)
        random = np.random.default_rng(11)

        def grow(rows: np.ndarray) -> int:
            if len(rows) <= largest:
                tree.leaves += 1
                return -tree.leaves
            centres = rows[random.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
            for _ in range(8):
                nearest = _nearest_centre(rows, centres)
                used = np.unique(nearest)
                centres = np.stack([rows[nearest == c].mean(0) for c in used])
            nearest = _nearest_centre(rows, centres)
            used = np.unique(nearest)
            if len(used) < 2:  # copies can't be told apart
                tree.leaves += 1
                return -tree.leaves
            node = len(tree.children)
            tree.children.append([])
            tree.centres.append(centres[used])
            tree.children[node] = [grow(rows[nearest == c]) for c in used]
            return node

        if grow(sample) < 0:
            tree.children, tree.centres = [[-1]], [np.zeros((1, sample.shape[1]))]
        return tree

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree to the nearest centre each time."""
        at = np.zeros(len(vectors), np.int64)
        while (inner := np.flatnonzero(at >= 0)).size:
            for node in np.unique(at[inner]):
                own = np.flatnonzero(at == node)
                at[own] = np.array(self.children[node])[_nearest_centre(vectors[own], self.centres[node])]
        return -1 - at

    def best_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves, best bin first."""
        found: list[int] = []
        queue = [(0.0, 0)]
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                continue
            for child, score in zip(self.children[node], (self.centres[node] @ query).tolist(), strict=True):
                heapq.heappush(queue, (-score, child))
        return found


def _nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best of a row of scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _compare(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of the vectors in ``right`` for each query in ``left``."""
    query_ids, ids = left["query_id"].to_numpy(), right["first_id"].to_numpy()
    queries, vectors = _matrix(left["query"]), _matrix(right["vector"])
    rows: list[np.ndarray] = []
    scores: list[np.ndarray] = []
    for start in range(0, len(queries) if len(vectors) else 0, 256):
        for row in queries[start : start + 256] @ vectors.T:
            rows.append(_best(row, ids, k))
            scores.append(row[rows[-1]])
    counts = [len(x) for x in rows]
    taken = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    found = [
        pa.array(np.repeat(query_ids[: len(rows)], counts), pa.int64()),
        right["ids"].combine_chunks().take(pa.array(taken)),
        pa.array(np.concatenate(scores) if scores else [], pa.float64()),
    ]
    return pa.table(found, ["query_id", "ids", "score"])


def _one_row_each(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` best neighbours of each query as one list, nearest first; a query is not its own neighbour."""
    sizes = pc.list_value_length(found["ids"]).to_numpy()
    ids = pc.list_flatten(found["ids"]).to_numpy()
    query, distance = np.repeat(found["query_id"].to_numpy(), sizes), -np.repeat(found["score"].to_numpy(), sizes)
    order = np.lexsort((ids, distance, query))
    order = order[ids[order] != query[order]]
    _, first, counts = np.unique(query[order], return_index=True, return_counts=True)
    order = order[np.arange(len(order)) - np.repeat(first, counts) < k]
    queries, counts = np.unique(query[order], return_counts=True)
    hits = pa.StructArray.from_arrays([pa.array(distance[order]), pa.array(ids[order])], ["distance", "vec_id"])
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.table([pa.array(queries), pa.ListArray.from_arrays(pa.array(ends), hits)], ["query_id", "hits"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id``, ``embedding``) to each row that ``is_query`` marks.

    Nearness is the inner product in double precision, and a row is not its
    own neighbour.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.  Unusable vectors take no
    part, nor do those of another length than most have.  Of equal vectors
    only the ``k + 1`` smallest ids can be among the results, so no more are
    compared.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"), is_query.alias("asks"))
    rows = materialize(rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0))
    ordered = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        rows.withColumn("copy", F.row_number().over(ordered))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .select("vector", "ids", F.element_at("ids", 1).alias("first_id"))
    )
    distinct = materialize(distinct, "distinct-vectors")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("first_id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    matrix = _matrix(sample["vector"]) if len(sample) else np.zeros((1, 1))
    tree = ClusterTree.fit(matrix, min(MOST_LEAVES, max(LEAST_LEAVES, math.ceil(total / ROWS_A_LEAF))))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaf_of(_matrix(batch.column("vector"))) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], ["vector", "ids", "first_id", "leaf"])

    filed = materialize(distinct.mapInArrow(file, "vector array<float>, ids array<long>, first_id long, leaf long"), "filed-vectors")
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    visits = _calibrated_visits(filed, queries, tree, k, recall)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.best_leaves(q, visits) for q in _matrix(batch.column(1))] if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], ["query_id", "query", "leaves"])

    walked = queries.mapInArrow(walk, "query_id long, query array<float>, leaves array<long>")
    visited = materialize(walked, "leaf-visits").withColumn("leaf", F.explode("leaves")).drop("leaves")
    return _ranked(_compared_by_leaf(visited, filed, k), k)


def _calibrated_visits(filed: DataFrame, queries: DataFrame, tree: ClusterTree, k: int, recall: float) -> int:
    """The fewest leaf visits that reach ``recall`` on a bounded set of queries, by brute force over all vectors."""
    asked = queries.orderBy(F.xxhash64("query_id")).limit(CALIBRATION_QUERIES).toArrow()
    if not len(asked):
        return 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                table = pa.Table.from_batches([batch])
                leaves = pa.table({"first_id": table["first_id"], "vector": table["vector"], "ids": pa.array([[x] for x in table["leaf"].to_pylist()])})
                yield from _compare(asked, leaves, k).to_batches()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"))
    true = (
        filed.mapInArrow(scan, "query_id long, ids array<long>, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", F.element_at("ids", 1).alias("leaf"))
        .toArrow()
    )
    orders = {
        i: {leaf: n for n, leaf in enumerate(tree.best_leaves(q, tree.leaves))}
        for i, q in zip(asked["query_id"].to_pylist(), _matrix(asked["query"]), strict=True)
    }
    needed = np.array([orders[q][leaf] for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist(), strict=True)])
    visits = 1
    while visits < tree.leaves and (needed < visits).mean() < recall:
        visits += 1
    return visits


def _compared_by_leaf(visited: DataFrame, filed: DataFrame, k: int) -> DataFrame:
    """The best of every visited leaf for each query.  A leaf is cut into blocks of bounded size on both sides."""

    def dealt(df: DataFrame, own: str, other: str, by: str) -> DataFrame:
        """Each row in one block of its own side, met by all blocks of the other side."""
        placed = df.join(F.broadcast(sizes), "leaf").withColumn(own, F.pmod(F.xxhash64(by), F.col(f"{own}s")))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
        return placed.select(*[F.col(c).alias(c) for c in (*df.columns, "asker", "holder")])

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / ROWS_A_BLOCK).alias(name))

    sizes = blocks(visited, "askers").join(blocks(filed, "holders"), "leaf")  # a row for each leaf
    asking = dealt(visited, "asker", "holder", "query_id").groupBy("leaf", "asker", "holder")
    holding = dealt(filed, "holder", "asker", "first_id").groupBy("leaf", "asker", "holder")
    return asking.cogroup(holding).applyInArrow(
        lambda left, right: _one_row_each(_compare(left, right, k + 1), k),
        "query_id long, hits array<struct<distance: double, vec_id: long>>",
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best of each query's lists, of which there is one for each block visited, as ranked rows."""
    gathered = found.groupBy("query_id").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    best = gathered.select("query_id", F.posexplode(F.slice(F.array_sort("hits"), 1, k)).alias("place", "hit"))
    return best.select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.distance")).alias("score")
    )
