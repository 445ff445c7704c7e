"""Documents with similar shingle sets against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tonegap.llm import minhash


def _texts():
    """Made-up texts: copies, copies with a few words changed, short ones, very long ones, and odd ones."""
    dice = random.Random(6)

    def words(n):
        return [f"w{dice.randint(0, 5000)}" for _ in range(n)]

    texts = [None, None, "", " \t\n", "one", "One", "one two", "a b c d", "a b c d e", "A b c d e", " ", "É x", "é x"]
    for size in (6, 9, 12, 30, 60, 120, 400, 5000):
        for _ in range(3):
            base = words(size)
            texts.append(" ".join(base))
            for _ in range(6):
                own = list(base)
                for _ in range(dice.randint(0, max(1, size // 40))):
                    own[dice.randrange(len(own))] = f"x{dice.randint(0, 9)}"
                texts.append(" ".join(own[: len(own) - dice.randint(0, size // 10)]))
    return texts


def _plain(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    return [(i, len(own), r, i == r) for i, (own, r) in enumerate(zip(sets, root, strict=True))]


def test_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, node int, cluster string").repartition(5)
    found = minhash.similar_documents(docs, 0.85)
    assert sorted(map(tuple, found.collect())) == _plain(texts)
    assert 20 < found.where("kept").count() < len(texts) - 30
    assert minhash.similar_documents(docs.limit(0), 0.85).count() == 0


def test_large_clusters_are_compared_in_blocks(spark):
    dice = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(f"x{i}" if dice.random() < 0.02 else w for w in base) for i in range(150)]
    sketched = minhash._sketched(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), 5)
    links = []
    for blocks in (1, 4):
        members = sketched.withColumn("text", F.element_at(F.lit(texts), F.col("doc_id").cast("int") + 1))
        members = members.selectExpr("0 as cluster", f"{blocks}L as blocks", "doc_id as node", "text", "n_shingles", "bands")
        links.append(minhash.verified_links(members, 0.85, 5).collect())
    groups = []
    for found in links:
        root = list(range(len(texts)))
        for a, b in found:
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        groups.append(root)
    assert groups[0] == groups[1] == [r for _, _, r, _ in _plain(texts)]


def test_sketches_estimate_similarity():
    dice = np.random.default_rng(1)
    for size, alike in ((20, 0.9), (300, 0.5), (3000, 0.85), (60_000, 0.3)):
        shared = int(2 * size * alike / (1 + alike))
        values = dice.integers(0, 1 << 63, 2 * size - shared, np.uint64) * np.uint64(2)
        left, right = values[:size], values[size - shared :]
        estimate, error = minhash.estimated_similarity(minhash.sketch(left)[None], minhash.sketch(right)[None], np.array([size]))
        assert abs(estimate[0, 0] - alike) < error[0] < 0.6


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "other words"), (None, "alone here"), (None, None)]
    found = minhash.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, 4, False), (4, 2, 4, True), (4, 1, 4, True), (None, 1, None, True), (None, 0, None, True)], key=str)
