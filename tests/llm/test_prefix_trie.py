"""The trie of conversations against one built from dictionaries, on conversations made up for the test."""

import hashlib
import random
import re

from tonegap.llm import prefix_trie
from tonegap.llm.radix_tree import RadixTree


def _plain(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), set()).add(conv_id)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in below)
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(own), len(path), parent, len(own), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_nodes_equal_those_of_a_plain_trie(spark):
    dice, conversations = random.Random(9), {}
    texts = ["", "hi", "Tell me more ", "a b\tc\n", "é ü x"]
    for conv_id in dice.sample(range(1000), 120):
        turns = [(dice.choice(["user", ""]), dice.choice(texts[:3])) for _ in range(dice.randint(0, 4))]
        conversations[conv_id] = turns + [("user", dice.choice(texts)) for _ in range(dice.choice([0, 0, 3]))]
    conversations[5000] = [("user", f"{i} words") for i in range(500)]
    conversations[4000] = conversations[5000][:400]
    rows = [(c, n or None, r or None, t or None, 1) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    dice.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations, None]], "conv_id long")
    expected = _plain(conversations)
    assert sorted(map(tuple, prefix_trie.prefix_nodes(ids, turns).collect()), key=str) == expected
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert sorted(map(tuple, prefix_trie.prefix_nodes(ids, turns).collect()), key=str) == expected
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert prefix_trie.prefix_nodes(ids.limit(0), turns.limit(0)).count() == 0


def test_radix_tree_counts_prefixes_in_every_layout():
    dice = random.Random(3)
    for width, letters in ((1, 3), (2, 14), (2, 40), (2, 256), (4, 2)):
        tree, keys = RadixTree(), []
        for value in range(600):
            keys.append((bytes(dice.randrange(letters) for _ in range(width * dice.randint(0, 3))), value))
            tree.add(*keys[-1])
        expected = {}
        for key, value in keys:
            for end in range(width, len(key) + 1, width):
                count, least = expected.get(key[:end], (0, value))
                expected[key[:end]] = (count + 1, min(least, value))
        found, path = {}, {0: b""}
        for unit, units, count, least in tree.prefixes(width):
            path[units] = path[units - 1] + unit
            assert path[units] not in found
            found[path[units]] = (count, least)
        assert found == expected
