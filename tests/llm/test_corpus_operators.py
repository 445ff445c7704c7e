"""Corpus operators against brute force on small made-up tables with odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tonegap.llm import chunk_encoding, merkle, nearest, packing, quality, repeats, secrets, simhash, token_files, tool_calls
from tonegap.llm.tokenizing import WordEncoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, WORD_LEVEL = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
WORDS = "the of and river stone élan straße 42 moon, tree. house\nroad  wind".split(" ")


def _texts(n=40):
    """Made-up texts: null, empty, blank, without blanks, very long, copies, and passages that texts share."""
    dice = random.Random(3)
    shared = " ".join(dice.choice(WORDS) for _ in range(60))
    texts = [None, "", " \n ", "a<|endoftext|> b", "\0 x \t\n y", "x" * 5000, " ".join(dice.choice(WORDS) for _ in range(20_000))]
    for _ in range(n):
        own = " ".join(f"{dice.choice(WORDS)}{dice.randint(0, 99)}" for _ in range(dice.randint(1, 80)))
        texts.append(dice.choice([own, own + " " + shared, shared, own + own]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, f"source{i % 2}", -1) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, offset int").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.orderBy("doc_id").collect()}


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_LEVEL])
def test_word_encoder_gives_the_tokenizers_ids(path):
    tokenizer, encoder, dice = Tokenizer.from_file(path), WordEncoder(path, most_words=50), random.Random(1)
    made = ["".join(dice.choice(" \n\ta1.'sét<|endoftext|>\0ΣİＡ") for _ in range(30)) for _ in range(500)]
    for text in [t or "" for t in _texts()] + made:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_packing_places_every_piece_without_holes(docs, texts):
    placed = packing.pack_documents(docs, BYTE_LEVEL, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    for doc_id, pieces in placed.sort_values("piece").groupby("doc_id"):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 64).all()
        first = np.array(ids[: pieces.length.iloc[0]], "<u4").tobytes()
        assert zlib.crc32(first) == pieces.ids_crc32.iloc[0]
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 64
    assert placed.sequence_id.nunique() <= 1.05 * placed.length.sum() / 64 + 1
    assert packing.pack_documents(docs.limit(0), BYTE_LEVEL).count() == 0


def test_chunks_encode_and_decode_exactly(docs, texts):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    for row in chunk_encoding.decode_ids(chunk_encoding.encode_texts(docs, BYTE_LEVEL), BYTE_LEVEL).collect():
        assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id]
    for row in chunk_encoding.encode_digests(docs, BYTE_LEVEL).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
    assert chunk_encoding.encode_digests(docs.limit(0), BYTE_LEVEL).count() == 0


def test_a_full_encoder_forgets_and_goes_on(texts):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    encoder = chunk_encoding.ChunkEncoder(WordEncoder(BYTE_LEVEL), most_bytes=20_000)
    for text in texts.values():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_read_back_in_order(spark, docs, texts, scratch):
    token_files.write_token_files(docs, WORD_LEVEL, f"{scratch}/tokens", end_id=2)
    tokenizer, before = Tokenizer.from_file(WORD_LEVEL), 0
    for row in token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        assert row.tokens == [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert row.start == before
        before += row.n_tokens
    assert before > 0


def test_simhash_groups_equal_those_of_all_pairs(spark, docs, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{plain(t):016x}" for i, t in texts.items()}

    dice = random.Random(5)  # made-up fingerprints near a few centres
    values = {c ^ 1 << dice.randrange(64) ^ 1 << dice.randrange(64) for c in (0, (1 << 64) - 1, 0x123456789ABCDEF0) for _ in range(60)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = {frozenset((r.a, r.b)) for r in simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}

    def groups(pairs):
        root = {v: v for v in signed}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {k: new if v == old else v for k, v in root.items()}
        return {frozenset(k for k in root if root[k] == r) for r in root.values()}

    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert groups(map(tuple, links)) == groups(close)


def test_repeated_windows_go_as_in_a_plain_scan(docs, texts):
    found, seen = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}, set()
    for doc_id, text in texts.items():
        data, gone = text.encode(), set()
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone.update(range(start, start + 100))
            seen.add(window)
        assert found[doc_id].kept == bytes(b for i, b in enumerate(data) if i not in gone)
        assert found[doc_id].n_spans == sum(i - 1 not in gone for i in gone)


def test_repeats_among_texts_that_share_an_id_or_have_none(spark):
    dice = random.Random(11)
    passage, *own = [" ".join(f"{dice.choice(WORDS)}{dice.randint(0, 999)}" for _ in range(40)) for _ in range(6)]
    texts = [(7, own[0] + passage), (7, own[1] + passage + own[1][:50]), (None, own[2]), (None, passage + own[3]), (None, None), (9, own[4]), (9, own[4])]
    docs = spark.createDataFrame([(*row, "x", 3) for row in texts], "doc_id long, text string, _spans string, place int")
    found = repeats.remove_repeats(docs)
    assert found.columns == [*docs.columns, "kept", "n_bytes", "n_removed", "n_spans"]
    rows = found.collect()
    assert sum(passage.encode() in r.kept for r in rows) == 1 and sum(r.n_removed > 0 for r in rows) == 2
    assert sorted(r.text or "" for r in rows if not r.n_removed and passage not in (r.text or "")) == sorted(["", own[2], own[4], own[4]])


def test_a_passage_that_very_many_documents_share(spark):
    passage = "0123456789" * 9 + "abcdefghij"  # 100 bytes, with different neighbours each time
    docs = spark.range(3000).selectExpr("id as doc_id", f"concat(sha2(cast(id as string), 256), '{passage}', md5(cast(-id as string))) as text")
    seen = set()
    for row in repeats.remove_repeats(docs).orderBy("doc_id").collect():
        again = [start for start in range(len(row.text) - 99) if row.text[start : start + 100] in seen]
        seen.update(row.text[start : start + 100] for start in range(len(row.text) - 99))
        assert row.n_removed == (again[-1] - again[0] + 100 if again else 0) and bool(again) == (row.doc_id > 0)


def test_repeats_are_marked_once_for_all_readings(docs, capsys):
    """Marks differ where tasks begin elsewhere, so no sorting pass may be left to run again for each reading."""
    repeats.repeated_spans(docs).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "rangepartitioning" not in plan


def test_secrets_are_found_and_masked(spark):
    digits = hashlib.sha256(b"made up").hexdigest()  # credentials here are made up for the test
    random_text = "Zk3+Qx9/bT7wLm2VrY8uHc5NfJ1sGd4P"
    rows = [(1, f'é token = "{digits[:30]}" and {random_text} end'), (2, "secret: token:abcdefgh"), (3, None), (4, "AKIA" + "B2" * 9)]
    docs = spark.createDataFrame([*rows, *((9, "ordinary words_in_text with identifiers") for _ in range(50))], "doc_id long, text string")
    model = secrets.train_model(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs, model)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    at = rows[0][1].index(random_text)
    assert ("random", at, at + len(random_text)) in spans[1] and spans[1][0] == ("assign", 2, 41)
    assert (spans[2], spans[3], spans[4], spans[9]) == ([], [], [("access", 0, 22)], [])
    masked = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    assert masked[1] == 'é <secret>" and <secret> end' and masked[2] == rows[1][1] and masked[3] is None


def test_ordinary_long_tokens_are_no_secrets_but_random_ones_are(spark):
    ordinary = """getElementsByTagNameNS /usr/local/lib/python3/site-packages application/x-www-form-urlencoded 20240131T235959Z
        2024-05-06T12-13-14 internationalization AbstractSingletonProxyFactoryBean MAX_CONNECTION_POOL_SIZE node_modules/react-dom/server
        convertUtf8ToLatin1String src/main/java/com/example/App x86_64-unknown-linux-gnu en_US/LC_MESSAGES/django image/svg+xml+compressed
        README-2019-final-version s3/bucket/logs/2023/01/02 isInstanceOfStringOrNull ISO_8859_1_ENCODING =====Contents===== WebGLRenderingContext2D
        HKEY_LOCAL_MACHINE/Software/Microsoft org/apache/spark/sql/functions the-quick-brown-fox-jumps XMLHttpRequestEventTarget""".split()
    dice = random.Random(1)  # made-up strings, no real credentials
    letters = [secrets.ALPHABET[:62], secrets.ALPHABET[:64], secrets.ALPHABET[26:62], "0123456789ABCDEF"]
    made = ["".join(dice.choice(letters[i % 4]) for _ in range(20 + i % 21)) for i in range(400)]
    docs = spark.createDataFrame([(i, token, 1, 2) for i, token in enumerate(ordinary + made)], "doc_id long, text string, clean_text int, known_secrets int")
    corpus = spark.createDataFrame([("some plain words of a text",)] * 30 + [(None,)], "text string")
    found = secrets.find_secrets(docs, secrets.train_model(secrets.labelled_samples(corpus)))
    assert found.columns == [*docs.columns, "secrets"]
    sizes = [len(r.secrets) for r in found.orderBy("doc_id").collect()]
    assert sum(sizes[: len(ordinary)]) < 0.05 * len(ordinary) and sum(map(bool, sizes[len(ordinary) :])) > 0.95 * len(made)


def test_a_secret_that_a_pattern_finds_in_part_is_masked_whole(spark):
    token = "Qz7Lw2Xk9Vb4Tn8" + "0123456789abcdef01234567" + "Hs3Jf6Pd1Rm5Yc0Wg"  # made up for the test
    docs = spark.createDataFrame([(1, f"a {token} b {token}"), (2, "x")], "doc_id long, text string")
    masked = secrets.redact(secrets.find_secrets(docs, secrets.train_model(secrets.labelled_samples(docs))))
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "a <secret> b <secret>", 2: "x"}
    assert secrets.find_secrets(docs.limit(0), secrets.train_model(secrets.labelled_samples(docs.limit(0)))).count() == 0


def test_pattern_matches_equal_those_of_a_plain_search(spark):
    """Credentials here are made up for the test."""
    dice, plain = random.Random(7), {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6)}
    plain |= {"access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}
    parts = ['token="', "Password: ", "api_key=", "AKIA", "AB12CD34EF56GH78", "0123456789abcdef", "é ", " ", "x.y/z", "\n", "secret", "\1"]
    rows = {i: "".join(dice.choice(parts) for _ in range(dice.randint(0, 60))) for i in range(150)}
    model = [0.0] * len(secrets.ALPHABET) ** 2
    found = secrets.find_secrets(spark.createDataFrame(rows.items(), "doc_id long, text string"), model)
    for row in found.collect():
        expected = [(m.start(), m.end(), kind) for kind, (p, least) in plain.items() for m in re.finditer(p, rows[row.doc_id]) if len(m[1]) >= least]
        order = list(plain)
        assert [(s.start, s.end, s.kind) for s in row.secrets] == sorted(expected, key=lambda x: (x[0], order.index(x[2])))


def test_hash_trees_locate_edits(docs, texts):
    rows, ids = {r.doc_id: r for r in merkle.edited_fingerprints(docs).collect()}, list(texts)
    for here, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, quarter = texts[here], len(texts[here]) // 4
        edited = text[: len(text) - quarter] + texts[after][:quarter]
        assert rows[here].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[here].fingerprint == rows[here].edited_fingerprint) == (text == edited)
        assert (rows[here].edited_sections == "") == (text == edited)
    assert merkle.edited_fingerprints(docs.limit(0)).count() == 0


def test_nearest_vectors_with_copies_and_odd_rows(spark):
    dice = np.random.default_rng(2)
    vectors = {i: dice.normal(size=8).astype("f4").tolist() for i in range(300)} | {i: [1.0] * 8 for i in range(300, 400)}
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(df, df.vec_id % 20 == 0, k=5).toPandas()
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = np.where(ids == query, -np.inf, matrix @ matrix[query])
        hits += len(set(ids[np.lexsort((ids, -scores))[:5]]) & set(own.vec_id))
    assert hits >= 0.9 * 5 * 20 and len(found) == 100
    assert nearest.nearest_neighbours(df.limit(0), df.vec_id % 20 == 0).count() == 0


def test_a_tree_of_many_leaves_finds_neighbours_with_few_visits(spark, monkeypatch):
    dice, visited = np.random.default_rng(4), []
    centres = dice.normal(size=(40, 16)) * 3
    matrix = np.concatenate([centres[i % 40] + dice.normal(size=16) for i in range(3000)]).reshape(-1, 16).astype("f4")
    find = nearest._calibrated_visits

    def watched(filed, queries, tree, k, recall):
        visited.append((find(filed, queries, tree, k, recall), tree.leaves))
        return visited[-1][0]

    monkeypatch.setattr(nearest, "_calibrated_visits", watched)
    monkeypatch.setattr(nearest, "ROWS_A_LEAF", 100)
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(matrix)], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(df, df.vec_id % 50 == 0, k=10).toPandas()
    (visits, leaves), = visited
    assert leaves >= 20 and visits < leaves / 2
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = matrix.astype(float) @ matrix[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(own.vec_id))
    assert hits >= 0.9 * 10 * 60 and len(found) == 600


def test_quality_scores_separate_held_out_texts(spark):
    dice = random.Random(4)  # made-up good and poor texts
    good = [" ".join(dice.choice(WORDS[:8]) for _ in range(40)) for _ in range(200)]
    poor = [" ".join(f"{dice.choice(WORDS[:8])}!!".upper() for _ in range(40)) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(good + poor), (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 5], "doc_id long, quality int")
    weights = quality.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, weights).collect()}
    assert all((scores[i] >= 0.3) == (i < 200) for i in range(0, 400, 5)) and 0 <= scores[500] == scores[501] <= 1
    assert not quality.train_quality_model(docs, labels.limit(0)).any()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    rows = [  # conversations made up for the test
        (1, 0, "assistant", '{"tool_calls":[{"id":"b","name":"add","arguments":{"y":"$a","x":1}},{"id":"a","name":"add","arguments":{"x":"no"}}]}'),
        (1, 1, "tool", '{"tool_call_id":"a","content":{"z":1,"a":2}}'),
        (1, 2, "tool", '{"tool_call_id":"lost","content":"?"}'),
        (2, 0, "assistant", '{"tool_calls":[{"id":"p","name":"what","arguments":{"q":"$q"}},{"id":"q","name":"add","arguments":{"x":"$p"}}]}'),
        (3, 0, "assistant", "no call"), (3, 1, "tool", None), (3, 2, None, "{"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", False)], "name string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(messages, tools).collect()}
    assert (found["a"].step, found["b"].step, found["p"].step, found["q"].step) == (0, 1, None, None)
    assert (found["a"].errors, found["b"].errors, found["p"].errors) == (["x: not integer"], [], ["unknown tool"])
    assert found["a"].record == '{"arguments":{"x":"no"},"name":"add","result":{"a":2,"z":1}}'
    assert found["lost"].errors == ["no call"] and len(found) == 5


def test_tool_calls_that_share_an_id_or_have_none_all_stay(spark):
    def call(call_id, x):
        return f'{{"id":{call_id},"name":"add","arguments":{{"x":{x}}}}}'

    rows = [  # conversations made up for the test
        (1, 0, "assistant", f'{{"tool_calls":[{call('"c"', 1)}]}}'), (1, 0, "assistant", f'{{"tool_calls":[{call('"c"', 1)}]}}'),
        (1, 1, "tool", '{"tool_call_id":"c","content":10}'),
        (1, 2, "assistant", f'{{"tool_calls":[{call('"c"', '"$c"')},{call("null", 5)}]}}'),
        (1, 3, "tool", '{"tool_call_id":"c","content":20}'), (1, 4, "tool", '{"tool_call_id":"c","content":21}'),
        (1, 5, "tool", '{"content":30}'),
        (2, 0, "assistant", f'{{"tool_calls":[{call('"c"', 7)}]}}'), (2, 0, "assistant", f'{{"tool_calls":[{call('"c"', 8)}]}}'),
        (2, 1, "tool", '{"tool_call_id":"c","content":70}'), (2, 2, "tool", '{"tool_call_id":"c","content":80}'),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tools = spark.createDataFrame([("add", "x", "integer", True)], "name string, parameter string, type string, required boolean")
    found = [(r.conv_id, r.turn, r.result_turn, r.step, r.errors, r.record) for r in tool_calls.link_tool_calls(messages, tools).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, 1, 0, [], '{"arguments":{"x":1},"name":"add","result":10}'),
        (1, 2, 3, 1, [], '{"arguments":{"x":"$c"},"name":"add","result":20}'),
        (1, 2, 4, 1, [], '{"arguments":{"x":"$c"},"name":"add","result":21}'),
        (1, 2, None, 0, ["no id"], '{"arguments":{"x":5},"name":"add"}'),
        (1, None, 5, None, ["no call"], '{"result":30}'),
        (2, 0, 1, 0, [], '{"arguments":{"x":7},"name":"add","result":70}'),
        (2, 0, 2, 0, [], '{"arguments":{"x":8},"name":"add","result":80}'),
    ], key=str)
