"""Corpus stages on documents without an id or with one that others have too."""

import random

import corpus_pipeline


def _words(dice, n):
    return " ".join("".join(dice.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_documents_without_an_id_of_their_own_stay(spark):
    dice = random.Random(4)
    passage = _words(dice, 30)
    copied, *own = [_words(dice, 60) for _ in range(6)]
    rows = [(7, copied), (3, copied), (None, copied), (None, own[0]), (None, own[0]), (None, own[1]), (5, own[2]), (5, own[3] + passage), (6, own[4] + passage)]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = [(3, copied), (None, own[0]), (None, own[1]), *rows[-3:]]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)

    trimmed = [(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()]
    assert {row for row in expected if passage not in row[1]} <= set(trimmed) and len(trimmed) == len(expected)
    assert sum(passage in text for _, text in trimmed) == 1
    assert all(any(text.startswith(whole) for _, text in trimmed) for whole in own)


def test_trimmed_texts_keep_their_own_odd_characters(spark):
    dice = random.Random(5)
    passage = "é" + _words(dice, 20)
    rows = [(1, "è" + passage + "é"), (2, "a\ufffdb " + "ê" + passage + "ë \ufffd")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    #: é and ë begin with the same byte, so the passage takes half of the ë after it along.
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {1: rows[0][1], 2: "a\ufffdb ê \ufffd"}
