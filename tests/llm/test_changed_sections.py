"""Sections of a text's fingerprint: an edit changes those around it, wherever it is."""

import random

from pyspark.sql import functions as F

from tonegap.llm import merkle


def _changed(spark, before, after):
    rows = spark.createDataFrame([(before, after)], "before string, after string")
    rows = rows.select(*[merkle.leaves(F.col(c)).alias(c) for c in ("before", "after")])
    new = merkle.changed_sections(F.col("before"), F.col("after"))
    gone = merkle.changed_sections(F.col("after"), F.col("before"))
    return rows.select(new.alias("new"), gone.alias("gone"), F.size(merkle.sections(F.col("after"))).alias("all")).first()


def test_an_edit_changes_only_the_sections_around_it(spark):
    dice = random.Random(4)
    paragraphs = ["".join(dice.choices("abcdefgh ", k=dice.randrange(1, 90))) for _ in range(600)]
    text = "\n".join(paragraphs)
    for at in (0, 300, 600):
        longer = "\n".join([*paragraphs[:at], "A paragraph that is new.", *paragraphs[at:]])
        put_in, taken_out = _changed(spark, text, longer), _changed(spark, longer, text)
        assert put_in["all"] > 40 and 1 <= len(put_in.new) <= 2 and len(put_in.gone) <= 2
        assert (taken_out.gone, taken_out.new) == (put_in.new, put_in.gone)
        where = put_in.new[0] / put_in["all"]
        assert abs(where - at / 600) < 0.1
    assert _changed(spark, text, text).new == []
    assert (_changed(spark, "", text).gone, _changed(spark, "", "").new) == ([0], [])
    assert len(_changed(spark, "", text).new) == _changed(spark, "", text)["all"]


def test_documents_without_an_id_stay(spark):
    texts = [(None, "one two three"), (None, None), (None, "one two three"), (7, "four five six seven"), (9, "eight")]
    found = merkle.edited_fingerprints(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in found) == ["7", "9", "None", "None", "None"]
    last = next(r for r in found if r.doc_id == 9)
    # The first row by id and text is the empty one, so the last text only loses its end.
    assert last.edited_sha256 == spark.range(1).select(F.sha2(F.lit("eigh"), 256)).first()[0]
