"""Merkle-tree fingerprints of texts, and documents beside their edited versions.

A text's leaves are its paragraphs; those longer than a line are cut into
pieces from their start on, so an edit changes no piece of another paragraph.
Runs of leaves make sections, and the sections make the root.  A section ends
where a leaf's hash says so, so text put in or taken out changes the sections
around it and no others.  Equal roots mean equal texts.  Where roots differ,
only the sections that the other text lacks need a closer look.  All steps are
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_CHARACTERS = 32
#: How many leaves a section has on average.
LEAVES_A_SECTION = 16
#: Documents in a block that is kept in order.
ROWS_A_BLOCK = 1000


def leaves(text: Column) -> Column:
    """Hashes of the text's paragraphs or their pieces, in order."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{LEAF_CHARACTERS}}}\n?|\n"), F.lit(0))
    return F.transform(pieces, lambda piece: F.xxhash64(piece))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once even where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def sections(hashes: Column) -> Column:
    """One hash for each run of leaves up to one whose hash is a multiple of ``LEAVES_A_SECTION``, or the last."""
    borders = F.transform(hashes, lambda x, i: F.when(x % LEAVES_A_SECTION == 0, i + 1))
    ends = F.array_distinct(F.concat(F.array_compact(borders), F.array(F.size(hashes))))

    def cut(ends: Column) -> Column:
        def section(end: Column, number: Column) -> Column:
            start = F.coalesce(F.get(ends, number - 1), F.lit(0))
            return F.xxhash64(F.slice(hashes, start + 1, end - start))

        return F.transform(ends, section)

    return _once(ends, cut)


def root(hashes: Column) -> Column:
    """The hash over all sections, as 32 hexadecimal digits."""
    return F.md5(F.array_join(sections(hashes).cast("array<string>"), ",").cast("binary"))


def fingerprint(hashes: Column) -> Column:
    """The root, and after a colon eight hexadecimal digits of each leaf."""
    digits = F.transform(hashes, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.concat_ws(":", root(hashes), F.lower(F.array_join(digits, "")))


def changed_sections(left: Column, right: Column) -> Column:
    """Numbers, from 0, of the sections of ``right`` that ``left`` lacks, by the leaves of both texts.

    With the texts swapped, these are the sections that were changed or taken out.
    """

    def numbers(own: Column) -> Column:
        return _once(
            F.array_except(own, sections(left)),
            lambda new: F.array_compact(F.transform(own, lambda x, i: F.when(F.array_contains(new, x), i))),
        )

    return _once(sections(right), numbers)


def likeness(left: Column, right: Column) -> Column:
    """The share of different leaves that two texts have in common, of the longer one's; 1 for two empty texts."""
    longer = F.greatest(F.size(F.array_distinct(left)), F.size(F.array_distinct(right)))
    return F.when(longer == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / longer)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by ``doc_id``; the first row follows the last.

    Rows are dealt to blocks of neighbouring ids, wide enough for some
    thousand rows at the density of the middle half of the ids, and only the
    first row of each block is handed to the block before.  Rows without an id
    come first, in blocks by a hash of ``columns``.
    """
    known = F.col("doc_id").isNotNull()
    stats = docs.agg(F.count("doc_id"), F.percentile_approx("doc_id", [0.25, 0.75], 1000), F.count_if(~known)).first()
    low, high = stats[1] or (0, 0)
    width = max(1, (high - low + 1) * 2 * ROWS_A_BLOCK // max(stats[0], 1))
    any_block = F.pmod(F.xxhash64(*columns), F.lit(stats[2] // ROWS_A_BLOCK + 1))
    number = F.when(known, F.floor(F.col("doc_id") / width)).otherwise(any_block)
    docs = docs.withColumn("_block", F.struct(known.alias("known"), number.alias("number")))
    order = F.struct("doc_id", *columns)
    firsts = docs.groupBy("_block").agg(F.min_by(F.struct(*columns), order).alias("_after"))
    blocks = docs.select("_block").distinct()
    in_order = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("_block").over(Window.orderBy("_block")), F.last("_block").over(in_order))
    handed = firsts.join(blocks.select("_block", before.alias("_before")), "_block").select(
        F.col("_before").alias("_block"), "_after"
    )
    within = Window.partitionBy("_block").orderBy("doc_id", *columns)
    following = F.coalesce(F.lead(F.struct(*columns)).over(within), F.col("_after"))
    joined = docs.join(handed, "_block", "left").withColumn("_next", following)
    return joined.select(*[c for c in docs.columns if c != "_block"], *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns])


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its text with the last quarter taken from the start of the next one.

    Null texts count as empty.  Rows without ``doc_id`` come before all others,
    and rows alike in it follow one another.  A single document is its own next
    one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("leaves", leaves(F.col("text"))), ["text", "leaves"])
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), size - quarter), F.col("next_text").substr(F.lit(1), quarter))
    found = pairs.withColumn("edited", edited).withColumn("edited_leaves", leaves(F.col("edited")))
    return found.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("leaves")).alias("fingerprint"),
        fingerprint(F.col("edited_leaves")).alias("edited_fingerprint"),
        likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"),
        F.array_join(changed_sections(F.col("leaves"), F.col("edited_leaves")).cast("array<string>"), ",").alias("edited_sections"),
    )
