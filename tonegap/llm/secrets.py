"""Secrets in texts: patterns of known kinds, and random strings told from ordinary words by character models.

Two first-order Markov models give the chance of each character after the one
before it: one learnt from random strings, one from ordinary identifiers and
the corpus's own words.  A long token whose log-likelihood ratio speaks for the random model is reported
beside the pattern matches.  All steps are DataFrame functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegap.llm.columns import unused_name
from tonegap.llm.identifiers import ordinary_identifiers

#: Kinds in their order of report.  Group 2 of a pattern is the secret's value, which needs so many characters.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"()(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"()([0-9a-f]{24,})", 24),
}
#: The tokens that the models judge, if they hold a letter: numbers of any kind look random.
TOKEN = r"()([A-Za-z0-9+/_=-]{16,})"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Log odds that a token must reach: random strings are rare among long tokens.
LEAST_LOG_ODDS = math.log(10_000)
#: Distinct texts whose words are samples of ordinary tokens, and made random strings of each form.
SAMPLE_TEXTS = 2_000
SAMPLE_STRINGS = 2_000


def _matches(text: Column, pattern: str, wanted: Callable[[Column], Column]) -> Column:
    """Start, end and value of each leftmost match with a ``wanted`` value; ``text`` must not hold the marks U+0001 to U+0003.

    Matches are put between marks, and the lengths of what is then split off
    add up to positions in code points.
    """
    pieces = F.split(F.regexp_replace(text, pattern, "\u0001$1\u0003$2\u0002"), "\u0001", -1)

    def add(so_far: Column, piece: Column) -> Column:
        match = F.substring_index(piece, "\u0002", 1)
        value = F.substring_index(match, "\u0003", -1)
        span = F.struct(so_far["at"].alias("start"), (so_far["at"] + F.length(match) - 1).alias("end"), value.alias("value"))
        found = F.when(wanted(value), F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct((so_far["at"] + F.length(piece) - 2).alias("at"), found.alias("found"))

    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")
    start = F.struct(F.length(F.element_at(pieces, 1)).alias("at"), none.alias("found"))
    found = F.aggregate(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), start, add, lambda x: x["found"])
    return F.when(F.size(pieces) > 1, found).otherwise(none)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``text`` and ``random``: ordinary identifiers, words of a bounded sample of texts, and made random strings.

    The sample takes distinct texts, so that one with many copies counts once.
    Only hashes are sorted to find it.  Words without a vowel are left out, as
    they may come from random strings.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    letters = F.base64(F.unhex(digest))
    forms = F.array(letters, F.substring(digest, 1, 40), F.upper(F.regexp_replace(letters, "[^A-Za-z0-9]", "")))
    made = spark.range(SAMPLE_STRINGS).select(F.explode(forms).alias("text"), F.lit(True).alias("random"))
    names = spark.createDataFrame([(name,) for name in ordinary_identifiers()], "text string")

    hashed = docs.where("text is not null").select(F.xxhash64("text").alias("hash"), "text")
    last = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_TEXTS).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last).cast("long")).groupBy("hash").agg(F.any_value("text").alias("text"))
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z_-]{4,}"), F.lit(0))).alias("text"))
    words = words.where(F.col("text").rlike("(?i)[aeiouy]") & (F.length("text") < 40)).distinct()
    return made.union(names.union(words).select("text", F.lit(False)))


def train_model(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio, random against ordinary, of each pair of characters of ``ALPHABET``.

    Only the counts of pairs reach the Spark driver, some thousand numbers.
    What is unseen after a character takes the chance that the second one has
    anywhere, and every character counts once more than seen.
    """
    places = F.explode(F.sequence(F.lit(1), F.length("text") - 1))
    pairs = (
        samples.where(F.length("text") > 1)
        .withColumn("at", places)
        .select("random", F.col("text").substr(F.col("at"), F.lit(2)).alias("pair"))
    )
    seen = {True: Counter(), False: Counter()}
    for row in pairs.groupBy("random", "pair").count().collect():
        seen[row["random"]][row["pair"]] = row["count"]

    singles = {random: Counter({c: 1 for c in ALPHABET}) for random in seen}
    befores = {random: Counter() for random in seen}
    for random, pairs in seen.items():
        for pair, count in pairs.items():
            singles[random][pair[1]] += count
            befores[random][pair[0]] += count

    def chance(random: bool, first: str, second: str) -> float:
        anywhere = singles[random][second] / singles[random].total()
        return (seen[random][first + second] + len(ALPHABET) * anywhere) / (befores[random][first] + len(ALPHABET))

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in ALPHABET for b in ALPHABET]


def log_odds(token: Column, model: list[float]) -> Column:
    """The sum of the model's ratios over a token of ``ALPHABET`` characters."""
    ratios = F.expr(f"array({','.join(f'{x:.6f}D' for x in model)})")
    numbers = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))

    def add(so_far: Column, number: Column) -> Column:
        ratio = F.element_at(ratios, (so_far["last"] - 1) * len(ALPHABET) + number)
        return F.struct(number.alias("last"), (so_far["total"] + F.when(so_far["last"] > 0, ratio).otherwise(0.0)).alias("total"))

    return F.aggregate(numbers, start, add, lambda x: x["total"])


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """``docs`` with ``secrets``: start, number of the kind, end and kind of each, by start and then by kind.

    Positions count code points, and ends are exclusive.  Matches of one kind
    don't overlap.  The kind ``random`` comes last and leaves out tokens that
    lie within what a pattern has found; one that reaches beyond it stays.
    Null and empty texts have none.  A column named ``secrets`` is replaced,
    all other columns stay.
    """
    docs = docs.drop("secrets")
    clean, known, tokens = (unused_name(docs, name) for name in ("clean_text", "known_secrets", "random_tokens"))
    text = F.translate(F.coalesce("text", F.lit("")), "\u0001\u0002\u0003", "\u0004\u0004\u0004")
    found = docs.withColumn(clean, text)
    kinds = [_of_kind(F.col(clean), number, kind) for number, kind in enumerate(PATTERNS)]

    def is_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (log_odds(token, model) >= LEAST_LOG_ODDS)

    found = found.withColumn(known, F.concat(*kinds)).withColumn(tokens, _matches(F.col(clean), TOKEN, is_random))

    def new(token: Column) -> Column:
        return ~F.exists(known, lambda x: (x["start"] <= token["start"]) & (token["end"] <= x["end"]))

    random = F.transform(F.filter(tokens, new), lambda x: _secret(x, len(PATTERNS), "random"))
    return found.withColumn("secrets", F.array_sort(F.concat(known, random))).drop(clean, known, tokens)


def _of_kind(text: Column, number: int, kind: str) -> Column:
    pattern, least = PATTERNS[kind]
    return F.transform(_matches(text, pattern, lambda value: F.length(value) >= least), lambda x: _secret(x, number, kind))


def _secret(match: Column, number: int, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(number).alias("number"), match["end"].alias("end"), F.lit(kind).alias("kind"))


def redact(found: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``found`` with every secret in ``text`` replaced by ``mask``, and without ``secrets``.

    Secrets that overlap are masked as one.
    """
    spans = unused_name(found, "masked_spans")
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def merge(so_far: Column, secret: Column) -> Column:
        last = F.element_at(so_far, -1)
        span = F.struct(secret["start"].alias("start"), secret["end"].alias("end"))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], secret["end"]).alias("end"))
        apart = (F.size(so_far) == 0) | (secret["start"] >= F.try_element_at(so_far, F.lit(-1))["end"])
        return F.when(apart, F.concat(so_far, F.array(span))).otherwise(F.concat(F.slice(so_far, 1, F.size(so_far) - 1), F.array(longer)))

    merged = found.withColumn(spans, F.aggregate("secrets", none, merge))

    def before(span: Column, number: Column) -> Column:
        """What stands between the span before and this one."""
        end = F.coalesce(F.get(spans, number - 1)["end"], F.lit(0))
        return F.col("text").substr(end + 1, span["start"] - end)

    rest = F.col("text").substr(F.element_at(spans, -1)["end"] + 1, F.length("text"))
    masked = F.concat(F.array_join(F.concat(F.transform(spans, before), F.array(F.lit(""))), mask), rest)
    return merged.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))).drop(spans, "secrets")


def secret_digests(found: DataFrame) -> DataFrame:
    """Per document the count of each known kind, a digest of their spans, and all spans as ``kind:start:end``."""

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", *map(of, PATTERNS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
