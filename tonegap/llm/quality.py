"""Quality scores of documents: logistic regression on hashed word n-grams.

A document's features are its words and their shapes, alone and in pairs,
hashed to a fixed number of weights.  A shape keeps a word's case, digits and
punctuation but not its letters, so that junk is known by its form even where
its words are new.  A pair of equal words has a hash of its own.

The weights are learnt from a bounded sample of labelled documents with
follow-the-regularised-leader updates, which keep most of them at zero, and
every text is then scored in one pass as a sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHTS = 1 << 18
#: Most labelled documents to learn from, chosen by a hash of their ids.
SAMPLE_ROWS = 5_000
PASSES = 2
_LOWER, _UPPER, _DIGITS = (re.compile(p) for p in (r"[^\W\d_A-Z]+", r"[A-Z]+", r"\d+"))
_MOST_WORDS = 500_000


class _WordHashes(dict):
    """A word's own hash in the high 32 bits, that of its shape in the low ones."""

    def __missing__(self, word: str) -> int:
        shape = _DIGITS.sub("0", _UPPER.sub("A", _LOWER.sub("a", word)))[:16]
        self[word] = found = zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(shape.encode())
        return found


_HASHES = _WordHashes()


def features(text: str) -> np.ndarray:
    """Weight numbers of the text's n-grams, as often as they occur; number 0 is in every text."""
    if len(_HASHES) > _MOST_WORDS:
        _HASHES.clear()
    words = text.split()
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    own, shape = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
    same = own[1:] == own[:-1]
    pairs = np.where(same, np.uint64(1), own[:-1] * np.uint64(0x9E3779B1) + own[1:])
    shapes = shape[:-1] * np.uint64(0x85EBCA6B) + shape[1:] + np.uint64(2)
    mixed = np.concatenate([own, shape + np.uint64(3), pairs, shapes]) * np.uint64(0x9E3779B97F4A7C15)
    return np.append((mixed >> np.uint64(46)).astype(np.int64), 0)


def _probability(weights: np.ndarray, numbers: np.ndarray) -> float:
    """Every n-gram adds its weight by its share of the text; the common weight 0 counts in full."""
    total = weights[0] + weights[numbers[:-1]].sum() / max(len(numbers) - 1, 1)
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def learn_weights(
    texts: list[str], labels: list[int], rate: float = 5.0, l1: float = 1e-4, l2: float = 1e-3
) -> np.ndarray:
    """Weights after ``PASSES`` rounds of follow-the-regularised-leader updates over the texts in their order."""
    sums, squares, weights = np.zeros(WEIGHTS), np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for _ in range(PASSES):
        for text, label in zip(texts, labels, strict=True):
            numbers = features(text)
            error = _probability(weights, numbers) - label
            own, counts = np.unique(numbers[:-1], return_counts=True)
            own, shares = np.append(own, 0), np.append(counts / max(len(numbers) - 1, 1), 1.0)
            slopes = error * shares
            grown = squares[own] + slopes**2
            sums[own] += slopes - (np.sqrt(grown) - np.sqrt(squares[own])) / rate * weights[own]
            squares[own] = grown
            pull = np.sign(sums[own]) * l1 - sums[own]
            weights[own] = np.where(np.abs(sums[own]) <= l1, 0, pull / ((0.1 + np.sqrt(grown)) / rate + l2))
    return weights


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learnt from the texts of ``docs`` that ``labels`` gives a ``quality`` of 0 or 1.

    At most ``sample_rows`` labels are used, so one task holds their texts;
    the weights, of fixed size, come back to the Spark driver.  Without
    labelled texts all weights are zero, and every score is one half.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(sample_rows)
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        rows.sort(key=lambda row: zlib.crc32(str(row[0]).encode()))
        weights = learn_weights([text or "" for _, text, _ in rows], [quality for *_, quality in rows])
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()])], ["weights"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1)
    found = sample.mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], "<f4") if found else np.zeros(WEIGHTS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of each whole ``text``; null texts count as empty."""
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_probability(weights, features(text.as_py() or "")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return docs.mapInArrow(score, schema)
