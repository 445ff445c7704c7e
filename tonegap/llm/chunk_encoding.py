"""Tokenizer ids of whole texts with reuse of chunks that documents share, and the way back to text.

A rolling hash over the characters cuts texts into chunks where its value says
so, and passages that documents share are cut alike wherever they stand.  Each
chunk is encoded once and its ids are kept.  Where two chunks meet, the cut may
run through a word, so the words around the join are encoded again, from the
last word edge before it to the first one after it.  No token crosses a word
edge, so from there on the ids agree with those of either chunk.  A chunk
without such an edge widens the stretch to the next chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonegap.llm.tokenizing import WordEncoder, byte_alphabet, word_encoder

_WORD_EDGE = re.compile(r"(?<=\S)(?=[ \n])")


def chunk_edges(text: str, bits: int = 9) -> list[int]:
    """Positions that cut ``text`` into chunks of about ``2**bits`` characters, set by 32 characters before each."""
    rolling = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") * np.uint32(0x9E3779B1)
    rolling ^= rolling >> np.uint32(15)
    for step in (1, 2, 4, 8, 16):
        shifted = rolling[:-step] << np.uint32(step)
        rolling[step:] += shifted
    cuts = np.flatnonzero(rolling >> np.uint32(32 - bits) == 0) + 1
    return [0, *cuts[cuts < len(text)].tolist(), len(text)]


#: About what Python takes for a known word, and for a known chunk besides its characters and ids.
_WORD_BYTES, _CHUNK_BYTES = 240, 500


class ChunkEncoder:
    """Encodes texts chunk by chunk.

    Known words and chunks have one bound together, ``most_bytes``.  When a
    text has taken them beyond it, all are forgotten.
    """

    def __init__(self, words: WordEncoder, most_bytes: int = 100_000_000):
        self._words = words
        self._most = most_bytes
        self._chunks: dict[str, tuple[str, bytes, str] | None] = {}
        self._held = 0

    def _make_room(self) -> None:
        if self._held + _WORD_BYTES * len(self._words) > self._most:
            self._chunks.clear()
            self._words.forget()
            self._held = 0

    def _encode_chunk(self, chunk: str) -> tuple[str, bytes, str] | None:
        """The text before the first word edge, the ids from there to the last edge, and the text after it."""
        first = _WORD_EDGE.search(chunk)
        if not first:
            return None
        start = first.start()
        last = max(chunk.rfind(" "), chunk.rfind("\n"))
        while last > start and chunk[last - 1].isspace():
            last -= 1
        return chunk[:start], self._words.encode(chunk[start:last]), chunk[last:]

    def encode(self, text: str) -> bytes:
        self._make_room()
        ids, join = [], ""
        edges = chunk_edges(text)
        for start, stop in zip(edges, edges[1:], strict=False):
            chunk = text[start:stop]
            if chunk not in self._chunks:
                self._chunks[chunk] = self._encode_chunk(chunk)
                self._held += _CHUNK_BYTES + 4 * len(chunk)
            if known := self._chunks[chunk]:
                head, inner, tail = known
                ids += [self._words.encode(join + head), inner]
                join = tail
            else:
                join += chunk
        ids.append(self._words.encode(join))
        return b"".join(ids)


@lru_cache(maxsize=2)
def _chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    return ChunkEncoder(word_encoder(tokenizer_file))


@lru_cache(maxsize=2)
def _bytes_of_ids(tokenizer_file: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    tokenizer, alphabet = word_encoder(tokenizer_file).tokenizer, byte_alphabet()
    size = tokenizer.get_vocab_size()
    return [bytes(alphabet[c] for c in tokenizer.id_to_token(i) or "") for i in range(size)]


def decoded(ids: bytes, known: list[bytes]) -> str:
    """The text of 32-bit ids; broken characters become U+FFFD."""
    return b"".join(map(known.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the ids of each row's whole ``text`` in ``ids`` in its place; null texts count as empty."""
    schema = T.StructType([*docs.drop("text", "ids").schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _chunk_encoder(tokenizer_file)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:-1]), lists], schema.names)

    return docs.select(*schema.names[:-1], "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for in ``decoded``; broken characters become U+FFFD."""
    schema = _with_column(encoded, "decoded", T.StringType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _bytes_of_ids(tokenizer_file)
        for batch in batches:
            texts = [
                decoded(ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes(), known) if ids.is_valid else None
                for ids in batch.column("ids")
            ]
            columns = [batch.column(c) for c in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], schema.names)

    return encoded.select(*schema.names[:-1]).mapInArrow(decode, schema)


def encode_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of its ids and digests of the ids and of the text decoded from them.

    Null texts count as empty.  Encoding and decoding are one Python step, so
    a core keeps a single worker and ids never leave it.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _chunk_encoder(tokenizer_file), _bytes_of_ids(tokenizer_file)
        for batch in batches:
            sizes, of_ids, of_texts = [], [], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                sizes.append(len(ids) // 4)
                of_ids.append(sha256(",".join(map(str, np.frombuffer(ids, "<u4").tolist())).encode()).hexdigest())
                of_texts.append(sha256(decoded(ids, known).encode()).hexdigest())
            columns = [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)
