"""Exact tokenizer ids at corpus speed: each distinct word is merged once per worker.

A tokenizer here first splits text into words, and no word runs from a visible
character into white space.  A text may therefore be cut before a blank or a
newline that follows a visible character, and the ids of the pieces joined are
the ids of the text.  Words repeat, so most pieces are found in a dictionary.

Words new to the dictionary are merged by ``tiktoken`` from the vocabulary of
the tokenizer file, which takes half the time of ``tokenizers``; words with a
special token or characters outside the Latin blocks go to ``tokenizers``.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

_BLANK_AFTER_BLANK = re.compile(r"\s[ \n]")
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_MARK = "\0"
_AFTER_LATIN = "ɐ"

#: The split patterns of the two kinds of tokenizer file.
_BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOWER_CASE_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def cut_words(text: str) -> list[str]:
    """``text`` cut before each blank or newline that follows a visible character."""
    if _MARK in text or _BLANK_AFTER_BLANK.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split(_MARK)


class _Words(dict):
    """Ids of known words as little-endian 32-bit bytes; an unknown word is encoded on first use."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        model = json.loads(self.tokenizer.to_str())
        self._specials = [t["content"] for t in model["added_tokens"]]
        self.ends_words = model["model"]["end_of_word_suffix"]
        alphabet = byte_alphabet()
        ranks = {}
        for token, number in model["model"]["vocab"].items():
            if token in self._specials:
                continue
            ends = bool(self.ends_words) and token.endswith(self.ends_words)
            letters = token.removesuffix(self.ends_words) if ends else token
            ranks[bytes(alphabet[c] for c in letters) + b"\0" * ends] = number
        pattern = r"[^\x00]*\x00" if self.ends_words else _BYTE_LEVEL_WORDS
        self._merge = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if not word:
            ids = []
        elif max(word) >= _AFTER_LATIN or _MARK in word or any(s in word for s in self._specials):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif self.ends_words:
            pieces = _LOWER_CASE_WORDS.findall(unicodedata.normalize("NFC", word).lower())
            ids = self._merge.encode_ordinary("".join(piece + _MARK for piece in pieces))
        else:
            ids = self._merge.encode_ordinary(word)
        self[word] = found = array("I", ids).tobytes()
        return found


class WordEncoder:
    """The ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives, as little-endian 32-bit bytes.

    The dictionary of known words is emptied after the text that fills it to
    ``most_words``, so a worker's memory stays bounded.
    """

    def __init__(self, tokenizer_file: str, most_words: int = 800_000):
        self._words = _Words(tokenizer_file)
        self._most_words = most_words

    @property
    def tokenizer(self) -> Tokenizer:
        return self._words.tokenizer

    def __len__(self) -> int:
        """How many words are known."""
        return len(self._words)

    def forget(self) -> None:
        self._words.clear()

    def encode(self, text: str) -> bytes:
        if len(self._words) > self._most_words:
            self._words.clear()
        if self._words.ends_words:  # such a tokenizer drops white space
            words = text.replace("\n", " ").split(" ")
        else:
            words = cut_words(text)
        return b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=4)
def word_encoder(tokenizer_file: str, most_words: int = 800_000) -> WordEncoder:
    """One encoder per file and Python worker; its dictionary serves all tasks of the worker."""
    return WordEncoder(tokenizer_file, most_words)
