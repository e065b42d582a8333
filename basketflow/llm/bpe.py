"""Byte-pair encoding and decoding of whole texts with a given tokenizer file.

``token_ids`` and ``decoded_text`` are column functions: they work inside any
``select`` and keep rows, order and other columns as they are.

*Short texts.*  The tokenizer's split step cuts a text into words and runs of
punctuation that are merged each on its own, so every distinct word is encoded
once per task and looked up afterwards.  Texts with characters whose lower
case or class depends on context go through the tokenizer whole.

*Long texts* (over ``leaf_chars``) are encoded as a tree: leaves of equal length are encoded in one
parallel batch, then neighbours are concatenated.  A leaf's ids are wrong only
near a cut, so the text around the cut is encoded again in a window that grows
until its first and last tokens repeat what both sides already hold.

Null texts encode like empty ones (no ids); null id lists decode to "".
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

LEAF_CHARS = 32_768        # longer texts are encoded in leaves of this length
CACHED_WORDS = 800_000     # distinct words remembered by a task before it starts afresh
LONGEST_CACHED = 64        # characters of a word that is remembered
AGREE = 3                  # equal tokens that end a window on each side

# Separators that only some libraries count as white space, and characters
# whose lower case or class may depend on context or on the Unicode version.
_UNUSUAL = re.compile(r"[^\x00-\x1b\x20-\u036f\u2000-\u20cf]")


class TextEncoder:
    """Ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_file: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        self.split = self._split_pattern(tokenizer_file)
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def _split_pattern(tokenizer_file: str):
        """The tokenizer's own split pattern, if its other steps are those that ``encode`` repeats."""
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in split] == ["Split", "ByteLevel"]:
            return regex.compile(split[0]["pattern"]["Regex"])
        return None

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if len(text) > self.leaf_chars:
            return self.encode_tree(text).tobytes()
        if (not self.split or "<|" in text or _UNUSUAL.search(text)  # "<|" starts a special token
                or not is_normalized("NFC", text)):
            return array("I", self._whole(text)).tobytes()
        if len(self.words) > CACHED_WORDS:
            self.words, self.pieces = {}, {}
        words, known = text.lower().split(), self.words
        if max(map(len, words), default=0) > LONGEST_CACHED:
            return array("I", self._whole(text)).tobytes()
        for word in set(words).difference(known):
            if word.isalpha():
                known[word] = self._piece(word)
            elif word[:-1].isalpha():
                known[word] = self._piece(word[:-1]) + self._piece(word[-1])
            else:
                known[word] = b"".join(map(self._piece, self.split.findall(word)))
        return b"".join(map(known.__getitem__, words))

    def _piece(self, piece: str) -> bytes:
        """Ids of a run of letters or of punctuation, or of one digit."""
        ids = self.pieces.get(piece)
        if ids is None:
            symbols = piece if piece.isascii() else self.byte_level.pre_tokenize_str(piece)[0][0]
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()
            self.pieces[piece] = ids
        return ids

    def encode_tree(self, text: str) -> np.ndarray:
        """Encode leaves in parallel, then join neighbours until one list of tokens is left."""
        starts = range(0, len(text), self.leaf_chars)
        leaves = self.tokenizer.encode_batch([text[s:s + self.leaf_chars] for s in starts],
                                             add_special_tokens=False)
        level = [(s, min(s + self.leaf_chars, len(text)), _tokens(e, s)) for s, e in zip(starts, leaves)]
        while len(level) > 1:
            level = [self._join(text, *level[i:i + 2]) if i + 1 < len(level) else level[i]
                     for i in range(0, len(level), 2)]
        return level[0][2][:, 0].astype(np.uint32)

    def _join(self, text: str, left, right):
        """Concatenate two neighbours: rows of (id, start, end) over ``text``."""
        (begin, _, a), (_, finish, b) = left, right
        reach = 4 * AGREE
        while True:
            i, j = max(0, len(a) - reach), min(len(b), reach)
            start = int(a[i, 1]) if i else begin
            end = int(b[j - 1, 2]) if j < len(b) else finish
            window = _tokens(self.tokenizer.encode(text[start:end], add_special_tokens=False), start)
            starts_alike = i == 0 or np.array_equal(window[:AGREE], a[i:i + AGREE])
            met = (len(window), len(b)) if j == len(b) else _meeting(window, b[:j])
            if starts_alike and met:
                return begin, finish, np.concatenate([a[:i], window[:met[0]], b[met[1]:]])
            reach *= 2


def _tokens(encoding, shift: int) -> np.ndarray:
    spans = np.array(encoding.offsets, np.int64).reshape(-1, 2) + shift
    return np.column_stack([np.array(encoding.ids, np.int64), spans])


def _meeting(window: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """Where the window and the right side hold the same run of tokens, clear of the window's end."""
    at = {tuple(row): k for k, row in enumerate(b.tolist())}
    rows = [at.get(tuple(row), -1) for row in window.tolist()]
    for k in range(len(rows) - AGREE, 0, -1):
        run = rows[k - 1:k - 1 + AGREE]
        if run[0] >= 0 and run == list(range(run[0], run[0] + AGREE)) and k - 1 + AGREE < len(rows):
            return k, run[0] + 1
    return None


def token_ids(text: Column, tokenizer_file: str, leaf_chars: int = LEAF_CHARS) -> Column:
    """Ids of each text as an array of ints."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer_file, leaf_chars)
        for texts in batches:
            found = [encoder.encode(t) for t in texts.to_pylist()]
            ends = np.cumsum([0] + [len(x) // 4 for x in found])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(found), np.int32)))

    return encode(text)


class TextDecoder:
    """Texts of lists of ids, special tokens included, as ``Tokenizer.decode`` gives them."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    def decode(self, ids: list[int]) -> str:
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, ids))  # without a decoder step the tokens are joined by spaces


def decoded_text(ids: Column, tokenizer_file: str) -> Column:
    """Text of each list of ids."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = TextDecoder(tokenizer_file)
        for lists in batches:
            yield pa.array([decoder.decode(row.as_py() or []) for row in lists], pa.string())

    return decode(ids)
