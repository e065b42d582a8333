"""Rows of one key from sorted Arrow batches, and 64-bit numbers for words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

HELD_WORDS = 400_000    # distinct words that a task remembers before it starts afresh


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that long texts take little memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """One table for each run of rows whose first ``keys`` columns (whole numbers) are equal."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        key = np.column_stack([c.to_numpy() for c in batch.columns[:keys]])
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            own = tuple(key[start].tolist())
            if held and own != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = own
    if held:
        yield pa.Table.from_batches(held)


_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number as another one, so that sums of them don't depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * _FACTOR
    return (x ^ (x >> np.uint64(29))) * _FACTOR


class WordHashes(dict):
    """64-bit hash of each word, as bytes, looked up once per word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxh64_intdigest(word)
        return code

    def codes(self, words: list[bytes]) -> np.ndarray:
        if len(self) > HELD_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
