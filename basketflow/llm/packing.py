"""Packing of tokenised texts into as few fixed-length sequences as possible.

Only lengths matter for a packing, and there are at most ``capacity`` different
ones.  So the sequences are planned on the driver from a histogram of lengths,
whose size doesn't depend on the number of texts, as *patterns*: which lengths go
together, and how often.  Spark numbers the pieces of each length and looks up
the sequence and offset of each number.

The plan starts with the dominance reduction of Martello and Toth: from the
longest piece down, a piece and up to two others are fixed for good where no other
filling of the rest could be better.  What remains is packed best-fit, longest first.

Null texts count like empty ones: each is one piece that holds only the end
token.  Rows that repeat are packed as often as they occur.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.ranking import running_positions
from basketflow.llm.bpe import TextEncoder
from basketflow.sources.warehouse import materialize

CAPACITY = 4096
END_ID = 1
TREE_CHARS = 65_536    # texts up to this length are encoded by cached words, which is quickest

Pattern = tuple[tuple[int, ...], int]  # lengths in one sequence, number of such sequences


def dominating_set(counts: np.ndarray, length: int, capacity: int) -> tuple[int, ...] | None:
    """Pieces to put with one of ``length`` such that no other filling of that sequence
    can be better; None if that isn't certain.

    Another filling is no better if its pieces can trade places with those of the
    set, each with one at least as long, or all with a single one.
    """
    rest = capacity - length
    left = counts[:rest + 1].copy()
    if length <= rest:
        left[length] -= 1
    fitting = np.flatnonzero(left[1:]) + 1
    if not len(fitting):
        return ()
    longest = int(fitting[-1])
    smallest = np.repeat(fitting[:3], np.minimum(left[fitting[:3]], 3))[:3]
    if longest == rest or len(smallest) < 2 or smallest[:2].sum() > rest:
        return (longest,)
    if len(smallest) == 3 and smallest.sum() <= rest:
        return None  # three more pieces fit, so there are too many fillings to compare
    at = np.searchsorted(fitting, rest - fitting, side="right") - 1  # the longest that fits beside each
    at -= (at == np.arange(len(fitting))) & (left[fitting] == 1)
    short, long = fitting[at >= 0], fitting[at[at >= 0]]
    if (short + long).max() <= longest:
        return (longest,)
    beside = int(at[-1])
    if beside >= 0 and short[short <= long].max() <= fitting[beside]:
        return longest, int(fitting[beside])
    return None


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Fix dominating sets of one to three pieces and take them out of ``counts`` (pieces per length)."""
    fixed: list[Pattern] = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            others = dominating_set(counts, length, capacity)
            if others is None:
                break
            pieces = Counter((length, *others))
            times = min(int(counts[x]) // n for x, n in pieces.items())
            fixed.append((tuple(sorted(pieces.elements(), reverse=True)), times))
            for x, n in pieces.items():
                counts[x] -= n * times
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit, longest first, for all pieces of a length at once."""
    rooms: list[int] = []                      # sorted free room of the open sequences
    by_room: dict[int, list[Pattern]] = {}

    def put(lengths: tuple[int, ...], times: int, room: int) -> None:
        if room not in by_room:
            insort(rooms, room)
        by_room.setdefault(room, []).append((lengths, times))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                lengths, times = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            else:
                room, lengths, times = capacity, (), left
            each = min(room // length, left)   # the fullest sequence stays the best fit until it is full
            used = min(times, left // each)
            put(lengths + (length,) * each, used, room - each * length)
            if lengths and times > used:
                put(lengths, times - used, room)
            left -= used * each
    return [pattern for room in rooms for pattern in by_room[room]]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that hold every piece of ``counts``."""
    left = counts.copy()
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first number, pieces in each sequence, first sequence, offset), sorted."""
    rows, numbered, sequence = [], {}, 0
    for lengths, times in patterns:
        offset = 0
        for length, run in groupby(lengths):
            each = len(list(run))
            first = numbered.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            numbered[length] = first + each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Texts as ids with an end token, cut only where longer than ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file, TREE_CHARS)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for key, text in zip(*[c.to_pylist() for c in batch.columns]):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                [id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer_file, capacity, id_col, text_col), spark, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length at most
        counts[length] = n
    places = _places(plan_sequences(counts, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        width = int(counts.max()) + 1
        at = np.searchsorted(places[:, 0] * width + places[:, 1], length * width + number, side="right") - 1
        _, first, each, sequence, offset = places[at].T
        nth = number - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
            ["sequence_id", "offset"])

    numbered = running_positions(pieces, spark, ["length"], [id_col, "piece"], label="numbered-pieces")
    return numbered.withColumn("_place", place("length", "_before")).select(
        id_col, "piece", "start", "length", "ids_crc32", "_place.*")
