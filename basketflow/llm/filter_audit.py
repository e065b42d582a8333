"""What each of several filters removes, in every order they could be applied in.

``removals`` takes rows (part, id, fails, marks) and returns, for each part, filter and
set of filters applied before, how many documents the filter still removes.
``order_report`` turns these into one row per part, order and step.

Documents are range-partitioned by part and id.  A task keeps a sorted list of failing
ids for each filter and block of ids, merges the lists of every set of filters, and
takes what a further filter's list holds beyond them.  Merges and differences walk
through ranges of ids and skip ahead in doubling steps where a list has nothing to
add.  Blocks of ids don't overlap, so their sizes are summed.

Rows that repeat an id within a part count as one document, which fails what any of them
fails.  Rows without an id can't be listed and are counted nowhere.  A null part is "".
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.joins import broadcast_if_small
from basketflow.sources.warehouse import materialize

BLOCK_ROWS = 1_000_000    # ids whose lists a task holds at a time
RANGE = 4096              # ids that are merged at once

TEXT_FILTERS = "ABCD"     # short, repetitive, upper case, symbols
FEWEST_WORDS = 200
LEAST_DISTINCT = 50       # percent of words
MOST_UPPER = 3            # percent of characters
SYMBOLS = b"#$%&*|"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))


def gallop(ids: np.ndarray, start: int, bound: int) -> int:
    """First place from ``start`` on whose id is above ``bound``."""
    step = 1
    while start + step <= len(ids) and ids[start + step - 1] <= bound:
        start += step
        step *= 2
    return start + int(np.searchsorted(ids[start:start + step], bound, side="right"))


def union(lists: list[np.ndarray]) -> np.ndarray:
    """All ids of several sorted lists, each once."""
    merged, open_lists = [], [(ids, 0) for ids in lists if len(ids)]
    while len(open_lists) > 1:
        open_lists.sort(key=lambda x: x[0][x[1]])
        (first, at), (second, other) = open_lists[:2]
        if first[min(at + RANGE, len(first)) - 1] < second[other]:
            ends = [gallop(first, at, second[other] - 1)]  # nothing to merge before the next list begins
        else:
            bound = min(ids[min(k + RANGE, len(ids)) - 1] for ids, k in open_lists)
            ends = [gallop(ids, k, bound) for ids, k in open_lists]
        taken = [ids[k:end] for (ids, k), end in zip(open_lists, ends)]
        merged.append(taken[0] if len(taken) == 1 else np.unique(np.concatenate(taken)))
        ends += [k for _, k in open_lists[len(ends):]]
        open_lists = [(ids, end) for (ids, _), end in zip(open_lists, ends) if end < len(ids)]
    return np.concatenate([np.array([], np.int64), *merged, *(ids[k:] for ids, k in open_lists)])


def difference(ids: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Ids of one sorted list that another doesn't hold."""
    left, place = [np.array([], np.int64)], 0
    for at in range(0, len(ids), RANGE):
        some = ids[at:at + RANGE]
        place = gallop(taken, place, some[0] - 1)
        end = gallop(taken, place, some[-1])
        if end > place:
            near = taken[place:end]
            some = some[near[np.minimum(np.searchsorted(near, some), len(near) - 1)] != some]
            place = end
        left.append(some)
    return np.concatenate(left)


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(part, id, fails) for every row: bit k of ``fails`` is set if the text fails filter k.

    The filters of ``TEXT_FILTERS`` come first, then one for texts that are
    identical to that of a smaller id.  Null texts count like empty ones.
    """

    @F.arrow_udf("struct<fails: int, digest: binary>")
    def judge(texts: pa.Array) -> pa.Array:
        fails, digests = [], []
        for text in texts:
            text = text.as_py() or ""
            raw = text.encode()
            words = raw.split()
            failing = (len(words) < FEWEST_WORDS,
                       100 * len(set(words)) < LEAST_DISTINCT * len(words),
                       100 * (len(raw) - len(raw.translate(None, _UPPER))) > MOST_UPPER * len(text),
                       len(raw.translate(None, SYMBOLS)) < len(raw))
            fails.append(sum(fail << k for k, fail in enumerate(failing)))
            digests.append(blake2b(raw, digest_size=16).digest())
        return pa.StructArray.from_arrays([pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], ["fails", "digest"])

    rows = materialize(docs.where(F.col(id_col).isNotNull()).select(
        F.coalesce(part_col, F.lit("")).alias("part"), F.col(id_col).cast("long").alias("id"),
        judge(F.col(text_col)).alias("judged")).select("part", "id", "judged.*"), docs.sparkSession, "judged-texts")
    copied = rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copied = materialize(copied.drop("last"), docs.sparkSession, "copied-texts")
    is_copy = F.coalesce(F.col("id") > F.col("first"), F.lit(False)).cast("int")
    return rows.join(broadcast_if_small(copied), "digest", "left").select(
        "part", "id", F.col("fails").bitwiseOR(F.shiftleft(is_copy, len(TEXT_FILTERS))).alias("fails"))


def removals(flags: DataFrame, filters: int, marks: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(part, before, filter, documents, removed, marked) over (part, id, fails, marks).

    ``before`` has a bit for each filter applied before; ``marked`` counts the removed
    documents with each of the ``marks``.
    """
    settings = [(before, k) for before in range(1 << filters) for k in range(filters) if not before >> k & 1]

    def sizes(part: str, ids: np.ndarray, fails: np.ndarray, own_marks: np.ndarray) -> pa.RecordBatch:
        begins = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        ids, fails = ids[begins], np.bitwise_or.reduceat(fails, begins)
        own_marks = np.bitwise_or.reduceat(own_marks, begins)
        failing = [ids[fails >> k & 1 > 0] for k in range(filters)]
        unmarked = [ids[own_marks >> m & 1 == 0] for m in range(marks)]
        merged = [union([failing[k] for k in range(filters) if before >> k & 1]) for before in range(1 << filters)]
        removed = [difference(failing[k], merged[before]) for before, k in settings]
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(settings)), pa.array([b for b, _ in settings], pa.int32()),
             pa.array([k for _, k in settings], pa.int32()), pa.array([len(ids)] * len(settings), pa.int64()),
             pa.array([len(r) for r in removed], pa.int64()),
             pa.array([[len(difference(r, u)) for u in unmarked] for r in removed], pa.list_(pa.int64()))],
            ["part", "before", "filter", "documents", "removed", "marked"])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                if sum(map(len, held)) < block_rows:
                    continue
            if not sum(map(len, held)):
                continue
            block = pa.Table.from_batches(held).combine_chunks()
            part = block["part"].combine_chunks().dictionary_encode()
            code, ids = part.indices.to_numpy(), block["id"].to_numpy()
            end = len(block)
            if batch is not None:  # rows with the last id may go on in the next batch
                end -= int(np.argmax(np.r_[((code != code[-1]) | (ids != ids[-1]))[::-1], True]))
            held = block.slice(end).to_batches()
            fails, own_marks = block["fails"].to_numpy(), block["marks"].to_numpy()
            cuts = [0, *(np.flatnonzero(code[1:end] != code[:end - 1]) + 1).tolist(), end] if end else [0]
            for a, b in zip(cuts, cuts[1:]):
                yield sizes(part.dictionary[int(code[a])].as_py(), ids[a:b], fails[a:b], own_marks[a:b])

    found = flags.select("part", "id", "fails", "marks").repartitionByRange("part", "id").sortWithinPartitions(
        "part", "id").mapInArrow(audit, "part string, before int, filter int, documents long, removed long, marked array<long>")
    return found.groupBy("part", "before", "filter").agg(
        F.sum("documents").alias("documents"), F.sum("removed").alias("removed"),
        F.array(*[F.sum(F.col("marked")[m]) for m in range(marks)]).cast("array<long>").alias("marked"))


def order_report(removed: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``kept`` and ``removed`` say what the step leaves and takes, ``redundant`` what
    would fail its filter but is gone already, ``unique_fails`` what no other filter
    would remove, ``shapley`` the filter's removals summed over all orders.
    """
    steps = [("".join(order), step + 1, sum(1 << names.index(f) for f in order[:step]), names.index(order[step]))
             for order in permutations(names) for step in range(len(names))]
    orders = removed.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    same_filter = Window.partitionBy("part", "filter")
    return removed.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.max("removed").over(same_filter) - F.col("removed")).alias("redundant"),  # most when it comes first
        F.min("removed").over(same_filter).alias("unique_fails"), "marked",          # fewest when it comes last
        F.sum("removed").over(same_filter).alias("shapley"))


def with_marks(failures: DataFrame, labels: DataFrame, id_col: str, marks: list[Column]) -> DataFrame:
    """``failures`` with ``marks``: bit m is set if the m-th condition holds for a row of ``labels`` with that id."""
    bits = sum((F.max(F.coalesce(m, F.lit(False)).cast("int")) * (1 << k) for k, m in enumerate(marks)), F.lit(0))
    marked = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(bits.cast("int").alias("marks"))
    return failures.join(marked, "id", "left").select("part", "id", "fails", F.coalesce("marks", F.lit(0)).alias("marks"))
