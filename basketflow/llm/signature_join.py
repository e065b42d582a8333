"""Documents that share most of their word n-grams, by a join of signature trees.

A text's set holds its distinct shingles of ``SHINGLE_WORDS`` words (A-Z in lower
case; a shorter text is one shingle, a text without words has none).  Two texts are
linked if their sets' intersection is at least ``PERCENT`` % of their union.  The
result names each document's group: what chains of links connect.

*Cells.*  Equal sets are joined first; only one document of each goes on.  A set is
cut by hash into a few more pieces than linked sets of its size can have
differences, so linked sets have a piece in common.  Sets connected by common pieces
form a cell, and every link lies within a cell.

*Trees.*  A cell's sets are the leaves of a tree.  Each node holds the union of its
sets' bitmaps and their range of sizes, which bound the overlap that any set below it
can have with any set below another node.  Pairs of nodes are followed downwards from
the root while that bound allows a link; pairs of sets that remain are compared
exactly, unless links found before already connect them.

*Large cells* are dealt into blocks of bounded size.  Each block is joined by itself,
then one set of each block's largest group joins with those of the other blocks.  Only
sets outside the cell's largest group then meet all blocks.  So a cell of mostly
similar texts costs one pass, whatever its size.

Null texts count like empty ones: no shingles, linked with nothing.  Rows that repeat
an id count as one document: each is returned, with the group that any of them reaches.
Ids are whole numbers; rows without one get the smallest id of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from basketflow.functions.joins import broadcast_if_small
from basketflow.llm.batches import WordHashes, mixed, runs, slices
from basketflow.llm.components import connected_components
from basketflow.sources.warehouse import materialize

SHINGLE_WORDS = 3
PERCENT = 90
BLOCK_SHINGLES = 2_000_000    # of the sets that one task joins at a time
HEADS = 1024                  # blocks whose first sets one task compares
FANOUT = 16
MOST_BITS = 1 << 17           # of a set's bitmap


def shingle_set(text: str | None, hashes: WordHashes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    tokens = (text or "").encode().lower().split()  # on bytes: only A-Z change, only ASCII blanks split
    if len(tokens) < words:
        return np.array([xxh64_intdigest(b" ".join(tokens), 1)] if tokens else [], np.uint64)
    codes = hashes.codes(tokens)
    count = len(tokens) - words + 1
    found = codes[:count]
    for k in range(1, words):
        found = mixed(found) + codes[k:k + count]
    return np.unique(mixed(found))


def _classes(size: int, percent: int) -> list[tuple[int, int]]:
    """(first size, last size) of each size class in which a set of this size may meet a partner."""
    low, found = 1, []
    while low * percent <= size * 100:
        after = max(low + 1, low * 100**3 // percent**3)
        if size < after:
            found.append((low, after - 1))
        low = after
    return found


def pieces(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Numbers of which two linked, different sets have at least one in common."""
    found = []
    for low, high in _classes(len(shingles), percent):
        differences = (100 - percent) * 2 * high // (100 + percent)  # at most, between linked sets
        if not differences:
            continue
        parts = differences + 2
        for seed in range(16):
            own = mixed(shingles ^ np.uint64(seed * 2 + 1))
            part = ((own >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            total = np.zeros(parts, np.uint64)
            np.add.at(total, part, own)
            filled = np.bincount(part, minlength=parts) > 0
            name = mixed(total + mixed(np.arange(1, parts + 1, dtype=np.uint64))) + np.uint64(low * 16 + seed)
            # Linked sets agree in two parts or more.  With fewer empty ones, one that both fill is among
            # them; otherwise both go on to the next seed.
            enough = parts - filled.sum() < 2
            found.append(mixed(name[filled] if enough or seed < 15 else name))
            if enough:
                break
    return np.unique(np.concatenate(found)).view(np.int64) if found else np.array([], np.int64)


class SignatureTree:
    """Bitmaps and size ranges of sets, level by level; ``levels[0]`` holds the sets themselves."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        width = min(MOST_BITS, max(64, 1 << int(4 * sizes.max() - 1).bit_length()))
        bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, s in zip(bits, sets):
            at = s % np.uint64(width)
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)  # shingles that share a bit
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(bits) > 1:
            starts = np.arange(0, len(bits), FANOUT)
            below = self.levels[-1]
            bits = np.bitwise_or.reduceat(below[0], starts, axis=0)
            self.levels.append((bits, np.minimum.reduceat(below[1], starts), np.maximum.reduceat(below[2], starts),
                                np.maximum.reduceat(below[3], starts)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether some set below node ``a[i]`` may be linked with one below ``b[i]``."""
        bits, least, most, hidden = self.levels[level]
        possible = np.zeros(len(a), bool)
        step = max(1, (1 << 22) // bits.shape[1])
        for k in range(0, len(a), step):
            x, y = a[k:k + step], b[k:k + step]
            overlap = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[x], hidden[y])
            overlap = np.minimum(overlap, np.minimum(most[x], most[y]))
            possible[k:k + step] = ((100 + percent) * overlap >= percent * (least[x] + least[y])) & (
                100 * most[x] >= percent * least[y]) & (100 * most[y] >= percent * least[x])
        return possible

    def leaf_pairs(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of nodes just above the sets, from both sides downwards, that may hold a link."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            keep = self.may_link(level, a, b, percent)
            a, b = a[keep], b[keep]
            if level > 1:
                below = len(self.levels[level - 1][1])
                step = np.arange(FANOUT)
                a, b = (np.repeat(a * FANOUT, FANOUT**2) + np.tile(np.repeat(step, FANOUT), len(a)),
                        np.repeat(b * FANOUT, FANOUT**2) + np.tile(np.tile(step, FANOUT), len(b)))
                inside = (a <= b) & (b < below)
                a, b = a[inside], b[inside]
        order = np.lexsort((b, a, a != b))  # within nodes first: they connect most
        yield from zip(a[order].tolist(), b[order].tolist())


def tree_links(sets: list[np.ndarray], groups: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Places of linked sets, enough to connect all that links connect; ``groups`` says what is connected already."""
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    group, tree, links = np.unique(groups[order], return_inverse=True)[1], SignatureTree(sets), []
    for a, b in tree.leaf_pairs(percent):
        left, right = np.arange(a * FANOUT, min((a + 1) * FANOUT, len(sets))), np.arange(
            b * FANOUT, min((b + 1) * FANOUT, len(sets)))
        if (group[left] == group[left[0]]).all() and (group[right] == group[left[0]]).all():
            continue
        x, y = np.repeat(left, len(right)), np.tile(right, len(left))
        open_pairs = (x < y) & (group[x] != group[y])
        x, y = x[open_pairs], y[open_pairs]
        likely = tree.may_link(0, x, y, percent)
        for i, j in zip(x[likely].tolist(), y[likely].tolist()):
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                links.append((order[i], order[j]))
                group[group == group[j]] = group[i]
    return links


def piece_links(reps: DataFrame) -> DataFrame:
    """(a, b) links that connect all ids with a piece in common; ``reps`` holds (id, pieces)."""

    def chained(piece: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece begins, and for each row the first id of its piece."""
        begins = np.r_[True, piece[1:] != piece[:-1]]
        return begins, node[np.maximum.accumulate(np.where(begins, np.arange(len(piece)), 0))]

    def result(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.unique(np.column_stack([a, b])[a != b], axis=0)
        return pairs[:, 0], pairs[:, 1]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per piece and batch, so that frequent pieces are few when they are shuffled."""
        for batch in batches:
            lists = batch.column(1)
            piece = lists.flatten().to_numpy()
            node = np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())
            order = np.lexsort((node, piece))
            piece, node = piece[order], node[order]
            if len(piece):
                begins, first = chained(piece, node)
                a, b = result(first, node)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[piece[begins], np.zeros(len(a), np.int64)]), pa.array(np.r_[node[begins], a]),
                     pa.array(np.r_[node[begins], b])], ["piece", "a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_piece, last_first = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            if len(batch):
                piece = np.r_[last_piece, batch.column(0).to_numpy()]
                node = np.r_[last_first, batch.column(1).to_numpy()]
                _, first = chained(piece, node)
                a, b = result(first, node)
                last_piece, last_first = piece[-1:], first[-1:]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    combined = materialize(reps.select("id", "pieces").mapInArrow(combine, "piece long, a long, b long"),
                           reps.sparkSession, "pieces")
    across = combined.where("a = b").select("piece", "a").repartition("piece").sortWithinPartitions(
        "piece", "a").mapInArrow(link, "a long, b long")
    return across.union(combined.where("a <> b").select("a", "b"))


def _join_blocks(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) links within each (cell, block) of ``members``, which holds (cell, block, id, group)."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for block in runs(batches, 2):
            ids, groups = block.column(2).to_numpy(), block.column(3).to_numpy()
            sets = [shingle_set(t.as_py(), hashes, words) for t in block.column(4)]
            filled = [i for i, s in enumerate(sets) if len(s)]
            links = tree_links([sets[i] for i in filled], groups[filled], percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[filled[link[k]]] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    rows = members.join(docs, "id").select("cell", "block", "id", "group", "text")
    found = rows.repartition("cell", "block").sortWithinPartitions("cell", "block").mapInArrow(join, "a long, b long")
    return materialize(found, docs.sparkSession, "set-links")


def _rooted(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with ``group``: the smallest id that links reach."""
    roots = connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("_root"))
    return nodes.join(roots, "id", "left").withColumn("group", F.coalesce("_root", "id")).drop("_root")


def set_links(reps: DataFrame, docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT,
              block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(a, b) links that connect all ids of linked sets.

    ``reps`` holds (id, n_shingles, pieces) of different sets, ``docs`` (id, text).
    """
    spark = reps.sparkSession
    cells = connected_components(piece_links(reps))
    cells = cells.union(cells.select("root", "root").distinct()).toDF("id", "cell")
    cells = materialize(cells.join(reps.select("id", "n_shingles"), "id"), spark, "cells")
    large = materialize(cells.groupBy("cell").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks")).where("blocks > 1"), spark, "large-cells")
    blocked = cells.join(broadcast_if_small(large), "cell", "left").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))))
    links = _join_blocks(blocked.select("cell", "block", "id", F.col("id").alias("group")), docs, words, percent)
    if large.isEmpty():
        return links
    # One set of each block's largest group stands for it among the other blocks.
    parts = materialize(_rooted(blocked.where("blocks > 1").select("id", "cell", "block", "blocks"), links),
                        spark, "large-cell-groups")
    heads = parts.groupBy("cell", "blocks", "block", "group").count().groupBy("cell", "blocks", "block").agg(
        F.max_by("group", F.struct("count", "group")).alias("id"))
    heads = heads.select("cell", F.pmod(F.xxhash64("id"), F.ceil(F.col("blocks") / HEADS)).alias("block"), "id",
                         F.col("id").alias("group"))
    links = links.union(_join_blocks(heads, docs, words, percent))
    parts = materialize(_rooted(parts.drop("group"), links), spark, "large-cell-groups")
    main = parts.groupBy("cell", "group").count().groupBy("cell").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"))
    apart = parts.join(broadcast_if_small(main), "cell").where("group <> main").drop("main", "blocks")
    # Sets outside the largest group, in blocks of their own, meet every block of their cell.
    shares = apart.groupBy("cell").agg(F.count(F.lit(1)).alias("apart"))
    shares = parts.groupBy("cell", "blocks").agg(F.count(F.lit(1)).alias("all")).join(shares, "cell").select(
        "cell", "blocks", F.ceil(F.col("apart") * F.col("blocks") / F.col("all")).alias("lots"))
    shares = broadcast_if_small(materialize(shares, spark, "lots"))
    lot, zero = F.pmod(F.xxhash64("id", F.lit(1)), F.col("lots")), F.lit(0).cast("long")
    moving = apart.join(shares, "cell").select("cell", "id", "group", F.explode(F.transform(
        F.sequence(zero, F.col("blocks") - 1), lambda block: lot * F.col("blocks") + block)).alias("block"))
    standing = parts.drop("blocks").join(shares, "cell").select("cell", "id", "group", F.explode(F.transform(
        F.sequence(zero, F.col("lots") - 1), lambda lot: lot * F.col("blocks") + F.col("block"))).alias("block"))
    meeting = moving.union(standing).distinct().select("cell", "block", "id", "group")
    return links.union(_join_blocks(meeting, docs, words, percent))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                   percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(id, ``n_shingles``, ``component_id``) for every row of ``docs``."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sets = [shingle_set(t.as_py(), hashes, words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([pieces(s, percent) for s in sets], pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "pieces"])

    measured = materialize(docs.mapInArrow(measure, "id long, n_shingles long, digest binary, pieces array<long>"),
                           spark, "shingle-sets")
    reps = materialize(measured.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("pieces").alias("pieces")),
        spark, "distinct-sets")
    named = reps.where("id is not null")
    links = set_links(named, docs, words, percent, block_shingles)
    rows = materialize(measured.select("id", "n_shingles", "digest").join(
        reps.select("digest", F.col("id").alias("rep")), "digest", "left").drop("digest"), spark, "set-names")
    several = rows.groupBy("id").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).where("least <> most")
    links = links.union(rows.join(several, "id").select("rep", "least"))  # an id with several texts connects them
    rooted = _rooted(named.select("id").distinct(), links).withColumnRenamed("id", "rep")
    return rows.join(rooted, "rep", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("group", "id").alias("component_id"))
