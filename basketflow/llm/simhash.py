"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A text's fingerprint holds one bit for each of the 64 bits of its shingles'
hashes: 1 if more than half of the hashes have it set.  Two texts are linked if
their fingerprints differ in at most ``radius`` bits; groups are what links
connect.

Distinct fingerprints are dealt into *shards*: the 64 bits are cut into
``BLOCKS`` blocks, and a fingerprint goes to one shard for each choice of
``radius`` blocks to ignore, named by the bits that remain.  Two linked
fingerprints agree in all but at most ``radius`` blocks, so they share a shard,
and a shard can't hold more fingerprints than its ignored bits can tell apart.
Each shard builds a BK-tree (children keyed by their Hamming distance to the
parent), follows only edges within the radius, and returns the links of a
spanning forest, never all pairs.  The trees are built where the shuffle puts
their shard: they grow with the data, so they aren't broadcast.

Null texts count like empty ones: no shingles, fingerprint zero, linked like any
other.  Rows that repeat are kept, each with its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketflow.llm.components import connected_components
from basketflow.sources.warehouse import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BLOCKS = 8


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each whole text."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return compute(text)


class BKTree:
    """Numbers under Hamming distance; each child hangs at its distance to the parent."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """Add a value that the tree doesn't hold yet; returns its place."""
        place = len(self.values)
        node = 0
        while self.values:
            distance = (self.values[node] ^ value).bit_count()
            below = self.children[node].setdefault(distance, place)
            if below == place:
                break
            node = below
        self.values.append(value)
        self.children.append({})
        return place

    def within(self, value: int, radius: int) -> list[int]:
        """Places of all values at most ``radius`` bits away."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            edges = self.children[node]
            open_nodes += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within the radius: fewer than there are values."""
    tree, parent, links = BKTree(), [], []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        near = tree.within(value, radius)
        place = tree.add(value)
        parent.append(place)
        for other in {root(x) for x in near}:
            parent[other] = place
            links.append((value, tree.values[other]))
    return links


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b) links among distinct fingerprints, enough to connect each group."""
    width = 64 // BLOCKS
    masks = []
    for ignored in combinations(range(BLOCKS), radius):
        mask = (1 << 64) - 1
        for block in ignored:
            mask &= ~(((1 << width) - 1) << (block * width))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("shard", "m"))
    keyed = keyed.select("shard", F.col("fp").bitwiseAND(F.col("m")).alias("bits"), "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)  # rows of a shard that the next batch may continue
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
            new_shard = (rest[1:, :2] != rest[:-1, :2]).any(axis=1)
            bounds = np.r_[0, np.flatnonzero(new_shard) + 1, len(rest)]
            if batch is not None:
                bounds = bounds[:-1]
            several = np.flatnonzero(np.diff(bounds) > 1)
            links = [x for i in several
                     for x in shard_links(rest[bounds[i]:bounds[i + 1], 2].tolist(), radius)]
            rest = rest[bounds[-1]:]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (keyed.repartition("shard", "bits").sortWithinPartitions("shard", "bits")
            .mapInArrow(link, "a long, b long"))


def grouped_fingerprints(prints: DataFrame, id_col: str, radius: int = RADIUS) -> DataFrame:
    """(fp, component_id) for each fingerprint of ``prints`` (id, fp): the smallest id its links reach."""
    first = prints.groupBy("fp").agg(F.min(id_col).alias("first"))
    roots = connected_components(fingerprint_links(prints.select("fp").distinct(), radius))
    rooted = first.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(least, "root").select("fp", "component_id")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fp`` and ``component_id``."""
    prints = materialize(docs.select(id_col, fingerprint(F.col(text_col), shingle_words).alias("fp")),
                         docs.sparkSession, "fingerprints")
    return prints.join(grouped_fingerprints(prints, id_col, radius), "fp").select(id_col, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group, that with the smallest id, with its columns as they came."""
    rows = materialize(docs.select(
        F.struct("*").alias("doc"), fingerprint(F.col(text_col), shingle_words).alias("fp"),
        F.monotonically_increasing_id().alias("row")), docs.sparkSession, "fingerprinted")
    prints = rows.select(F.col("doc")[id_col].alias("id"), "fp", "row")
    kept = prints.join(grouped_fingerprints(prints, "id", radius), "fp").groupBy("component_id").agg(
        F.min(F.struct("id", "row"))["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
