"""Move documents between shards with the fewest bytes moved.

``plan_transfers`` solves a minimum-cost flow from the sizes of the old shards to
the capacities of the new ones: bytes that stay are free, bytes that move cost
one each (or what a cost table says).  The plan has one entry per pair of shards,
so the driver can hold it whatever the data's size.

Documents are then cut along a key whose upper bits come from the text and lower
bits from the id: equal texts lie together and stay together unless a cut goes
through them.  Only a few cut points are collected; every document finds its new
shard by comparing its key with them, and the shards that gain or lose documents
are rewritten.

Null texts have no bytes and are placed like others.  Rows that repeat are kept.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.ranking import running_positions
from basketflow.sources.warehouse import materialize, scratch_path

ROW_BYTES = 8           # of a document beside its text
FILE_BYTES = 32 << 20   # of text in each written file, about


def plan_transfers(sizes: list[int], capacities: list[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes from each old to each new shard, at the least cost in sum.

    Successive shortest paths over the residual network of old and new shards.
    """
    n, m = len(sizes), len(capacities)
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards can't hold all bytes")
    cost = 1.0 - np.eye(n, m) if cost is None else np.asarray(cost, float)
    flow = np.zeros((n, m), np.int64)
    supply, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    while supply.any():
        to_old, to_new = np.where(supply > 0, 0.0, np.inf), np.full(m, np.inf)
        from_old, from_new = np.zeros(m, int), np.full(n, -1)
        while True:  # shortest distances, forward over any arc and back over used ones
            reach = to_old[:, None] + cost
            closer = reach.min(axis=0) < to_new - 1e-9
            from_old[closer], to_new[closer] = reach.argmin(axis=0)[closer], reach.min(axis=0)[closer]
            undo = np.where(flow > 0, to_new[None, :] - cost, np.inf)
            nearer = undo.min(axis=1) < to_old - 1e-9
            if not closer.any() and not nearer.any():
                break
            from_new[nearer], to_old[nearer] = undo.argmin(axis=1)[nearer], undo.min(axis=1)[nearer]
        end = j = int(np.where(room > 0, to_new, np.inf).argmin())
        path = []
        while True:
            i = int(from_old[j])
            path.append((i, j, 1))
            if from_new[i] < 0:
                break
            j = int(from_new[i])
            path.append((i, j, -1))
        amount = min([supply[i], room[end], *(flow[a, b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] += way * amount
        supply[i] -= amount
        room[end] -= amount
    return flow


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def order_key(text: Column, key: Column) -> Column:
    """44 bits of the text's hash, then 20 bits of the id's."""
    low = (1 << 20) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit(low)))


def new_shards(docs: DataFrame, old_shard: Column, n_old: int, n_new: int, id_col: str = "doc_id",
               text_col: str = "text") -> tuple[Column, set[int]]:
    """The new shard of a document as an expression, and the shards that it changes.

    All new shards get the same capacity, give or take one byte.
    """
    spark = docs.sparkSession
    key = order_key(F.col(text_col), F.col(id_col))
    light = materialize(docs.select(old_shard.alias("old"), key.alias("key"), text_size(F.col(text_col)).alias("size"))
                        .groupBy("old", "key").agg(F.sum("size").alias("size")), spark, "document-sizes")
    sizes = [0] * n_old
    for old, size in light.groupBy("old").agg(F.sum("size")).collect():  # one row per old shard
        sizes[old] = size
    flow = plan_transfers(sizes, [(sum(sizes) + j) // n_new for j in range(n_new)])
    # What stays comes first, then what each new shard takes.
    parts = [(i, j, int(flow[i, j])) for i in range(n_old) for j in sorted(range(n_new), key=lambda j: (j != i, j))
             if flow[i, j]]
    starts, begun = [], dict.fromkeys(range(n_old), 0)
    for i, j, amount in parts:
        starts.append((i, j, begun[i]))
        begun[i] += amount
    placed = running_positions(light, spark, ["old"], ["key"], weight="size", label="document-order")
    middle = F.col("_before") + F.col("size") / 2
    part = reduce(lambda rest, s: F.when((F.col("old") == s[1][0]) & (middle >= s[1][2]), s[0]).otherwise(rest),
                  enumerate(starts), F.lit(None).cast("int"))
    cuts = placed.select(part.alias("part"), "key").groupBy("part").agg(F.min("key").alias("key")).collect()
    first_key = {row["part"]: row["key"] for row in cuts}
    shard = F.lit(0)
    for p, (i, j, _) in enumerate(starts):
        if p in first_key:
            shard = F.when((old_shard == i) & (key >= F.lit(first_key[p])), j).otherwise(shard)
    moved = flow.copy()
    moved[np.arange(min(n_old, n_new)), np.arange(min(n_old, n_new))] = 0
    return shard, set(np.flatnonzero(moved.sum(axis=0)).tolist()) | set(np.flatnonzero(moved.sum(axis=1)).tolist())


def reshard(docs: DataFrame, old_shard: Column, n_old: int, n_new: int, id_col: str = "doc_id",
            text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Rewrite the shards that change below ``folder``; returns all rows with their ``shard``.

    Files lie in ``shard=<number>`` folders and hold all columns of ``docs``; a column
    named ``shard`` is replaced.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "shards")
    shard, changed = new_shards(docs, old_shard, n_old, n_new, id_col, text_col)
    dealt = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"], shard.alias("shard"))
    total = docs.agg(F.coalesce(F.sum(text_size(F.col(text_col))), F.lit(0))).first()[0]
    files = max(1, -(-total // (n_new * FILE_BYTES)))
    file = F.pmod(F.xxhash64(id_col), F.lit(files))
    (dealt.where(F.col("shard").isin(changed)).repartition(n_new * files, "shard", file)
     .write.partitionBy("shard").parquet(folder))
    rewritten = spark.read.schema(dealt.schema).parquet(folder)
    return rewritten.union(dealt.where(~F.col("shard").isin(changed)))


def shard_contents(shards: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size, checksum and ``slot`` of every row: its number within its shard, from 0."""
    rows = materialize(shards.select(
        id_col, text_size(F.col(text_col)).alias("size"),
        F.crc32(F.coalesce(text_col, F.lit("")).cast("binary")).alias("text_crc32"), "shard",
        F.monotonically_increasing_id().alias("place")), shards.sparkSession, "shard-contents")
    numbered = running_positions(rows, shards.sparkSession, ["shard"], ["place"], label="shard-slots")
    return numbered.select(id_col, "size", "text_crc32", "shard", F.col("_before").alias("slot"))
