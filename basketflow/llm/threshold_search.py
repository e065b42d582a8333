"""Exact top-k search by inner product with Fagin's threshold algorithm.

Rows are packed into blocks.  Within a block each dimension has a list of its
rows sorted by value.  A query walks all lists from their best end at once and
scores every row that it meets.  No unseen row can score more than the query
against the values at the current depth, so the walk ends once the k-th best
score is above that bound; a row that ties with it is still met.

Query blocks meet row blocks; each meeting returns at most k rows per query, and
the best k of those are kept.  Nothing is broadcast, and no task holds more than
one block of either kind.

Vectors that are null, empty or hold null or non-finite components take no part,
and only vectors of equal length are compared.  Rows that repeat an id count once,
with the smallest of their vectors.  A row isn't its own answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.ranking import top_n
from basketflow.sources.warehouse import materialize

BLOCK_ROWS = 8_192
BLOCK_QUERIES = 512
FIRST_DEPTH = 512  # rows of each list that are read before the first look at the bound
PACKED = "size int, ids binary, vectors binary"


class SortedLists:
    """A block's rows (vectors of whole numbers) and their order in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(self.vectors.T, self.rising, axis=1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, ties to smaller ids."""
        n, dims = len(self.ids), np.flatnonzero(query)
        weights, down = query[dims], query[dims] > 0
        seen = np.zeros(n, bool)
        scores = np.full(n, -np.inf)
        start, depth = 0, FIRST_DEPTH if len(dims) else n
        while True:
            depth = min(depth, n)
            if len(dims):
                met = np.concatenate([self.rising[dims[down], n - depth:n - start].ravel(),
                                      self.rising[dims[~down], start:depth].ravel()])
            else:
                met = np.arange(n)
            fresh = np.zeros(n, bool)
            fresh[met] = True
            fresh &= ~seen
            seen |= fresh
            scores[fresh] = self.vectors[fresh] @ query
            scores[self.ids == query_id] = -np.inf
            if depth == n or seen.all():
                break
            bound = weights @ np.where(down, self.values[dims, n - depth], self.values[dims, depth - 1])
            if n > k and np.partition(scores, n - k)[n - k] > bound:
                break
            start, depth = depth, 2 * depth
        least = max(np.partition(scores, n - k)[n - k], np.finfo(float).min) if n > k else np.finfo(float).min
        order = np.flatnonzero(scores >= least)  # rows are in order of their ids
        order = order[np.argsort(-scores[order], kind="stable")[:k]]
        return self.ids[order], scores[order]


def _packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of at most ``block_rows`` rows of equal vector length, as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, list[float]]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(size))
            return pa.RecordBatch.from_pylist([{
                "size": size, "ids": np.array(ids, np.int64).tobytes(), "vectors": np.array(vectors).tobytes()}],
                pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

        for batch in batches:
            for key, vector in zip(*[c.to_pylist() for c in batch.columns]):
                waiting.setdefault(len(vector), []).append((key, vector))
                if len(waiting[len(vector)]) == block_rows:
                    yield block(len(vector))
        for size in list(waiting):
            yield block(size)

    return rows.mapInArrow(pack, PACKED)


def top_k(rows: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str) -> DataFrame:
    """(query_id, rank, id, score) of each query's k best other rows.

    ``vector_col`` holds whole numbers as doubles; scores are exact below 2**53.
    """
    spark = rows.sparkSession
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("q")).where(
        F.col("id").isNotNull() & (F.size(vector_col) > 0) & usable).groupBy("id", "q").agg(F.min("vector").alias("vector"))
    clean = materialize(clean, spark, "vectors")
    n, n_queries = clean.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    table = materialize(_packed(clean.select("id", "vector").repartition(blocks, "id"), BLOCK_ROWS)
                        .withColumn("block", F.monotonically_increasing_id()), spark, "vector-blocks")
    queries = materialize(_packed(clean.where("q").select("id", "vector").repartition(query_blocks, "id"), BLOCK_QUERIES),
                          spark, "query-blocks")
    names = table.select("block", "size")
    wanted = queries.select("size", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")).join(names, "size")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = lists = None
        for batch in batches:
            for row in range(batch.num_rows):
                size, block, ids, vectors, q_ids, q_vectors = (c[row].as_py() for c in batch.columns)
                if block != held:
                    held, lists = block, SortedLists(np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, size))
                found = [(q, *lists.best(q, v, k)) for q, v in zip(
                    np.frombuffer(q_ids, np.int64).tolist(), np.frombuffer(q_vectors).reshape(-1, size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[2] for f in found]).astype(np.int64))], ["query_id", "id", "score"])

    pairs = table.join(wanted, ["size", "block"]).select("size", "block", "ids", "vectors", "q_ids", "q_vectors")
    spread = pairs.repartition(blocks * query_blocks if blocks * query_blocks < 10_000 else 10_000,
                               "block", F.xxhash64("q_ids"))
    best = spread.mapInArrow(meet, "query_id long, id long, score long")
    return top_n(best, ["query_id"], [F.desc("score"), F.col("id")], k).select("query_id", "rank", "id", "score")
