"""Item-item neighbour models: co-purchase similarity and the top-K list per product.

sim(i, j) = sum over clients c of a(i, c) * a(j, c) for a weighting ``a`` of
the purchase matrix.  There are as many terms as the sum of squared client
degrees, far too many to shuffle.  So products are hashed into blocks, and every
pair of blocks, a tile, gets all weights of its products: it has the whole sum of
each of its pairs, and only the K best of each product leave it.  What is shuffled
is the matrix, once per block.  A tile works through its products a few at a time;
clients who bought much of a block take part as one dense matrix product.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.ranking import top_n
from basketflow.operators.factors import top_cells
from basketflow.sources.warehouse import materialize

DEFAULT_K = 20
BLOCK_WEIGHTS = 4_000_000   # weights in one block of products, about: a task holds two blocks
BLOCKS = 12                 # that smaller matrices are cut into, to have work for many tasks
LEAST_WEIGHTS = 50_000      # in one of these
LIST_WEIGHTS = 50_000       # that travel together
TERMS = 2_000_000           # products of weights, or sums, in memory at once
DENSE_SHARE = 8             # a client with over 1 / 8 of a block's products is dense

Weights = tuple[np.ndarray, np.ndarray, np.ndarray]     # clients, products, weights


def _strips(cost: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that cost about ``most`` together, one row at least."""
    total, start = np.r_[0, np.cumsum(cost)], 0
    while start < len(cost):
        end = max(start + 1, int(np.searchsorted(total, total[start] + most, "right")) - 1)
        yield start, end
        start = end


def _similar(own: Weights, others: Weights, k: int | None) -> Iterator[pd.DataFrame]:
    """For each product of ``own`` its similarity to those of ``others``: the ``k`` greatest, or all that aren't 0."""
    order = np.lexsort((others[1], others[0]))
    clients, first, degree = np.unique(others[0][order], return_index=True, return_counts=True)
    neighbours, column = np.unique(others[1][order], return_inverse=True)
    weight = others[2][order]
    dense = np.flatnonzero(degree * DENSE_SHARE > len(neighbours))
    dense_row = np.full(len(clients), -1)
    dense_row[dense] = np.arange(len(dense))
    dense_weights = np.zeros((len(dense), len(neighbours)))
    row = np.repeat(dense_row, degree)
    np.add.at(dense_weights, (row[row >= 0], column[row >= 0]), weight[row >= 0])

    order = np.lexsort((own[0], own[1]))
    at = np.minimum(np.searchsorted(clients, own[0][order]), len(clients) - 1)
    order, at = (x[clients[at] == own[0][order]] for x in (order, at))
    products, start, n = np.unique(own[1][order], return_index=True, return_counts=True)
    product, own_weight = np.repeat(np.arange(len(products)), n), own[2][order]
    length = np.where(dense_row[at] >= 0, 0, degree[at])
    ends = np.r_[start, len(order)]
    for low, high in _strips(np.bincount(product, length, len(products)) + len(neighbours), TERMS):
        part = slice(ends[low], ends[high])
        place, row, times, lengths = at[part], product[part] - low, own_weight[part], length[part]
        term = np.arange(lengths.sum()) + np.repeat(first[place] - np.cumsum(lengths) + lengths, lengths)
        sums = np.bincount(np.repeat(row * len(neighbours), lengths) + column[term], np.repeat(times, lengths) * weight[term],
                           (high - low) * len(neighbours)).reshape(high - low, -1)
        if len(dense):
            mine = np.zeros((high - low, len(dense)))
            shared = dense_row[place] >= 0
            np.add.at(mine, (row[shared], dense_row[place[shared]]), times[shared])
            sums = sums + mine @ dense_weights
        if k is None:
            rows, cols = np.nonzero(sums)
        else:
            rows, cols = top_cells(np.where(sums == 0, -np.inf, np.round(sums, 9)), neighbours, np.full(high - low, k))
        yield pd.DataFrame({"product_id": products[low + rows], "neighbor_id": neighbours[cols], "sim": sums[rows, cols]})


def pair_similarity(weights: DataFrame, block: int = BLOCK_WEIGHTS, k: int | None = None) -> DataFrame:
    """(product_id, neighbor_id, sim) for every pair of products whose similarity isn't 0.

    With ``k``, pairs that are not among a product's ``k`` best may be missing."""
    spark = weights.sparkSession
    weights = materialize(weights.select("client_id", "product_id", F.col("weight").cast("double")).dropna(), spark, "weights")
    n = weights.count()
    blocks = max(1, -(-n // block), min(BLOCKS, n // LEAST_WEIGHTS))
    lists = weights.groupBy(
        F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int").alias("block"),
        F.pmod(F.xxhash64("client_id"), F.lit(n // blocks // LIST_WEIGHTS + 1)).alias("list")).agg(
        F.sort_array(F.collect_list(F.struct("client_id", "product_id", "weight"))).alias("w"))
    lists = lists.select("block", *[F.col("w")[c].alias(c) for c in ("client_id", "product_id", "weight")])
    lists = materialize(lists, spark, "weight-blocks")
    low, high = F.least("block", "other"), F.greatest("block", "other")
    tiles = lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("tile", (high * (high + 1) / 2 + low).cast("int"))

    def similar(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = defaultdict(list)
        for part in parts:
            for row in part.itertuples(index=False):
                held[row.block, row.other].append((row.client_id, row.product_id, row.weight))
        sides = {pair: tuple(map(np.concatenate, zip(*lists))) for pair, lists in sorted(held.items())}
        for block, other in sides:
            if (other, block) in sides:
                yield from _similar(sides[block, other], sides[other, block], k)

    return tiles.repartitionById(blocks * (blocks + 1) // 2, F.col("tile")).select(
        "block", "other", "client_id", "product_id", "weight").mapInPandas(similar, "product_id long, neighbor_id long, sim double")


def top_neighbors(sim: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The K most similar products per product (itself allowed), compared after
    rounding to 9 decimals, ties to the lower id; zero similarities dropped."""
    ranked = top_n(sim.where(F.col("sim") != 0), ["product_id"],
                   [F.round("sim", 9).desc(), F.col("neighbor_id").asc()], k)
    return ranked.select("product_id", "neighbor_id", F.col("rank").cast("int"), "sim")


def neighbors(weights: DataFrame, k: int = DEFAULT_K, block: int = BLOCK_WEIGHTS) -> DataFrame:
    """Neighbour table (product_id, neighbor_id, rank, sim) of a weighted matrix."""
    return top_neighbors(pair_similarity(weights, block, k), k)


def similar_from_neighbors(nb: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Ten most similar other products from a neighbour table: ranks 1..n+1, the
    product itself removed, the first n kept and renumbered, with names."""
    others = nb.where((F.col("rank") <= n + 1) & (F.col("neighbor_id") != F.col("product_id")))
    ranked = top_n(others, ["product_id"], [F.col("rank").asc()], n, rank_col="_r")
    names = products.select(F.col("id").alias("similar_id"), "name")
    return (ranked.select("product_id", F.col("_r").cast("int").alias("rank"),
                          F.col("neighbor_id").alias("similar_id"),
                          F.round("sim", 4).alias("score"))
            .join(names, "similar_id", "left")
            .select("product_id", "rank", "similar_id", "name", "score"))


# Tiles are worked through in Python workers, which may lack this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reference SQL (DuckDB); {weights} yields (client_id, product_id, weight).
NEIGHBORS_SQL = """
WITH w AS ({weights}),
     s AS (SELECT a.product_id, b.product_id AS neighbor_id, sum(a.weight * b.weight) AS sim
           FROM w a JOIN w b ON a.client_id = b.client_id GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_id
                                        ORDER BY round(sim, 9) DESC, neighbor_id) AS rank
           FROM s WHERE sim <> 0)
SELECT product_id, neighbor_id, rank::INTEGER AS rank, sim FROM r WHERE rank <= 20
"""

SIMILAR_FROM_NEIGHBORS_SQL = """
WITH nb AS ({neighbors}),
     o AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY rank) AS r
           FROM nb WHERE rank <= 11 AND neighbor_id <> product_id)
SELECT o.product_id, o.r::INTEGER AS rank, o.neighbor_id AS similar_id, p.name,
       round(o.sim, 4) AS score
FROM o LEFT JOIN products p ON p.id = o.neighbor_id WHERE o.r <= 10
"""
