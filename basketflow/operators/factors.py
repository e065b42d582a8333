"""Factor models of the purchase matrix and their blocked top-n scoring.

Training: implicit-feedback ALS (Hu, Koren and Volinsky 2008) is Spark ML's
``ALS(implicitPrefs=True)``; BPR and logistic MF live in ``sgd_factors``.
Spark ALS needs int ids, so dense codes map real ids in and out.

Scoring answers "the best products for every client" over all client-product
pairs without materialising them.  A catalogue of few measured bytes is sent to
every task, sorted by falling vector length, and the clients stream past it in
batches: a product's score is at most the two vectors' lengths multiplied, plus
biases, so a client is done once no later product can reach its last place.
Client vectors are shuffled once and no ranking follows.

A larger catalogue is hashed into blocks, as are the clients, and every (client
block, product block) pair is one unit of work.  Each product block is copied for
every group of client blocks, so a small number of product blocks still gives many
join keys.  Only k rows per client and product block leave a unit, and the final
top-n per client is a window with a partial limit before its shuffle.
"""

from __future__ import annotations

import sys
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.joins import BROADCAST_BYTES, measured_bytes
from basketflow.functions.ranking import dense_codes, top_n

ALS_PARAMS = {"rank": 50, "regParam": 0.01, "maxIter": 20, "alpha": 1.0, "seed": 42}
CLIENT_BLOCK = 1024
PRODUCT_BLOCK = 4096
SEARCH_BLOCK = 512      # products that a client meets before it is asked whether it is done
GROUPED_BLOCKS = 16     # client blocks that meet one copy of a product block
MAX_TASKS = 4096        # of one scoring job

FACTOR_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.DoubleType()),
])


def coded_matrix(pos: DataFrame, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(coded ratings, client codes, product codes) of a positive matrix."""
    cc = dense_codes(pos, spark, "client_id", "user", label="als-client-codes")
    pc = dense_codes(pos, spark, "product_id", "item", label="als-product-codes")
    coded = (pos.join(cc, "client_id").join(pc, "product_id")
             .select("user", "item", F.col("rating").cast("float").alias("rating")))
    return coded, cc, pc


def train_als(pos: DataFrame, spark: SparkSession, **overrides) -> DataFrame:
    """Implicit ALS on the positive matrix; returns factor rows (entity, id, factors, bias).

    Spark's implicit model uses confidence 1 + alpha * r and scales the
    regulariser by each row's rating count (Hu et al. 2008 as implemented in
    Spark).  Bias is 0 for this model.
    """
    return train_als_with_maps(pos, spark, **overrides)[0]


def train_als_with_maps(pos: DataFrame, spark: SparkSession,
                        **overrides) -> tuple[DataFrame, DataFrame, DataFrame]:
    """ALS factor rows plus the client and product id maps (id -> int code) used
    to train it."""
    params = {**ALS_PARAMS, **overrides}
    coded, cc, pc = coded_matrix(pos, spark)
    als = ALS(rank=params["rank"], maxIter=params["maxIter"], regParam=params["regParam"],
              alpha=params["alpha"], seed=params["seed"], implicitPrefs=True,
              userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop",
              checkpointInterval=5, intermediateStorageLevel="MEMORY_AND_DISK")
    model = als.fit(coded)
    users = (model.userFactors.join(cc, model.userFactors.id == cc.user)
             .select(F.lit("client").alias("entity"), F.col("client_id").alias("id"),
                     F.col("features").alias("factors"), F.lit(0.0).alias("bias")))
    items = (model.itemFactors.join(pc, model.itemFactors.id == pc.item)
             .select(F.lit("product").alias("entity"), F.col("product_id").alias("id"),
                     F.col("features").alias("factors"), F.lit(0.0).alias("bias")))
    return users.unionByName(items), cc, pc


# -- blocked scoring -------------------------------------------------------------

_SCORE_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _stack(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def top_cells(scores: np.ndarray, pids: np.ndarray, ks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, columns) of each row's k best finite scores, ties to the lower product id.

    ``pids`` are the columns' ids, or every cell's.
    """
    pids = np.broadcast_to(pids, scores.shape)
    n = scores.shape[1]
    most = int(min(ks.max(initial=0), n))
    if most <= 0:
        return np.empty(0, int), np.empty(0, int)
    least = np.partition(scores, n - most, axis=1)[:, n - most]
    rows, cols = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
    order = np.lexsort((pids[rows, cols], -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = place < ks[rows]
    return rows[kept], cols[kept]


@dataclass
class Catalogue:
    """Products by falling vector length."""

    ids: np.ndarray
    vectors: np.ndarray
    biases: np.ndarray

    def __post_init__(self):
        lengths = np.linalg.norm(self.vectors, axis=1) if len(self.ids) else np.zeros(0)
        order = np.lexsort((self.ids, -lengths))
        self.ids, self.vectors, self.biases = self.ids[order], self.vectors[order], self.biases[order]
        self.lengths = lengths[order]
        self.best_bias = np.maximum.accumulate(self.biases[::-1])[::-1]  # of a product and all after it
        self.by_id = np.argsort(self.ids)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Places of the products with these ids; unknown ids are left out."""
        if not len(self.ids):
            return np.zeros(0, int)
        found = self.by_id[np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)]
        return found[self.ids[found] == ids]

    def best(self, vectors: np.ndarray, biases: np.ndarray, ks: np.ndarray, known: list[np.ndarray],
             block: int = SEARCH_BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """(row, rank, product id, score) of each row's ``ks`` best products without its ``known`` ones,
        and how many pairs were scored."""
        ks = np.minimum(ks, len(self.ids))
        width = int(ks.max(initial=0))
        scores, ids = np.full((len(ks), width), -np.inf), np.zeros((len(ks), width), np.int64)
        places = [self.places(k) for k in known]
        known_row = np.repeat(np.arange(len(ks)), [len(p) for p in places])
        known_at = np.concatenate([np.zeros(0, int), *places])
        order = np.argsort(known_at, kind="stable")
        known_row, known_at = known_row[order], known_at[order]
        reach, open_rows, pairs = np.linalg.norm(vectors, axis=1), np.flatnonzero(ks > 0), 0
        for at in range(0, len(self.ids), block):
            most = reach[open_rows] * self.lengths[at]
            bound = most + self.best_bias[at] + biases[open_rows]
            slack = 1e-9 * (most + abs(self.best_bias[at]) + np.abs(biases[open_rows]))  # rounding of sums
            open_rows = open_rows[bound + slack >= scores[open_rows, ks[open_rows] - 1]]
            if not len(open_rows):
                break
            here = slice(at, at + block)
            new = vectors[open_rows] @ self.vectors[here].T + biases[open_rows, None] + self.biases[here]
            pairs += new.size
            first, last = np.searchsorted(known_at, [at, at + block])
            row = np.full(len(ks), -1)
            row[open_rows] = np.arange(len(open_rows))
            hit = row[known_row[first:last]]
            new[hit[hit >= 0], known_at[first:last][hit >= 0] - at] = -np.inf
            # Few products of a later block reach a client's last place: only clients with one are ranked anew.
            gains = (new >= scores[open_rows, ks[open_rows] - 1, None]).any(axis=1)
            ranked, new = open_rows[gains], new[gains]
            both = np.hstack([scores[ranked], new])
            both_ids = np.hstack([ids[ranked], np.broadcast_to(self.ids[here], new.shape)])
            rows, cols = top_cells(both, both_ids, ks[ranked])
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            scores[ranked[rows], rank], ids[ranked[rows], rank] = both[rows, cols], both_ids[rows, cols]
        rows, rank = np.nonzero(np.isfinite(scores))
        return rows, rank + 1, ids[rows, rank], scores[rows, rank], pairs


def _past_catalogue(clients: DataFrame, products: DataFrame, excluded: DataFrame | None, tasks: int,
                    batch: int, block: int) -> DataFrame:
    """Top k products per client, all products being held by every task."""
    rows = products.select("product_id", "factors", "bias").toPandas()
    shared = clients.sparkSession.sparkContext.broadcast((  # plain arrays: workers may lack this package
        rows["product_id"].to_numpy(np.int64), _stack(rows["factors"]), rows["bias"].to_numpy(float)))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        catalogue = Catalogue(*shared.value)
        for part in parts:
            for at in range(0, len(part), batch):
                some = part.iloc[at:at + batch]
                known = [np.zeros(0, np.int64) if k is None else np.asarray(k, np.int64) for k in some["known"]]
                found, rank, ids, scores, _ = catalogue.best(
                    _stack(some["factors"]), some["bias"].to_numpy(float), some["k"].to_numpy(np.int64), known, block)
                yield pd.DataFrame({"client_id": some["client_id"].to_numpy(np.int64)[found], "product_id": ids,
                                    "score": scores, "rank": rank.astype(np.int32)})

    clients = clients.repartition(tasks, "client_id")  # a small table may still be hours of work
    if excluded is None:
        clients = clients.withColumn("known", F.lit(None).cast("array<bigint>"))
    else:  # at most the whole catalogue for a client
        known = excluded.groupBy("client_id").agg(F.collect_set("product_id").alias("known"))
        clients = clients.join(known, "client_id", "left")
    return clients.select("client_id", "factors", "bias", "k", "known").mapInPandas(
        search, "client_id long, product_id long, score double, rank int")


def _score_units(units: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in units:
        out_c, out_p, out_s = [], [], []
        for row in pdf.itertuples(index=False):
            cids = np.asarray(row.c_id, dtype=np.int64)
            pids = np.asarray(row.p_id, dtype=np.int64)
            x, y = _stack(row.c_vec), _stack(row.p_vec)
            scores = (x @ y.T + np.asarray(row.c_bias, dtype=np.float64)[:, None]
                      + np.asarray(row.p_bias, dtype=np.float64)[None, :])
            if row.x_c is not None and len(row.x_c):
                c_order, p_order = np.argsort(cids), np.argsort(pids)
                xc, xp = np.asarray(row.x_c, dtype=np.int64), np.asarray(row.x_p, dtype=np.int64)
                ci = np.searchsorted(cids, xc, sorter=c_order)
                pi = np.searchsorted(pids, xp, sorter=p_order)
                ok = (ci < len(cids)) & (pi < len(pids))
                ci, pi, xc, xp = ci[ok], pi[ok], xc[ok], xp[ok]
                rows, cols = c_order[ci], p_order[pi]
                hit = (cids[rows] == xc) & (pids[cols] == xp)
                scores[rows[hit], cols[hit]] = -np.inf
            at, chosen = top_cells(scores, pids, np.asarray(row.c_k, dtype=np.int64))
            out_c.append(cids[at])
            out_p.append(pids[chosen])
            out_s.append(scores[at, chosen])
        if out_c:
            yield pd.DataFrame({"client_id": np.concatenate(out_c), "product_id": np.concatenate(out_p),
                                "score": np.concatenate(out_s)})
        else:
            yield pd.DataFrame({"client_id": pd.Series([], dtype="int64"),
                                "product_id": pd.Series([], dtype="int64"),
                                "score": pd.Series([], dtype="float64")})


def _split(blocks: DataFrame, prefix: str, fields: list[str]) -> DataFrame:
    """Turn a block's list of structs into aligned arrays, one per field."""
    keep = [c for c in blocks.columns if c != "_b"]
    return blocks.select(*keep, *[F.transform("_b", _field(f)).alias(f"{prefix}_{f}") for f in fields])


def _field(name: str):
    """A one-argument lambda for ``transform`` that extracts one struct field."""
    return lambda e: e[name]


def _limit(k: int | str) -> Column:
    return (F.col(k) if isinstance(k, str) else F.lit(k)).cast("long")


def blocked_top_k(clients: DataFrame, products: DataFrame, excluded: DataFrame | None,
                  k: int | str = 10, client_block: int = CLIENT_BLOCK,
                  product_block: int = PRODUCT_BLOCK) -> DataFrame:
    """Top-k products per client by x_c . y_p + b_c + b_p over all product rows.

    ``clients`` (client_id, factors, bias[, k]) and ``products`` (product_id,
    factors, bias); ``excluded`` (client_id, product_id) pairs are never
    returned.  ``k`` is a number or the name of a per-client column.
    Ties go to the lower product id.
    """
    n_clients = clients.count()
    n_cb = max(1, math.ceil(n_clients / client_block))
    if measured_bytes(products) <= BROADCAST_BYTES:
        return _past_catalogue(clients.select("client_id", "factors", "bias", _limit(k).alias("k")), products, excluded,
                               min(n_cb, MAX_TASKS), client_block, min(product_block, SEARCH_BLOCK))
    n_products = products.count()
    n_pb = max(1, math.ceil(n_products / product_block))
    cl = clients.select("client_id", "factors", "bias", _limit(k).alias("k"),
                        F.pmod(F.xxhash64("client_id"), F.lit(n_cb)).cast("int").alias("cb"))
    pr = products.select("product_id", "factors", "bias",
                         F.pmod(F.xxhash64("product_id"), F.lit(n_pb)).cast("int").alias("pb"))
    # One list of structs per block, split into aligned arrays that reach pandas as numpy arrays.
    groups = max(1, math.ceil(n_cb / GROUPED_BLOCKS))
    cblocks = (_split(cl.groupBy("cb").agg(F.collect_list(F.struct(
        F.col("client_id").alias("id"), F.col("factors").alias("vec"), "bias", "k")).alias("_b")),
        "c", ["id", "vec", "bias", "k"])
               .withColumn("pb", F.explode(F.sequence(F.lit(0), F.lit(n_pb - 1))))
               .withColumn("group", F.col("cb") % groups))
    pblocks = _split(pr.groupBy("pb").agg(F.collect_list(F.struct(
        F.col("product_id").alias("id"), F.col("factors").alias("vec"), "bias")).alias("_b")),
        "p", ["id", "vec", "bias"])
    copies = pblocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    units = cblocks.join(copies, ["pb", "group"])
    if excluded is not None:
        ex = (excluded.select("client_id", "product_id")
              .withColumn("cb", F.pmod(F.xxhash64("client_id"), F.lit(n_cb)).cast("int"))
              .withColumn("pb", F.pmod(F.xxhash64("product_id"), F.lit(n_pb)).cast("int"))
              .groupBy("cb", "pb").agg(F.collect_list(F.struct(
                  F.col("client_id").alias("c"), F.col("product_id").alias("p"))).alias("_b"))
              .select("cb", "pb", F.transform("_b", lambda e: e["c"]).alias("x_c"),
                      F.transform("_b", lambda e: e["p"]).alias("x_p")))
        units = units.join(ex, ["cb", "pb"], "left")
    else:
        units = (units.withColumn("x_c", F.lit(None).cast("array<bigint>"))
                 .withColumn("x_p", F.lit(None).cast("array<bigint>")))
    # Spread the units so each task scores a few block pairs.
    units = units.repartition(min(n_cb * n_pb, MAX_TASKS), "cb", "pb")
    scored = (units.select("c_id", "c_vec", "c_bias", "c_k", "p_id", "p_vec", "p_bias", "x_c", "x_p")
              .mapInPandas(_score_units, _SCORE_SCHEMA))
    if isinstance(k, str):
        limits = clients.select("client_id", F.col(k).cast("long").alias("_k"))
        ranked = top_n(scored.join(limits, "client_id"), ["client_id"],
                       [F.col("score").desc(), F.col("product_id").asc()], F.col("_k"))
        return ranked.drop("_k")
    return top_n(scored, ["client_id"], [F.col("score").desc(), F.col("product_id").asc()], k)


def split_factors(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client side (client_id, factors, bias) and product side (product_id, factors, bias)."""
    c = factors.where(F.col("entity") == "client").select(
        F.col("id").alias("client_id"), "factors", "bias")
    p = factors.where(F.col("entity") == "product").select(
        F.col("id").alias("product_id"), "factors", "bias")
    return c, p


def factor_recommendations(factors: DataFrame, bought: DataFrame | None, products: DataFrame,
                           n: int = 10) -> DataFrame:
    """Top n products per client by factor score; ``bought`` pairs left out when given."""
    c, p = split_factors(factors)
    top = blocked_top_k(c, p, bought, n)
    names = products.select(F.col("id").alias("product_id"), "name")
    return (top.join(names, "product_id", "left")
            .select("client_id", F.col("rank").cast("int"), "product_id", "name", "score"))


def unit_product_factors(factors: DataFrame) -> DataFrame:
    """Product factors scaled to unit length; zero vectors left out."""
    _, p = split_factors(factors)
    norm = F.sqrt(F.aggregate(F.col("factors"), F.lit(0.0),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return (p.withColumn("_n", norm).where(F.col("_n") > 0)
            .select("product_id", F.transform("factors", lambda x: x.cast("double") / F.col("_n"))
                    .alias("factors"), F.lit(0.0).alias("bias")))


def similar_by_factors(factors: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Ten most similar other products per product by cosine of product factors."""
    unit = unit_product_factors(factors)
    as_query = unit.withColumnRenamed("product_id", "client_id")
    itself = unit.select(F.col("product_id").alias("client_id"), "product_id")
    top = blocked_top_k(as_query, unit, itself, n)
    names = products.select(F.col("id").alias("similar_id"), "name")
    return (top.select(F.col("client_id").alias("product_id"), F.col("rank").cast("int"),
                       F.col("product_id").alias("similar_id"),
                       F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("score"))).alias("score"))
            .join(names, "similar_id", "left")
            .select("product_id", "rank", "similar_id", "name", "score"))


# The batch functions above run in Python workers; shipping this module's
# functions by value lets executors run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
