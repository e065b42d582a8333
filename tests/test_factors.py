"""Factor models: blocked scoring against brute force, learned-model properties."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.functions.ranking import top_n
from basketflow.operators import factors as fx
from basketflow.operators.matrix import positive_matrix, user_item_matrix
from basketflow.operators.interactions import clean_interactions
from basketflow.plans import factors as fp
from basketflow.plans.context import matrix_context
from basketflow.sources.tables import OrderTables


def _brute(xs, ys, excl, k):
    out = {}
    for c, (xv, xb) in xs.items():
        cands = [(-(float(np.dot(xv, yv)) + xb + yb), p) for p, (yv, yb) in ys.items() if (c, p) not in excl]
        if cands:
            out[c] = [p for _, p in sorted(cands)[:k]]
    return out


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_blocked_top_k_equals_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(fx, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(fx, "GROUPED_BLOCKS", 2)
    monkeypatch.setattr(fx, "MAX_TASKS", 5)
    rng = np.random.default_rng(7)
    xs = {c: (rng.integers(-2, 3, 4).astype(float), 0.0) for c in range(1, 60)}
    ys = {p: (rng.integers(-2, 3, 4).astype(float), float(rng.integers(0, 2))) for p in range(100, 190)}
    excl = {(c, p) for c in xs for p in ys if (c * p) % 7 == 0}
    cl = spark.createDataFrame([(c, [float(v) for v in x], b) for c, (x, b) in xs.items()],
                               "client_id long, factors array<double>, bias double")
    pr = spark.createDataFrame([(p, [float(v) for v in y], b) for p, (y, b) in ys.items()],
                               "product_id long, factors array<double>, bias double")
    ex = spark.createDataFrame(sorted(excl), "client_id long, product_id long")
    top = fx.blocked_top_k(cl, pr, ex, 10, client_block=8, product_block=16)
    assert top.select(F.spark_partition_id()).distinct().count() <= 8
    top = top.collect()
    got = {}
    for r in sorted(top, key=lambda r: (r.client_id, r.rank)):
        got.setdefault(r.client_id, []).append(r.product_id)
    assert got == _brute(xs, ys, excl, 10)


def test_clients_stop_when_no_later_product_can_win():
    rng = np.random.default_rng(3)
    lengths = rng.lognormal(0, 1.5, 5000)
    vectors = rng.normal(size=(5000, 8)) * lengths[:, None]
    biases, ids = rng.normal(size=5000), rng.permutation(5000) + 10
    catalogue = fx.Catalogue(ids, vectors, biases)
    clients, own = rng.normal(size=(40, 8)), rng.normal(size=40)
    ks = rng.integers(0, 12, 40)
    known = [rng.choice(6000, 300, replace=False) for _ in ks]  # some of no product
    rows, rank, found, scores, pairs = catalogue.best(clients, own, ks, known, 64)
    every = clients @ vectors.T + own[:, None] + biases
    for i, k in enumerate(ks):
        allowed = ~np.isin(ids, known[i])
        order = np.flatnonzero(allowed)[np.argsort(-every[i, allowed])][:k]
        assert found[rows == i].tolist() == ids[order].tolist()
        assert rank[rows == i].tolist() == list(range(1, k + 1))
        assert np.allclose(scores[rows == i], every[i, order])
    assert pairs < every.size / 4


def test_only_clients_with_a_better_product_are_ranked_anew(monkeypatch):
    rng, ranked = np.random.default_rng(5), []
    top_cells = fx.top_cells
    monkeypatch.setattr(fx, "top_cells", lambda scores, *rest: ranked.append(len(scores)) or top_cells(scores, *rest))
    vectors = rng.normal(size=(5000, 8))
    catalogue = fx.Catalogue(np.arange(5000), vectors / np.linalg.norm(vectors, axis=1)[:, None], np.zeros(5000))
    pairs = catalogue.best(rng.normal(size=(50, 8)), np.zeros(50), np.full(50, 10), [np.zeros(0, int)] * 50, 50)[-1]
    assert pairs == 50 * 5000 and sum(ranked) < 50 * 100 / 2  # 100 blocks met all 50 clients


def test_top_k_without_products_or_clients(spark):
    clients = spark.createDataFrame([(1, [1.0, 2.0], 0.0)], "client_id long, factors array<double>, bias double")
    products = clients.withColumnRenamed("client_id", "product_id")
    known = spark.createDataFrame([(1, 1)], "client_id long, product_id long")
    assert fx.blocked_top_k(clients, products.limit(0), known).count() == 0
    assert fx.blocked_top_k(clients.limit(0), products, known).count() == 0
    assert fx.blocked_top_k(clients, products, known).count() == 0
    assert [tuple(r) for r in fx.blocked_top_k(clients, products, None).collect()] == [(1, 1, 5.0, 1)]


@pytest.fixture(scope="module")
def als_ctx(spark, sf001):
    ctx = matrix_context(spark, sf001)
    return ctx, fp.train_factor_model(ctx, "als")


def test_als_factors_rows_and_finite(als_ctx):
    ctx, factors = als_ctx
    rows = factors.collect()
    clients = {r.id for r in rows if r.entity == "client"}
    products = {r.id for r in rows if r.entity == "product"}
    assert clients == {r.client_id for r in ctx.positive.select("client_id").distinct().collect()}
    assert products == {r.product_id for r in ctx.positive.select("product_id").distinct().collect()}
    assert all(len(r.factors) == 50 and all(np.isfinite(r.factors)) for r in rows)


def test_new_items_als_properties(als_ctx):
    ctx, factors = als_ctx
    out = fx.factor_recommendations(factors, ctx.bought, ctx.tables.products)
    assert out.join(ctx.bought, ["client_id", "product_id"]).count() == 0
    rows = sorted(out.collect(), key=lambda r: (r.client_id, r.rank))
    by_client = {}
    for r in rows:
        by_client.setdefault(r.client_id, []).append(r)
    n_products = ctx.positive.select("product_id").distinct().count()
    bought = {r.client_id: r["count"] for r in ctx.bought.groupBy("client_id").count().collect()}
    for c, lst in by_client.items():
        assert [r.rank for r in lst] == list(range(1, len(lst) + 1))
        assert all(a.score >= b.score for a, b in zip(lst, lst[1:]))
        assert len(lst) == min(10, n_products - bought[c])


def test_similar_items_als_never_lists_itself(als_ctx):
    ctx, factors = als_ctx
    out = fx.similar_by_factors(factors, ctx.tables.products)
    assert out.where(F.col("product_id") == F.col("similar_id")).count() == 0
    assert out.where((F.col("score") > 1.0) | (F.col("score") < -1.0)).count() == 0


def _hit_rate(spark, data_dir, kind):
    """Held-out hits of top-10 unbought lists against random unbought lists."""
    t = OrderTables.load(spark, data_dir)
    pos = positive_matrix(user_item_matrix(clean_interactions(t)))
    u = F.pmod(F.xxhash64(F.lit(42), "client_id", "product_id"), F.lit(100))
    train, test = pos.where(u >= 20), pos.where(u < 20)
    factors = fp.TRAINERS[kind](train, spark)
    bought = train.select("client_id", "product_id")
    top = fx.factor_recommendations(factors, bought, t.products)
    hits = top.join(test, ["client_id", "product_id"]).count()
    c, p = fx.split_factors(factors)
    unbought = (c.select("client_id").crossJoin(p.select("product_id"))
                .join(bought, ["client_id", "product_id"], "left_anti")
                .withColumn("h", F.xxhash64(F.lit(7), "client_id", "product_id")))
    rand = top_n(unbought, ["client_id"], [F.col("h"), F.col("product_id")], 10)
    random_hits = rand.join(test, ["client_id", "product_id"]).count()
    return hits, random_hits


# ALS is checked at sf0.1: at sf0.01 the catalogue has about as many products as
# the model has factors (80 vs 50), and a model that size fits every unbought
# cell as a zero, leaving no ranking signal.
@pytest.mark.parametrize("kind,scale", [("als", "sf0.1"), ("bpr", "sf0.01"), ("lmf", "sf0.01")])
def test_factor_models_beat_random_lists(spark, kind, scale):
    hits, random_hits = _hit_rate(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), kind)
    assert hits > random_hits


def test_same_seed_same_factors(spark, sf0001):
    ctx = matrix_context(spark, sf0001)
    a = {(r.entity, r.id): r.factors for r in fx.train_als(ctx.positive, spark).collect()}
    b = {(r.entity, r.id): r.factors for r in fx.train_als(ctx.positive, spark).collect()}
    assert a == b


@pytest.mark.parametrize("kind", ["bpr", "lmf"])
def test_sgd_models_same_seed_same_factors(spark, sf0001, kind):
    ctx = matrix_context(spark, sf0001)
    a = {(r.entity, r.id): (r.factors, r.bias) for r in fp.TRAINERS[kind](ctx.positive, spark).collect()}
    b = {(r.entity, r.id): (r.factors, r.bias) for r in fp.TRAINERS[kind](ctx.positive, spark).collect()}
    assert a == b
    assert all(np.isfinite(v[0]).all() for v in a.values())
