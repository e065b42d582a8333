"""Weightings, neighbour models and their answers."""

import re

import pytest
from compare import assert_same, duck

from basketflow.operators import neighbors as nbr
from basketflow.operators import recommend as rec
from basketflow.operators import weights as wt
from basketflow.plans import neighbours as nb

QUERIES = [
    (nb.bm25_client_weights, nb.BM25_CLIENT_WEIGHTS_SQL),
    (nb.bm25_product_weights, nb.BM25_PRODUCT_WEIGHTS_SQL),
    (nb.tfidf_product_weights, nb.TFIDF_PRODUCT_WEIGHTS_SQL),
    (nb.cosine_product_norms, nb.COSINE_PRODUCT_NORMS_SQL),
    (nb.neighbors_cosine, nb.NEIGHBORS_COSINE_SQL),
    (nb.neighbors_tfidf, nb.NEIGHBORS_TFIDF_SQL),
    (nb.neighbors_bm25, nb.NEIGHBORS_BM25_SQL),
    (nb.neighbors_raw, nb.NEIGHBORS_RAW_SQL),
    (nb.new_items_cosine, nb.NEW_ITEMS_COSINE_SQL),
    (nb.new_items_tfidf, nb.NEW_ITEMS_TFIDF_SQL),
    (nb.new_items_bm25, nb.NEW_ITEMS_BM25_SQL),
    (nb.new_items_raw, nb.NEW_ITEMS_RAW_SQL),
    (nb.new_items_cosine_weighted, nb.NEW_ITEMS_COSINE_WEIGHTED_SQL),
    (nb.repurchase_cosine, nb.REPURCHASE_COSINE_SQL),
    (nb.repurchase_tfidf, nb.REPURCHASE_TFIDF_SQL),
    (nb.repurchase_bm25, nb.REPURCHASE_BM25_SQL),
    (nb.similar_items_cosine, nb.SIMILAR_ITEMS_COSINE_SQL),
    (nb.similar_items_tfidf, nb.SIMILAR_ITEMS_TFIDF_SQL),
    (nb.similar_items_bm25, nb.SIMILAR_ITEMS_BM25_SQL),
    (nb.blocked_items_new_items, nb.NEW_ITEMS_COSINE_SQL),
    (nb.first_clients_new_items, nb.FIRST_CLIENTS_NEW_ITEMS_SQL),
    (nb.store_and_reload_model, nb.NEIGHBORS_COSINE_SQL),
    (nb.export_recommendations, nb.EXPORT_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sql, sf001))


@pytest.mark.parametrize("job,sql", QUERIES[:9], ids=[q[0].__name__ for q in QUERIES[:9]])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(sql, odd))


def _pos(spark, rows):
    return spark.createDataFrame(rows, "client_id long, product_id long, rating double")


def test_product_bought_by_everyone_has_negative_idf(spark):
    pos = _pos(spark, [(1, 10, 1.0), (2, 10, 1.0), (3, 10, 1.0), (1, 11, 2.0)])
    w = {(r.client_id, r.product_id): r.weight for r in wt.bm25_client_weights(pos).collect()}
    assert w[(1, 10)] < 0 and w[(1, 11)] > 0


def test_block_salting_is_exact(spark):
    rows = [(c, p, float(1 + (c * p) % 5)) for c in range(1, 6) for p in range(1, 40) if (c + p) % 3]
    w = wt.cosine_product_norms(_pos(spark, rows))
    one = {(r.product_id, r.neighbor_id): r.sim for r in nbr.pair_similarity(w, block=1024).collect()}
    many = {(r.product_id, r.neighbor_id): r.sim for r in nbr.pair_similarity(w, block=3).collect()}
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) < 1e-12 for k in one)


def test_blocked_list_removed_before_cut(spark, sf001):
    base = nb.new_items_cosine(spark, sf001)
    blocked = sorted({r.product_id for r in base.where("rank = 1").collect()})[:3]
    out = nb.blocked_items_new_items(spark, sf001, blocked=blocked)
    assert out.where(out.product_id.isin(blocked)).count() == 0
    ids = ", ".join(str(b) for b in blocked)
    sql = nb.NEW_ITEMS_COSINE_SQL.replace(
        "FROM s WHERE NOT EXISTS", f"FROM s WHERE s.product_id NOT IN ({ids}) AND NOT EXISTS")
    assert_same(out, duck(sql, sf001))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_are_summed_before_any_shuffle(spark):
    # Client 1 bought everything and client 2 only two products, one of them twice.
    rows = [(1, p, float(p)) for p in range(1, 41)] + [(2, 3, 1.0), (2, 3, 1.0), (2, 5, 4.0)]
    weights = _pos(spark, rows).withColumnRenamed("rating", "weight")
    sim = nbr.pair_similarity(weights, block=20)
    assert not re.search(r"hashpartitioning\(product_id#\d+L, neighbor_id", _plan(sim))
    found = {(r.product_id, r.neighbor_id): r.sim for r in sim.collect()}
    assert found == {(i, j): float(i * j) + {3: 2.0, 5: 4.0}.get(i, 0.0) * {3: 2.0, 5: 4.0}.get(j, 0.0)
                     for i in range(1, 41) for j in range(1, 41)}
    best = nbr.neighbors(weights, k=3, block=20).where("product_id = 3").orderBy("rank").collect()
    assert [r.neighbor_id for r in best] == [40, 39, 38]


def test_scores_are_summed_where_the_ratings_are(spark):
    ratings = _pos(spark, [(1, 10, 2.0), (1, 11, 1.0), (2, 10, 1.0)])
    near = spark.createDataFrame([(10, 11, 1, 0.5), (10, 12, 2, 0.25), (11, 12, 1, 1.0)],
                                 "product_id long, neighbor_id long, rank int, sim double")
    scores = rec.neighbor_scores(ratings, near, ratings.select("client_id", "product_id"))
    assert not re.search(r"hashpartitioning\(client_id#\d+L, product_id", _plan(scores))
    assert sorted(map(tuple, scores.collect())) == [(1, 12, 1.5), (2, 11, 0.5), (2, 12, 0.25)]
    assert rec.neighbor_scores(ratings, near, None).count() == 4
