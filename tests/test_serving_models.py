"""Stored models: the recommender that was trained last answers."""

import pytest
from pyspark.sql import functions as F
from basketflow.plans import serving
from basketflow.plans.context import matrix_context
from basketflow.plans.neighbours import new_items_bm25, new_items_cosine, new_items_tfidf, similar_items_cosine
from basketflow.sources.connectors import bind
from basketflow.sources.model_store import load_model


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_trained_neighbour_model_answers_all_serving_jobs(spark, sf0001):
    serving.train_recommender(matrix_context(spark, sf0001), "cosine", False)
    assert rows(serving.new_items_for_all_clients(spark, sf0001)) == rows(new_items_cosine(spark, sf0001))
    assert rows(serving.similar_products_for_all(spark, sf0001)) == rows(similar_items_cosine(spark, sf0001))
    serving.train_recommender(matrix_context(spark, sf0001), "als", False)
    assert serving.default_recommender(matrix_context(spark, sf0001))[0] == "als"


def test_stored_model_is_found_by_a_later_session(spark, sf0001):
    ctx = matrix_context(spark, sf0001)
    serving.train_recommender(ctx, "cosine", False)
    before = load_model(spark, ctx.model_folder("cosine"), "cosine").path
    later = matrix_context(spark.newSession(), sf0001)
    serving.default_recommender(later)
    assert load_model(spark, later.model_folder("cosine"), "cosine").path == before


def test_fingerprint_sees_exchanged_products(spark):
    from basketflow.plans.context import rows_fingerprint
    a = spark.createDataFrame([(1, 10, 2.0), (2, 20, 2.0)], "c long, p long, r double")
    b = a.withColumn("p", F.lit(30) - F.col("p"))
    assert rows_fingerprint(a) == rows_fingerprint(a.orderBy(F.desc("c"))) != rows_fingerprint(b)


def test_bind_leaves_strings_casts_and_values_alone():
    assert bind("SELECT ':a', x::date FROM t WHERE y = :a AND z = :b", {"a": "it's :b", "b": 2}) == \
        "SELECT ':a', x::date FROM t WHERE y = 'it''s :b' AND z = 2"
