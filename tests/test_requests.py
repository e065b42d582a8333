"""Request queue: rejection reasons, exclusion lists, batch answers."""

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from basketflow.plans import serving as sv
from basketflow.sources.tables import read_table

QUERIES = [
    (sv.unknown_request_ids, sv.UNKNOWN_REQUEST_IDS_SQL),
    (sv.exclude_before, sv.EXCLUDE_BEFORE_SQL),
    (sv.exclude_after, sv.EXCLUDE_AFTER_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sql, sf001))


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(sql, odd))


def test_answer_requests_properties(spark, sf001):
    out = sv.answer_requests(spark, sf001)
    req = read_table(spark, sf001, "rec_requests")
    bad = sv.unknown_request_ids(spark, sf001).select("request_id").distinct()
    assert out.join(bad, "request_id").count() == 0
    excluded = req.select("request_id", F.explode("items_to_exclude").alias("product_id"))
    assert out.join(excluded, ["request_id", "product_id"]).count() == 0
    sims = req.where("kind = 'similar'").select("request_id", "product_id")
    assert out.join(sims, ["request_id", "product_id"]).count() == 0
    rows = sorted(out.collect(), key=lambda r: (r.request_id, r.rank))
    per = {}
    for r in rows:
        per.setdefault(r.request_id, []).append(r)
    sizes = {r.request_id: (r.n_items if r.n_items is not None else 10) for r in req.collect()}
    for rid, lst in per.items():
        assert [r.rank for r in lst] == list(range(1, len(lst) + 1))
        assert len(lst) <= sizes[rid]
        assert all((a.score, -a.product_id) >= (b.score, -b.product_id) for a, b in zip(lst, lst[1:]))
    again = sv.answer_requests(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
