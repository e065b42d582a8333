"""Due reorders and add-on rules."""

from collections import Counter
from datetime import date, datetime, timezone
from itertools import combinations

import pytest
from compare import assert_same, duck

from basketflow.operators import order_history as oh
from basketflow.plans import orders


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_due_reorders_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(orders.reorders_due(spark, folder), duck(orders.REORDERS_DUE_SQL, folder))


def test_half_days_are_rounded_up_and_returns_don_t_count(spark):
    lines = [(1, 7, day, q) for day, q in ((1, 2.0), (11, 4.0), (16, 9.0), (20, 1.0), (20, -1.0), (25, -3.0))]
    lines = spark.createDataFrame([(c, p, datetime(2024, 3, d, 23, 30, tzinfo=timezone.utc), q) for c, p, d, q in lines],
                                  "client_id long, product_id long, created_at timestamp, quantity double")
    got = oh.reorders_due(lines).first()
    assert (got.n_days, got.interval_days, got.usual_quantity) == (3, 7.5, 4.0)
    assert (got.last_day, got.due_day, got.days_overdue) == (date(2024, 3, 16), date(2024, 3, 24), 1)
    assert oh.reorders_due(lines, date(2024, 3, 20)).first().days_overdue == -4
    assert oh.reorders_due(lines.limit(0)).count() == 0


def _lines(spark, baskets):
    return spark.createDataFrame([(i, p, 1.0) for i, basket in enumerate(baskets) for p in basket],
                                 "delivery_order_id long, product_id long, quantity double")


def _rules(df):
    return {(tuple(r.given), r.addon): (r.n_orders, round(r.confidence, 9), round(r.lift, 9)) for r in df.collect()}


def test_rules_equal_a_count_of_all_subsets(spark):
    baskets = [{p for p in range(1, 8) if (i * 2654435761 >> p) % (p + 1) == 0} | {9} for i in range(700)]
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    expected = {}
    for items, n in counts.items():
        for addon in items if len(items) > 1 and 100 * n >= len(baskets) else ():
            given = tuple(p for p in items if p != addon)
            share = n / counts[given]
            expected[given, addon] = (n, round(share, 9), round(share * len(baskets) / counts[(addon,)], 9))
    assert {n for n, _, _ in expected.values()} & {7, 8} and max(len(g) for g, _ in expected) >= 3
    assert _rules(oh.order_addons(_lines(spark, baskets))) == expected


def test_rule_measures_and_empty_orders(spark):
    lines = _lines(spark, [{1, 2}] * 8 + [{1}] * 2 + [{2}] * 32 + [{3}] * 158)
    returned = spark.createDataFrame([(999, 1, 1.0), (999, 1, -1.0)], lines.schema)
    got = _rules(oh.order_addons(lines.union(returned)))
    assert got == {((1,), 2): (8, 0.8, 4.0), ((2,), 1): (8, 0.2, 4.0)}
    assert oh.order_addons(lines.limit(0)).count() == 0
