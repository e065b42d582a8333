"""Filter audit against applying every order of filters one by one, on made-up rows."""

import random
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from basketflow.llm import filter_audit


def test_merges_equal_sets():
    rnd = np.random.default_rng(4)
    for size in (0, 1, 50, 30_000):
        lists = [np.unique(rnd.integers(lo, lo + 40_000, size)) for lo in (0, 5, 20_000, 300_000)] + [np.array([], np.int64)]
        assert filter_audit.union(lists).tolist() == sorted(set().union(*map(np.ndarray.tolist, lists)))
        for a in lists:
            for b in lists:
                assert filter_audit.difference(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))


def failing(rows):
    """Filters that each row fails, by plain counting."""
    found = []
    for i, text, _ in rows:
        words = (text or "").encode().split()
        upper = sum("A" <= c <= "Z" for c in text or "")
        found.append("".join(name for name, fail in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * upper > 3 * len(text or ""),
            any(c in "#$%&*|" for c in text or ""),
            any((t or "") == (text or "") and j < i for j, t, _ in rows))) if fail))
    return found


def test_report_equals_applying_each_order(spark):
    rnd = random.Random(8)
    texts = [None, "", " ", "A", "é# x", "w " * 300, *(" ".join(rnd.choice(["a", "B", "c%", "dé"]) + str(rnd.randrange(k))
             for _ in range(k)) for k in (10, 190, 200, 210, 400, 900))]
    rows = [(i * 3, rnd.choice(texts), rnd.choice(["en", "de", None, ""])) for i in range(150)]
    labels = [(i * 3, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 150, 2)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[:5]] + [(None, "A", "en", 1, "x")],
                                 "doc_id long, text string, lang string, fails int, part string")
    table = filter_audit.with_marks(
        filter_audit.text_failures(docs), spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int"),
        "doc_id", [F.col("quality") == 1, F.col("toxic") == 1])
    found = {}
    for block in (7, 1_000_000):
        report = filter_audit.order_report(filter_audit.removals(table, 5, 2, block), "ABCDE").collect()
        found[block] = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, *r.marked, r.shapley)
                        for r in report}
        assert len(report) == len(found[block])
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    expected, shapley = {}, {}
    for part in {p or "" for _, _, p in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failing(rows)) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == name for _, f in mine),
                    len(good.intersection(gone)), len(toxic.intersection(gone))]
    expected = {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert found[7] == found[1_000_000] == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    flags = filter_audit.text_failures(docs).withColumn("marks", F.lit(0))
    assert filter_audit.order_report(filter_audit.removals(flags, 5), "ABCDE").collect() == []
