"""Similar documents against comparing all pairs, on made-up texts."""

import random

import pytest

from basketflow.llm import signature_join


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}


def expected_groups(rows, percent):
    """Smallest id that links reach, for each id; rows of one id count as one document."""
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: root(i) for i in group}


def family(rnd, words, copies, edits):
    base = [rnd.choice("abcdefghij") + str(rnd.randrange(4000)) for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rnd.randint(0, edits)):
            text[rnd.randrange(words)] = rnd.choice(("X", "y", "z1"))
        yield " ".join(text)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c", "A b  c", "a a a a a a", "日本 語 x", "x" * 3000]
    for words, copies, edits in ((9, 12, 1), (14, 30, 2), (40, 60, 4), (60, 40, 8), (300, 80, 25), (1500, 12, 60)):
        texts += family(rnd, words, copies, edits)
    table = list(enumerate(texts))
    return table + [table[3], (20, texts[60]), (5, None)]  # a repeated row, and ids with two texts


@pytest.mark.parametrize("percent", [80, 90])
def test_groups_equal_all_pairs(spark, rows, percent):
    expected = expected_groups(rows, percent)
    docs = spark.createDataFrame([(i, t, 0, "c") for i, t in rows], "doc_id long, text string, pieces int, cell string")
    for block in (signature_join.BLOCK_SHINGLES, 3000):  # small blocks split the cells of the larger families
        found = signature_join.similar_groups(docs.repartition(3), percent=percent, block_shingles=block).collect()
        assert sorted((r.doc_id, r.n_shingles) for r in found) == sorted((i, len(shingles(t))) for i, t in rows)
        assert {r.doc_id: r.component_id for r in found} == expected


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "e f g")], "doc_id long, text string")
    assert signature_join.similar_groups(docs.where("false")).collect() == []
    found = signature_join.similar_groups(docs).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == [(7, 7), (None, 7), (None, None)]
