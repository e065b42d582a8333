"""Collocations against counting every phrase, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from basketflow.llm import collocations


def expected(rows, least, per_lang):
    counts, totals, result = Counter(), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    for lang in totals:
        scored = []
        for p, a in often.items():
            if p[0] == lang and p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k in range(1, len(p) - 1)
                                            for x, y in [(counts[p[:k + 1]], counts[(lang, *p[k + 1:])])])
                scored.append((-score, -a, " ".join(p[1:]).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, x, y, totals[lang], -s)
                   for rank, (s, a, p, x, y) in enumerate(sorted(scored)[:per_lang], 1)]
    return sorted(result)


@pytest.mark.parametrize("least,per_lang", [(20, 2000), (4, 50)])
def test_phrases_equal_plain_counting(spark, monkeypatch, least, per_lang):
    monkeypatch.setattr(collocations, "HELD_ARCS", 500)
    rnd, fixed = random.Random(2), ["New York City hall", "a a a a a a a", "été à la\tmer", "x y. y x", "one two three four five six"]
    rows = [("en", None), ("de", ""), (None, " \n,"), ("en", "x" * 3000), (None, "a b " * 40), ("und", "a b " * 9)]
    for _ in range(150):
        words = [rnd.choice([*"abcdeFG", *fixed]) + rnd.choice(["", "", "", ",", "\r", "\x0b", "  ", "!", " z"]) for _ in range(40)]
        rows.append((rnd.choice(["en", "de", None]), " ".join(words)))
    docs = spark.createDataFrame([(*r, 0, "w") for r in rows + rows[:4]], "lang string, text string, n int, phrase string")
    found = collocations.collocations(docs.repartition(3), least=least, per_lang=per_lang).collect()
    assert sorted(map(tuple, found)) == expected(rows + rows[:4], least, per_lang) and found


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).collect() == []
