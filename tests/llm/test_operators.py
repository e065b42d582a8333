"""The training-data operators against brute force, round trips and held-out rows."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from basketflow.llm import (bpe, lm_scoring, main_text, packing, quality_rules, queries, resharding, simhash,
                            threshold_search, toxicity, warc)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd characters, repeated words and lines, and special tokens.
TEXTS = [None, "", " \n\t ", "one", "two words", "a b c a b c a b c", "line\nline\n\nline x", "# $ % word & <|endoftext|> x",
         "Ünïcode ΑΣ İ ½ don't we'll\x1cgo\xa0on", "日本語 12345 👩‍👧", "x" * 5000, "the cat sat on the mat. " * 40,
         "the cat sat on the mat. " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, and columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, -1) for i, t in enumerate([*TEXTS, TEXTS[3]])]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, fp string, row int, score int").coalesce(3)


def empty(docs):
    return docs.where("false")


def test_tree_encoding_equals_whole_encoding():
    encoder, rnd = bpe.TextEncoder(TOKENIZER), random.Random(3)
    for alphabet in ("abcde", "the and in'srevl ", "aé日😀!'s ", "!?'.,sdt", "0123 ab\n"):
        for leaf in (7, 60):
            encoder.leaf_chars = leaf
            for _ in range(15):
                text = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(leaf + 1, leaf * 9)))
                assert encoder.encode(text) == np.array(encoder._whole(text), np.uint32).tobytes()


def test_ids_and_decoded_text_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = docs.select("text", bpe.token_ids(F.col("text"), TOKENIZER).alias("ids"))
    for row in ids.select("*", bpe.decoded_text(F.col("ids"), TOKENIZER).alias("back")).collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected and row.back == tokenizer.decode(expected, skip_special_tokens=False)


def test_quality_measures_equal_plain_counting(docs):
    for row in quality_rules.quality_columns(docs).collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        grams = list(zip(words, words[1:], words[2:]))
        seen = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
        lines = [x for x in (row.text or "").split("\n") if x.encode().split()]
        m = row.quality.measures
        assert (m.n_words, m.n_repeat_words, m.n_dup_lines, m.word_chars, m.n_symbols) == (
            len(words), len(covered), len(lines) - len(set(lines)), sum(map(len, words)),
            sum(c in "#*$%&|<>" for c in row.text or ""))
        assert row.quality.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    rnd = random.Random(5)
    base = " ".join("".join(rnd.choices("abcdef", k=5)) for _ in range(300))
    near = [(100 + i, base.replace("a", "b", i)) for i in range(30)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    prints = {r.doc_id: simhash.text_fingerprint(r.text) for r in table.collect()}
    words = base.encode().split()
    hashes = [xxh64_intdigest(b" ".join(s), 42) for s in zip(words, words[1:], words[2:])]
    assert prints[100] & (2**64 - 1) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicate_groups(table).collect()
    assert len(found) == table.count() and {r.doc_id: r.component_id for r in found} == group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group[i] for i in range(len(TEXTS) + 1)})


def test_packing_holds_every_token_in_few_sequences(docs):
    tokenizer, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    rows = packing.pack(docs, TOKENIZER, capacity=64).collect()
    for r in rows:
        ids = tokenizer.encode((dict(enumerate([*TEXTS, TEXTS[3]]))[r.doc_id] or ""), add_special_tokens=False).ids + [1]
        assert zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64


def test_sequence_plan_is_complete_and_close_to_the_bound():
    rng = np.random.default_rng(2)
    for n in (0, 1, 7, 5000):
        counts = np.bincount(rng.integers(1, 101, n), minlength=101)
        plan, held = packing.plan_sequences(counts, 100), np.zeros(101, int)
        for lengths, times in plan:
            assert sum(lengths) <= 100 and times > 0
            np.add.at(held, list(lengths), times)
        assert (held == counts).all()
        assert sum(t for _, t in plan) <= 1.02 * (counts @ np.arange(101)) / 100 + 2


def test_dominance_reduction_keeps_the_optimum():
    # By hand: 95 has no partner, 70+30 and 60+25+15 fit exactly, 12 is left alone.
    counts = np.zeros(101, int)
    counts[[70, 30, 95, 60, 25, 15, 12]] = 1
    fixed = packing.reduce_by_dominance(counts, 100)
    assert fixed == [((95,), 1), ((70, 30), 1), ((60, 25, 15), 1), ((12,), 1)] and not counts.any()
    # Three more pieces fit beside each of these, so none is certain.
    counts[[60, 25, 9, 8, 7]] = 1
    assert packing.reduce_by_dominance(counts, 100) == [] and counts.sum() == 5


def test_toxicity_on_held_out_texts(spark, docs):
    rnd = random.Random(9)
    made = [(i, " ".join(rnd.choices("alpha beta gamma delta omega".split(), k=40) + ["vilest"] * (i % 5 == 0)), int(i % 5 == 0))
            for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "toxic"))
    kept = toxicity.drop_toxic(table, model)
    assert {r.doc_id for r in kept.collect()} == {i for i, _, toxic in made if not toxic}
    scores = [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    nothing = toxicity.fit(empty(docs), table.select("doc_id", "toxic"))
    assert docs.select(toxicity.toxicity(F.col("text"), nothing)).first()[0] == 0.5


def test_pipeline_learns_toxicity_from_rejected_documents(spark, tmp_path):
    rnd = random.Random(4)
    made = [(i, " ".join(rnd.choices("alpha beta gamma delta omega".split(), k=40) + ["vilest"] * (i % 5 == 0)), int(i % 5 == 0))
            for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    table.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    table.where("doc_id < 300").select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    # No labelled toxic document is left when the stage begins.
    left = table.where("doc_id >= 300 or toxic = 0").select("doc_id", "text")
    kept = {r.doc_id for r in corpus_pipeline.harmless(spark, left, str(tmp_path)).collect()}
    assert kept == {i for i, _, toxic in made if not toxic}


def test_top_k_equals_full_scan(spark):
    rng = np.random.default_rng(4)
    made = [(i, [float(x) for x in rng.integers(-9, 9, 6)]) for i in range(300)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [0.0] * 6), (904, []), made[0]]
    table = spark.createDataFrame(made + odd, "id long, v array<double>")
    found = threshold_search.top_k(table, F.col("id") % 20 == 0, 7, "id", "v").collect()
    vectors = dict([*made, odd[3]])
    expected = [(q, k + 1, i, -s) for q in vectors if q % 20 == 0 for k, (s, i) in enumerate(sorted(
        (-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7])]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert threshold_search.top_k(table.where("false"), F.lit(True), 7, "id", "v").count() == 0


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "ü\r\n\r\n")],
                                  "page_id long, url string, html string").repartition(2)
    got = {int(r.page_id): r for r in warc.read_records(warc.archive_pages(pages)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", "1"), 2: ("response", None), 4: ("revisit", "2"), 5: ("response", None)}
    assert bytes(got[5].payload).decode() == "ü\r\n\r\n" and got[3].payload_bytes == 4
    assert warc.read_records(warc.archive_pages(pages.where("false"))).count() == 0


def test_resharding_moves_little_and_balances(spark, docs):
    assert resharding.plan_transfers([10, 50, 30], [30, 30, 30]).tolist() == [[10, 0, 0], [20, 30, 0], [0, 0, 30]]
    made = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    shards = resharding.reshard(made, (F.col("doc_id") % 3).cast("int"), 3, 5)
    rows = resharding.shard_contents(shards).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3000 and len(sizes) == 5 and sizes.max() - sizes.min() < 300
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    moved = rows[rows["shard"] != rows["doc_id"] % 3]["size"].sum()
    assert moved < 0.42 * sizes.sum()  # two fifths must move
    wide = made.select("*", (F.col("doc_id") * 2).alias("size"), F.lit("k").alias("key"), (F.col("doc_id") % 3).cast("int").alias("Shard"))
    again = resharding.reshard(wide, F.col("Shard"), 3, 5)
    assert again.columns == ["doc_id", "text", "size", "key", "shard"]
    assert again.where("size = 2 * doc_id and key = 'k'").join(shards, ["doc_id", "shard"]).count() == 3000
    assert resharding.shard_contents(resharding.reshard(docs, F.lit(0), 1, 2)).count() == docs.count()
    assert resharding.shard_contents(resharding.reshard(empty(docs), F.lit(0), 1, 2)).count() == 0


def test_natural_word_order_is_likelier(spark, docs):
    rnd = random.Random(1)
    made = [(" ".join(rnd.choice(["red fox runs fast", "old dog sleeps well"]) for _ in range(30)),) for _ in range(60)]
    model = lm_scoring.fit(spark.createDataFrame(made, "text string"))
    mixed = made[0][0].split()
    rnd.shuffle(mixed)
    pair = spark.createDataFrame([(0, made[0][0]), (1, " ".join(mixed))], "id int, text string")
    natural, shuffled = sorted(lm_scoring.pseudo_likelihood(pair, model).collect())
    assert natural.log_likelihood > shuffled.log_likelihood
    scored = lm_scoring.pseudo_likelihood(docs.withColumn("same", F.col("text")), lm_scoring.fit(docs)).collect()
    assert len(scored) == docs.count()
    assert all(r.n_words == len((r.same or "").split()) and r.log_likelihood <= 0 for r in scored)
    assert lm_scoring.fit(empty(docs)).vocabulary == []


def test_scores_do_not_depend_on_how_many_words_are_remembered(spark, monkeypatch):
    # Made-up texts with far more rare words than a task remembers.
    texts = spark.createDataFrame([(i, " ".join(f"w{i * j % 997}" for j in range(300))) for i in range(60)], "id int, text string")
    model = lm_scoring.fit(texts)
    before = sorted(lm_scoring.pseudo_likelihood(texts, model).collect())
    monkeypatch.setattr(lm_scoring, "HELD_WORDS", 5)
    after = sorted(lm_scoring.pseudo_likelihood(texts, model).collect())
    assert [r.log_likelihood for r in after] == pytest.approx([r.log_likelihood for r in before])


def test_vocabulary_is_bounded(spark, monkeypatch):
    # Made-up texts in which word k occurs 30 * k times.
    texts = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(1, 10) for _ in range(k))) for i in range(30)], "id int, text string")
    monkeypatch.setattr(lm_scoring, "VOCABULARY", 4)
    model = lm_scoring.fit(texts)
    assert model.vocabulary == ["w9", "w8", "w7", "w6"]
    scored = lm_scoring.pseudo_likelihood(texts, model).collect()
    assert all(r.n_words == 45 and np.isfinite(r.log_likelihood) and r.log_likelihood < 0 for r in scored)


def test_rare_junk_words_are_less_likely_than_prose(spark):
    rnd = random.Random(6)
    # Made-up prose of 20,000 words, some far more frequent than others, and junk words that occur about once each.
    words = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(20_000)]
    junk = ["".join(rnd.choices("uvwxyz", k=6)) for _ in range(4_000)]
    rows = [(i, " ".join(rnd.choices(words, [1 / k for k in range(1, 20_001)], k=900) + words[i * 100:i * 100 + 100])) for i in range(200)]
    rows += [(1000 + i, " ".join(junk[i * 400:i * 400 + 400])) for i in range(10)]
    texts = spark.createDataFrame(rows, "id int, text string")
    means = {r.id: r.log_likelihood / r.n_words for r in lm_scoring.pseudo_likelihood(texts, lm_scoring.fit(texts)).collect()}
    assert max(v for k, v in means.items() if k >= 1000) < min(v for k, v in means.items() if k < 1000)


def test_exchanged_content_words_are_noticed(spark):
    rnd = random.Random(8)
    pairs = [(f"left{i}", f"right{i}") for i in range(200)]  # all words are equally frequent

    def texts(n, start=0):
        return [(start + i, " ".join(f"{a} the {b}" for a, b in rnd.choices(pairs, k=100))) for i in range(n)]

    corpus, held_out = spark.createDataFrame(texts(1500), "id int, text string").coalesce(2), texts(20)
    exchanged = []
    for i, text in held_out:
        words = text.split()
        words[2::3] = rnd.sample(words[2::3], 100)
        exchanged.append((100 + i, " ".join(words)))
    both = spark.createDataFrame(held_out + exchanged, "id int, text string")
    trained, unigram = ({r.id: r.log_likelihood / r.n_words for r in lm_scoring.pseudo_likelihood(both, model).collect()}
                        for model in (lm_scoring.fit(corpus), lm_scoring.fit(corpus, rounds=0)))
    assert all(trained[i] > unigram[i] + 0.5 and trained[i] > trained[100 + i] + 0.5 for i in range(20))
    assert all(abs(unigram[i] - unigram[100 + i]) < 1e-3 for i in range(20))


def test_word_probabilities_sum_to_one():
    network = lm_scoring.Network(np.random.default_rng(1).integers(1, 1000, 300).astype(float))
    network.table += np.random.default_rng(2).normal(0, 0.3, network.table.shape).astype(np.float32)
    window = [5, 299, -1, 7, 0, 8, 8, -1, 250]
    found = [network.run(np.array([*window[:4], i, *window[5:]], np.int32))[0] for i in range(300)]
    assert abs(np.exp(found).sum() - 1) < 1e-4


def test_main_text_of_held_out_layouts(spark):
    words = "river stone garden window letter morning".split()
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices(words, k=rnd.randint(2, 60))).capitalize() + "." for _ in range(300)]
    model = main_text.fit(spark.createDataFrame([(i, f"<p>{t}</p>") for i, t in enumerate(texts)], "page_id long, html string"))
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='#'>Home</a></li></ul></nav>"
            "<div class='ad'>Buy now.</div><article><h1>River &amp; stone</h1><p><b>First  line<br>goes on.<p>Short.</p></article>"
            "<div id='comments'><div class='comment'><p>Nice garden.</p></div></div><footer>&copy; x</footer>")
    assert model.extract([page, None, ""]) == ["River & stone\n\nFirst line goes on.\n\nShort.", "", ""]
    right = total = 0
    rng = np.random.default_rng(77)
    for _ in range(60):
        composed = main_text.Page(main_text.compose_page(texts, rng))
        score = 1 / (1 + np.exp(-2 * model.trees.predict(composed.features(model.evidence))))
        right, total = right + int(((score > 0.5) == composed.labels()).sum()), total + len(score)
    assert right / total > 0.97


def test_text_outside_of_elements_is_kept(spark):
    pages = ["Hello <b>world</b>", "<b>One</b> two", "<html><head><title>T</title><p>First.<p>Second.", "<title>T</title>loose &amp; plain",
             "<script>x()</script>after"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = table.select("page_id", main_text.main_text(F.col("html"), main_text.fit(table)).alias("t")).orderBy("page_id")
    assert [r.t for r in found.collect()] == ["Hello world", "One two", "First.\n\nSecond.", "loose & plain", "after"]


def test_vectors_with_odd_components_take_no_part(spark, tmp_path):
    rows = [(i, [float(i % 7) / 8, 0.5]) for i in range(60)]
    odd = [(100, None), (120, [None, 1.0]), (140, [float("nan"), 1.0]), (160, [float("inf"), 1.0]), (180, [float("-inf"), 1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 60 and {r.query_id for r in found} == {0, 20, 40} and max(r.vec_id for r in found) < 60


def test_language_scores_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "PART_WORDS", 500)
    rnd = random.Random(1)
    made = [(i, " ".join(rnd.choice(["red fox runs fast", "old dog sleeps well"]) for _ in range(20)), i) for i in range(60)]
    texts = spark.createDataFrame(made, "id long, text string, n_words int")
    scores = [sorted(lm_scoring.pseudo_likelihood(t, lm_scoring.fit(t)).collect()) for t in (texts.repartition(7), texts.coalesce(1))]
    assert [r.n_words for r in scores[0]] == [80] * 60
    assert [r.log_likelihood for r in scores[0]] == pytest.approx([r.log_likelihood for r in scores[1]], rel=1e-9)
