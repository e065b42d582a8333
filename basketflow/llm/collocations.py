"""Phrases whose words occur together more often than their parts would by chance.

Counts are kept as weighted automata without cycles.  A language's automaton starts in
a state of its own; each word is an arc to the state of the phrase read so far, and the
arc's weight says how often that phrase occurs.  States are 64-bit hashes of what was
read, so an automaton is a table (state, word, n) that can be cut anywhere.

*Growing.*  Phrases of k words are counted only where their first and their last k - 1
words are frequent, as a phrase is never more frequent than its parts.  Tasks look that
up in a bitmap of fixed size, which may let rare phrases pass but never stops a
frequent one.  Each task sorts its phrases into automata of bounded size; these are
united by ranges of states, and arcs with a weight below the least count go.

*Scoring.*  Each phrase is cut after each word.  The counts of both parts are the weights
at the ends of their paths, looked up by a join on the states.

Null texts count like empty ones, a null language as ``und``.  Rows that repeat are
counted each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketflow.functions.joins import broadcast_if_small
from basketflow.functions.ranking import top_n
from basketflow.llm.batches import HELD_WORDS, WordHashes, mixed, slices
from basketflow.sources.warehouse import materialize

LEAST = 100               # occurrences of a phrase
LONGEST = 5               # words of a phrase
HELD_ARCS = 4_000_000     # phrases that a task gathers before it sorts and sends them
FILTER_BITS = 1 << 26     # of the bitmap of frequent states: 8 MB at any input size
LABEL_RANGES = 64         # over which the arcs of one state are spread

_END, _NOTHING = 0, 1     # codes of a piece's end and of the gap between two blanks
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_SPLIT = bytes.maketrans(_BREAKS + b"\t", b"\n" * len(_BREAKS) + b" ")


def tokens(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), with line ends where a piece ends and empty ones between blanks."""
    return (text or "").encode().lower().translate(_SPLIT).replace(b"\n", b" \n ").split(b" ")


def start_state(lang: str) -> int:
    return xxh64_intdigest(lang.encode(), 7)


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, code, n) of all words; ``texts`` holds (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in chain(slices(batches), [None]):
            if batch is not None:
                for lang, text in zip(batch.column(0), batch.column(1)):
                    counts.setdefault(lang.as_py(), Counter()).update(tokens(text.as_py()))
                if sum(map(len, counts.values())) < HELD_WORDS:
                    continue
            for lang, found in counts.items():
                del found[b"\n"], found[b""]
                words = list(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string()),
                     pa.array(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)),
                     pa.array(found.values(), pa.int64())], ["lang", "word", "code", "n"])
            counts = {}

    return texts.mapInArrow(count, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(
        F.sum("n").alias("n"))


def _paths(start: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """States reached from ``start`` by the words of each row of ``labels``."""
    state = start
    for k in range(labels.shape[1]):
        state = mixed(state) + labels[:, k]
    return state


def state_filter(states: DataFrame) -> np.ndarray:
    """Bitmap of the states' last bits; what is collected is bounded by its size."""
    place = F.col("state").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = states.select(F.shiftright(place, 6).alias("at"), F.expr(
        "shiftleft(1L, cast(state & 63 as int))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits"))
    bitmap, found = np.zeros(FILTER_BITS // 64, np.int64), words.toArrow()
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def phrase_arcs(texts: DataFrame, words: int, frequent: np.ndarray, least: int = LEAST) -> DataFrame:
    """(state, word, n) of all phrases of ``words`` words that occur ``least`` times.

    ``frequent`` is the bitmap of the states of frequent phrases one word shorter.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bitmap, states, labels, held = WordHashes(), shared.value, [], [], 0
        for batch in chain(slices(batches), [None]):
            if batch is not None:
                hashes[b"\n"], hashes[b""] = _END, _NOTHING
                streams = [hashes.codes(tokens(text.as_py()) + [b"\n"]) for text in batch.column(1)]
                start = np.repeat(np.array([start_state(lang.as_py()) for lang in batch.column(0)], np.uint64),
                                  [len(s) for s in streams])
                codes = np.concatenate(streams)
                start, codes = start[codes != _NOTHING], codes[codes != _NOTHING]
                state, inside = mixed(start) + codes, codes != _END
                for k in range(1, words - 1):
                    state, inside = mixed(state[:-1]) + codes[k:], inside[:-1] & (codes[k:] != _END)
                last = state & np.uint64(FILTER_BITS - 1)
                inside &= bitmap[last >> np.uint64(6)] >> (last & np.uint64(63)) & np.uint64(1) > 0
                at = np.flatnonzero(inside[:-1] & inside[1:])
                states.append(state[at])
                labels.append(codes[at + words - 1])
                held += len(at)
                if held < HELD_ARCS:
                    continue
            if held:
                state, label = np.concatenate(states), np.concatenate(labels)
                _, first, n = np.unique(mixed(state) + label, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(state[first].view(np.int64)), pa.array(
                    label[first].view(np.int64)), pa.array(n)], ["state", "label", "n"])
                states, labels, held = [], [], 0

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.array([], np.int64)] * 3  # the last arc, which the next batch may go on with
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = [np.r_[old, new.to_numpy()] for old, new in zip(rest, batch.columns)]
            state, label, n = rest
            if len(n):
                begins = np.flatnonzero(np.r_[True, (state[1:] != state[:-1]) | (label[1:] != label[:-1])])
                state, label, n = state[begins], label[begins], np.add.reduceat(n, begins)
                whole = len(n) - (batch is not None)
                rest = [state[whole:], label[whole:], n[whole:]]
                keep = np.flatnonzero(n[:whole] >= least)
                yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (state, label, n)], ["state", "label", "n"])

    schema = "state long, label long, n long"
    ranges = ["state", F.pmod("label", F.lit(LABEL_RANGES))]
    return texts.mapInArrow(shard, schema).repartition(*ranges).sortWithinPartitions("state", "label").mapInArrow(unite, schema)


def _with_parts(phrases: DataFrame, words: int) -> DataFrame:
    """``phrases`` with the ``parts`` of each cut: the states of the first k words and of the rest."""

    @F.arrow_udf("array<struct<k: int, first: long, rest: long>>")
    def parts(langs: pa.Array, labels: pa.Array) -> pa.Array:
        start = np.array([start_state(lang.as_py()) for lang in langs], np.uint64)
        codes = labels.flatten().to_numpy().view(np.uint64).reshape(-1, words)
        states = [(k, _paths(start, codes[:, :k]), _paths(start, codes[:, k:])) for k in range(1, words)]
        rows = pa.StructArray.from_arrays(
            [pa.array(np.tile(np.arange(1, words, dtype=np.int32), len(start))),
             *(pa.array(np.column_stack([s[side] for s in states]).ravel().view(np.int64)) for side in (1, 2))],
            ["k", "first", "rest"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(start) + 1, dtype=np.int32) * (words - 1)), rows)

    return phrases.withColumn("parts", parts("lang", "labels"))


def frequent_phrases(texts: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Words per language (lang, total), and all phrases (lang, state, phrase, labels, n, parts) from one word on."""
    spark = texts.sparkSession
    words = materialize(word_counts(texts), spark, "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))

    @F.arrow_udf("long")
    def first_state(langs: pa.Array, codes: pa.Array) -> pa.Array:
        start = np.array([start_state(lang.as_py()) for lang in langs], np.uint64)
        return pa.array((mixed(start) + codes.to_numpy().view(np.uint64)).view(np.int64))

    level = materialize(words.where(F.col("n") >= least).select(
        "lang", first_state("lang", "code").alias("state"), F.col("word").alias("phrase"), F.array("code").alias("labels"),
        "n", F.lit(None).cast("array<struct<k: int, first: long, rest: long>>").alias("parts")), spark, "phrases")
    vocabulary = broadcast_if_small(level.select("lang", F.col("labels")[0].alias("label"), F.col("phrase").alias("word")))
    found = level
    for size in range(2, longest + 1):
        arcs = phrase_arcs(texts, size, state_filter(level), least)
        grown = arcs.join(broadcast_if_small(level.select("lang", "state", "phrase", "labels")), "state").join(
            vocabulary, ["lang", "label"]).select(
            "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.array_append("labels", F.col("label")).alias("labels"), "n")
        level = materialize(_with_parts(grown, size).select(
            "lang", _end_state(size).alias("state"), "phrase", "labels", "n", "parts"), spark, "phrases")
        found = found.union(level)
        if level.isEmpty():
            break
    return totals, found


def _end_state(words: int) -> Column:
    @F.arrow_udf("long")
    def end(langs: pa.Array, labels: pa.Array) -> pa.Array:
        start = np.array([start_state(lang.as_py()) for lang in langs], np.uint64)
        return pa.array(_paths(start, labels.flatten().to_numpy().view(np.uint64).reshape(-1, words)).view(np.int64))

    return end("lang", "labels")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 longest: int = LONGEST, per_lang: int = 2000) -> DataFrame:
    """The best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts at the cut with the
    lowest score floor(1000 a n / (l r)), ``n`` the language's words.  Phrases that
    occur only inside a longer one are left out.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    totals, phrases = frequent_phrases(texts, least, longest)
    counts = broadcast_if_small(phrases.select("state", "n"))
    several = phrases.where("parts is not null")
    # A phrase is inside a longer one if a single further word, before or after it, leaves its count as it is.
    longer = several.where(F.size("parts") > 1).select("n", F.explode(F.array(
        F.element_at("parts", -1)["first"], F.col("parts")[0]["rest"])).alias("state"))
    longer = longer.groupBy("state").agg(F.max("n").alias("most"))
    alone = several.join(longer, "state", "left").where("most is null or most < n")
    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), F.explode("parts").alias("cut")).select(
        "lang", "phrase", "a", "cut.*")
    cuts = cuts.join(counts.select(F.col("state").alias("first"), F.col("n").alias("l")), "first").join(
        counts.select(F.col("state").alias("rest"), F.col("n").alias("r")), "rest").join(
        F.broadcast(totals.select("lang", F.col("total").alias("n"))), "lang")
    exact = "cast({} as decimal(19, 0)) * cast({} as decimal(19, 0))"
    score = F.expr(f"({exact.format('a', 'n')} * 1000) div ({exact.format('l', 'r')})")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = top_n(lowest, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], per_lang)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
