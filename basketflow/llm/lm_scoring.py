"""Masked pseudo-likelihood of texts under a bidirectional window network.

The network predicts a word from the four words on each side of it.  A text's score
is the sum of its words' log-probabilities, each word masked in turn.

*Words.*  A word that occurs ``LEAST`` times in the corpus has vectors of its own.  If
these are more than ``VOCABULARY`` words, it has to occur more often, so that the network
fits into one machine however large the corpus.  A rarer word, of which a network could
learn little, shares vectors with rare words of the same ending, and pays for its own
share among them.  These shares are too many for one machine, so they are joined to
the texts' words.

*Network.*  The neighbours' vectors, weighted by place, make a hidden layer.  From it,
yes-or-no decisions lead down a Huffman tree to the word, so probabilities sum to 1
over all words at a cost that follows a word's code length.  Before training, the
decisions have the odds of the corpus: the network starts as a unigram model.

*Training.*  The texts are dealt by their hash into parts of about ``PART_WORDS`` words.
A copy of the network is trained on each; Spark averages the changes, ``ROUNDS`` times
in one pass over the corpus.  The result doesn't depend on the number of machines or
cores.  The model has to fit into a Python worker.

Null and empty texts have no words: their sum is 0 and their mean null.  Rows that repeat
are counted and scored each time.  Columns of the input with the names of the results are
replaced by them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.batches import runs, slices
from basketflow.sources.warehouse import materialize

LEAST = 20              # occurrences of a word with vectors of its own
VOCABULARY = 200_000    # words with vectors of their own, at most
ENDING = 3              # characters by which rarer words are grouped
WINDOW = 4              # words on each side
SIZE = 16               # of a vector; the hidden layer's last unit is always 1
ROUNDS = 3
RATE = 0.1
PART_WORDS = 2_000_000  # that one copy of the network is trained on
STEP_WORDS = 2048       # words between two updates
DENSE = 128             # decisions nearest to the root, computed for all words at once
BLOCK = 2048            # vectors that travel together
PIECE = 128             # rows multiplied at once; for more, threads start that mostly wait and use a core each
HELD_WORDS = 200_000    # distinct words that a task counts or remembers at a time


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch[0].to_pylist():
                counts.update((text or "").lower().split())
                if len(counts) > HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], ["word", "n"])
                    counts = Counter()
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Coder:
    """Numbers of words: their place in the vocabulary, then the groups of rarer words."""

    def __init__(self, vocabulary: list[str], groups: int):
        self.vocabulary, self.groups = vocabulary, groups
        self.known = {w: i for i, w in enumerate(vocabulary)}

    def codes(self, words: list[str]) -> np.ndarray:
        if len(self.known) > len(self.vocabulary) + HELD_WORDS:
            self.known = {w: i for i, w in enumerate(self.vocabulary)}
        for word in set(words).difference(self.known):
            self.known[word] = len(self.vocabulary) + zlib.crc32(word[-ENDING:].encode()) % self.groups
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))

    def stream(self, texts: list[list[str]]) -> np.ndarray:
        """All texts' codes, with a window of edges (-1) before, between and after them."""
        edge = np.full(WINDOW, -1, np.int32)
        return np.concatenate([edge, *(part for words in texts for part in (self.codes(words), edge))])


def huffman_tree(n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paths to the leaves with weights ``n``, and the log odds of each decision.

    Leaf i's path is ``branches[starts[i]:starts[i + 1]]``; a branch is twice the
    decision's number, plus 1 for yes.  Heavier decisions have lower numbers.
    """
    leaves = len(n)
    order = np.argsort(n, kind="stable")
    weight = [*n[order].tolist(), *[0.0] * (leaves - 1)]
    up = np.zeros(2 * leaves - 1, np.int64)
    odds = np.zeros(leaves - 1, np.float32)
    leaf, inner = 0, leaves
    for new in range(leaves, 2 * leaves - 1):
        pair = []
        for _ in range(2):
            if leaf < leaves and (inner >= new or weight[leaf] <= weight[inner]):
                pair.append(leaf)
                leaf += 1
            else:
                pair.append(inner)
                inner += 1
        no, yes = pair
        number = 2 * leaves - 2 - new
        weight[new] = weight[no] + weight[yes]
        odds[number] = np.log(weight[yes] / weight[no])
        up[no], up[yes] = 2 * number, 2 * number + 1
    at, who, levels = np.arange(leaves), order, []
    while len(at) and leaves > 1:
        levels.append((who, up[at]))
        at = 2 * leaves - 2 - up[at] // 2
        who, at = who[at < 2 * leaves - 2], at[at < 2 * leaves - 2]
    who = np.concatenate([w for w, _ in levels] or [order[:0]])
    branches = np.concatenate([b for _, b in levels] or [order[:0]])
    starts = np.r_[0, np.cumsum(np.bincount(who, minlength=leaves))]
    return branches[np.lexsort((branches, who))].astype(np.int32), starts, odds


class Network:
    """Vectors of words, places and decisions in one table, and the tree."""

    def __init__(self, n: np.ndarray, seed: int = 7):
        self.branches, self.starts, odds = huffman_tree(n)
        near = np.r_[0, np.cumsum(self.branches < 2 * DENSE)]
        self.middle = self.starts[:-1] + near[self.starts[1:]] - near[self.starts[:-1]]
        self.words, self.decisions = len(n) + 1, len(n) + 1 + 2 * WINDOW
        self.table = np.zeros((self.decisions + len(odds), SIZE), np.float32)
        self.table[:self.words] = np.random.default_rng(seed).normal(0, 0.3, (self.words, SIZE))
        self.table[self.words:self.decisions] = 0.5
        self.table[self.decisions:, -1] = odds

    @classmethod
    def of(cls, state: dict, learn: bool = False) -> Network:
        """A network with the attributes of another; one that learns has a table of its own."""
        new = object.__new__(cls)
        new.__dict__ |= state
        if learn:
            new.table, new.squares = state["table"].copy(), np.full(len(state["table"]), 1e-2, np.float32)
            new.slots = np.zeros(len(new.table), np.int32)
        return new

    def _paths(self, codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each decision on the codes' paths: whose it is, its number, and 1 for yes or -1."""
        length = (last - first)[codes]
        whose = np.repeat(np.arange(len(codes)), length)
        branch = self.branches.take(np.arange(len(whose)) + np.repeat(first[codes] - np.cumsum(length) + length, length))
        return whose, branch >> 1, ((branch & 1) * 2 - 1).astype(np.float32)

    def run(self, stream: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log-probability of each code of the stream but the first and last window; 0 for edges and when learning."""
        inner = stream[WINDOW:-WINDOW]
        at = np.flatnonzero(inner >= 0)
        codes, result = inner[at], np.zeros(len(inner))
        if not len(codes):
            return result
        rows = np.where(stream < 0, self.words - 1, stream)  # edges have a vector too
        vectors, places = self.table.take(rows, 0), self.table[self.words:self.decisions]
        shifts = [k for k in range(2 * WINDOW + 1) if k != WINDOW]
        hidden = sum(vectors[k:k + len(inner)] * place for k, place in zip(shifts, places))
        hidden = np.tanh(hidden[at])
        hidden[:, -1] = 1
        out = self.table[self.decisions:]
        near = out[:DENSE]
        whose, number, sign = self._paths(codes, self.starts[:-1], self.middle)
        cells = whose * len(near) + number
        x = _times(hidden, near.T).take(cells) * sign
        far_whose, far, far_sign = self._paths(codes, self.middle, self.starts[1:])
        far_hidden, far_out = hidden.take(far_whose, 0), out.take(far, 0)
        far_x = np.einsum("ij,ij->i", far_hidden, far_out) * far_sign
        against, far_against = np.exp(-np.maximum(x, -80)), np.exp(-np.maximum(far_x, -80))  # odds
        if not learn:
            result[at] = -np.bincount(whose, np.log1p(against), len(codes)) - np.bincount(
                far_whose, np.log1p(far_against), len(codes))
        else:
            error = np.zeros((len(codes), len(near)), np.float32)
            error.ravel()[cells] = sign * against / (1 + against)
            far_error = (far_sign * far_against / (1 + far_against))[:, None]
            back = _times(error, near)
            if len(far):
                _add_rows(back, far_whose, far_error * far_out)
            back *= 1 - hidden * hidden
            spread = np.zeros((len(inner), SIZE), np.float32)
            spread[at] = back
            to_words, to_places = np.zeros_like(vectors), np.empty_like(places)
            for i, k in enumerate(shifts):
                to_words[k:k + len(inner)] += spread * places[i]
                to_places[i] = np.einsum("ij,ij->j", spread, vectors[k:k + len(inner)])
            self._move(np.arange(len(near)) + self.decisions, sum(
                error[i:i + PIECE].T @ hidden[i:i + PIECE] for i in range(0, len(hidden), PIECE)))
            self._move(*self._summed(far + self.decisions, far_error * far_hidden))
            self._move(np.arange(self.words, self.decisions), to_places)
            self._move(*self._summed(rows, to_words))
        return result

    def _summed(self, rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row of the table once, with the sum of its values."""
        self.slots[rows] = np.arange(len(rows))
        once = rows[self.slots[rows] == np.arange(len(rows))]
        self.slots[once] = np.arange(len(once))
        total = np.zeros((len(once), SIZE), np.float32)
        _add_rows(total, self.slots[rows], values)
        return once, total

    def _move(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Adagrad with one rate for each vector."""
        self.squares[rows] += np.einsum("ij,ij->i", gradient, gradient) / SIZE
        self.table[rows] += gradient * (RATE / np.sqrt(self.squares[rows]))[:, None]

    def run_all(self, stream: np.ndarray, learn: bool = False) -> np.ndarray:
        inner = len(stream) - 2 * WINDOW
        return np.concatenate([np.zeros(0), *(self.run(stream[i:min(i + STEP_WORDS, inner) + 2 * WINDOW], learn)
                                              for i in range(0, inner, STEP_WORDS))])


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    result = np.empty((len(rows), matrix.shape[1]), np.float32)
    for i in range(0, len(rows), PIECE):
        np.matmul(rows[i:i + PIECE], matrix, out=result[i:i + PIECE])
    return result


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row; as complex numbers, two columns take one pass."""
    pairs, values = total.view(np.complex64), values.view(np.complex64)
    for column in range(pairs.shape[1]):
        np.add.at(pairs[:, column], rows, values[:, column])


def _words(batch: pa.Array) -> Iterator[list[list[str]]]:
    for at in range(0, len(batch), 256):
        yield [(t or "").lower().split() for t in batch[at:at + 256].to_pylist()]


def train_round(texts: DataFrame, parts: int, coder: tuple[list[str], int], network: Network) -> None:
    """Train a copy of the network on each part of ``texts`` (part, text) and add the mean of their changes."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((coder, vars(network)))  # workers may lack this package

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, state = Coder(*shared.value[0]), shared.value[1]
        own, part = None, None

        def changes() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(own.table), BLOCK):
                change = (own.table[at:at + BLOCK] - state["table"][at:at + BLOCK]).astype(np.float16)
                if change.any():
                    yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([change.tobytes()])], ["at", "change"])

        for batch in slices(batches):
            for rows in runs(iter([batch]), 1):
                if own is None or rows["part"][0].as_py() != part:
                    if own is not None:
                        yield from changes()
                    own, part = Network.of(state, learn=True), rows["part"][0].as_py()
                own.run_all(coder.stream([(t.as_py() or "").lower().split() for t in rows["text"]]), learn=True)
        if own is not None:
            yield from changes()

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        total = changed = 0
        for change in rows["change"]:
            change = np.frombuffer(change, np.float16).reshape(-1, SIZE).astype(float)
            total, changed = total + change, changed + change.any(axis=1, keepdims=True)
        mean = (total / np.maximum(changed, 1)).astype(np.float32)
        return pd.DataFrame({"at": rows["at"][:1], "change": [mean.tobytes()]})

    changes = texts.repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.xxhash64("text"), "text").mapInArrow(
        train, "at long, change binary")
    for row in changes.groupBy("at").applyInPandas(average, "at long, change binary").toLocalIterator():
        network.table[row.at:row.at + BLOCK] += np.frombuffer(row.change, np.float32).reshape(-1, SIZE)
    shared.destroy()


@dataclass
class WindowModel:
    vocabulary: list[str]
    group_counts: np.ndarray   # occurrences of the rarer words of each group
    counts: DataFrame          # (word, n) of all words
    network: Network


def _least(counts: DataFrame) -> int:
    """How often a word has to occur to have vectors of its own."""
    words = 0
    for row in counts.where(F.col("n") >= LEAST).groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += row.words
        if words > VOCABULARY:
            return row.n + 1
    return LEAST


def fit(texts: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> WindowModel:
    """Count the words of all texts and train the network on them."""
    counts = materialize(word_counts(texts, text_col), texts.sparkSession, "word-counts")
    least = _least(counts)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    vocabulary = frequent["word"].tolist()
    group_counts = np.zeros(len(vocabulary) // 4 + 64)
    for row in counts.where(F.col("n") < least).groupBy(_group(len(group_counts)).alias("g")).agg(F.sum("n").alias("n")).collect():
        group_counts[row.g] = row.n
    network = Network(np.r_[frequent["n"].to_numpy(float), np.maximum(group_counts, 0.5)])
    parts = max(1, round((frequent["n"].sum() + group_counts.sum()) / (max(1, rounds) * PART_WORDS)))
    dealt = texts.select(F.col(text_col).alias("text")).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts * rounds)))
    for k in range(rounds):
        mine = dealt.where(F.col("part") % rounds == k).select(F.floor(F.col("part") / rounds).cast("int").alias("part"), "text")
        train_round(mine, parts, (vocabulary, len(group_counts)), network)
    return WindowModel(vocabulary, group_counts, counts, network)


def _group(groups: int):
    return (F.crc32(F.right("word", F.lit(ENDING)).cast("binary")) % groups).cast("int")


def pseudo_likelihood(texts: DataFrame, model: WindowModel, text_col: str = "text") -> DataFrame:
    """The other columns of ``texts`` with ``n_words`` and ``log_likelihood`` of each text."""
    spark = texts.sparkSession
    shared: Broadcast = spark.sparkContext.broadcast((model.vocabulary, model.group_counts, vars(model.network)))

    @F.arrow_udf("struct<n_words: long, log_likelihood: double, rare: array<string>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, group_counts, state = shared.value
        network = Network.of(state)
        coder, log_total = Coder(vocabulary, len(group_counts)), np.log(np.maximum(group_counts, 1))
        for batch in batches:
            lengths, sums, rare = [], [], []
            for texts in _words(batch):
                stream = coder.stream(texts)
                found = network.run_all(stream)
                inner = stream[WINDOW:-WINDOW]
                of_group = inner >= len(vocabulary)
                found[of_group] -= log_total[inner[of_group] - len(vocabulary)]
                ends = np.cumsum([len(words) + WINDOW for words in texts])
                lengths += map(len, texts)
                for words, end in zip(texts, ends):
                    own = slice(end - WINDOW - len(words), end - WINDOW)
                    sums.append(float(found[own].sum()))
                    rare.append([words[i] for i in np.flatnonzero(of_group[own])])
            yield pa.StructArray.from_arrays(
                [pa.array(lengths, pa.int64()), pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.string()))],
                ["n_words", "log_likelihood", "rare"])

    kept = [c for c in texts.columns if c not in (text_col, "n_words", "log_likelihood")]
    scored = materialize(texts.select(F.struct(*kept, F.lit(0).alias("_")).alias("kept"), score(F.col(text_col)).alias("s"),
                                      F.monotonically_increasing_id().alias("row")), spark, "text-scores")
    # A word's share of its group is n / total; the totals are in the scores already.
    own = scored.select("row", F.explode("s.rare").alias("word")).join(model.counts, "word").groupBy("row").agg(
        F.sum(F.log("n")).alias("own"))
    return scored.join(own, "row", "left").select(*[F.col("kept")[c].alias(c) for c in kept], "s.n_words", (
        F.col("s.log_likelihood") + F.coalesce("own", F.lit(0.0))).alias("log_likelihood"))
