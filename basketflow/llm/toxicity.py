"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the character n-grams inside its distinct lower-case
words, hashed to buckets; a bucket's value is the number of distinct words that
hold it.  As in naive Bayes support vector machines, each feature is scaled by
its log-count ratio between toxic and other training texts before a logistic
regression weighs it.  Only the features with the strongest evidence stay, so
long harmless texts don't add up noise.

A text's score is a sum over its distinct words, so each word is scored once per
task.  Null and empty texts get the score of a text without evidence.

The classifier is fitted on at most ``SAMPLE_ROWS`` labelled texts, picked by a
hash of their id; everything is scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.sources.warehouse import materialize

SAMPLE_ROWS = 10_000     # labelled texts that the classifier is fitted on, at most
SIZES = (3, 4, 5)        # characters per n-gram; a word's ends count as one character each
BUCKETS = 1 << 20
FEATURES = 1_000         # buckets kept, by how surely their shares of the two classes differ
SMOOTHING = 1.0
THRESHOLD = 0.7          # least score of a text that counts as toxic
PENALTY = 1e-3           # on squared weights
STEPS = 400
CACHED_WORDS = 800_000   # distinct words scored by a task before it starts afresh


@dataclass
class ToxicityModel:
    weights: dict[int, float]   # per bucket: regression weight times log-count ratio
    intercept: float


def word_buckets(word: str) -> set[int]:
    """Buckets of the n-grams of one word."""
    marked = f" {word} ".encode()
    return {crc32(marked[i:i + n]) % BUCKETS for n in SIZES for i in range(len(marked) - n + 1)}


def text_buckets(text: str | None) -> Counter:
    """Number of distinct words for each bucket of a text."""
    return Counter(b for word in set((text or "").lower().split()) for b in word_buckets(word))


def fit_weights(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, toxic: np.ndarray,
                n_features: int) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps on sparse (row, column, value) triples.

    Both classes weigh the same in sum, however rare toxic texts are.
    """
    n = len(toxic)
    weight = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    norms = np.bincount(rows, values * values, n) + 1
    rate = 4.0 / float(weight @ norms)
    w, b = np.zeros(n_features), 0.0
    ahead, ahead_b = w, b
    for step in range(STEPS):
        margin = np.bincount(rows, values * ahead[cols], n) + ahead_b
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
        new = ahead - rate * (np.bincount(cols, values * error[rows], n_features) + PENALTY * ahead)
        new_b = ahead_b - rate * float(error.sum())
        pull = step / (step + 3)
        ahead, ahead_b = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b = new, new_b
    return w, b


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many toxic and in how many other texts each bucket occurs."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic, np.fromiter(text_buckets(text), np.int64)] += 1
    found = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts[::-1, found])],
                                     ["bucket", "toxic", "other"])


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> ToxicityModel:
    """Fit on ``texts`` (id, text) whose id has a ``toxic`` label of 0 or 1 in ``labels``.

    Without texts of both classes there is nothing to learn: every score is then 0.5.
    """
    spark = texts.sparkSession
    sample = (labels.where(F.col("toxic").isin(0, 1)).select(id_col, F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_ROWS))
    rows = materialize(texts.select(id_col, "text").join(F.broadcast(sample), id_col)
                       .select("text", "toxic"), spark, "toxicity-sample")
    n_toxic, n = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < n_toxic < n:
        return ToxicityModel({}, 0.0)
    counts = rows.mapInArrow(_counted, "bucket long, toxic long, other long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = materialize(counts, spark, "toxicity-counts")
    toxic_sum, other_sum = counts.agg(F.sum(F.col("toxic") + SMOOTHING), F.sum(F.col("other") + SMOOTHING)).first()
    share = (F.col("toxic") + F.col("other") + 1) / (n + 2)
    surety = F.abs(F.col("toxic") / n_toxic - F.col("other") / (n - n_toxic)) / F.sqrt(share * (1 - share))
    ratio = F.log((F.col("toxic") + SMOOTHING) / toxic_sum) - F.log((F.col("other") + SMOOTHING) / other_sum)
    kept = counts.select("bucket", surety.alias("surety"), ratio.alias("ratio")).orderBy(
        F.desc("surety"), "bucket").limit(FEATURES).toPandas()
    place = {int(b): i for i, b in enumerate(kept["bucket"])}

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{place[b]: c for b, c in text_buckets(t).items() if b in place}
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([list(x) for x in found], pa.list_(pa.int32())),
                 pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))], ["toxic", "cols", "n"])

    data = rows.mapInArrow(selected, "toxic int, cols array<int>, n array<int>").toPandas()
    at = np.repeat(np.arange(len(data)), data["cols"].map(len))
    cols = np.concatenate([np.asarray(x, np.int64) for x in data["cols"]])
    ratios = kept["ratio"].to_numpy()
    values = np.concatenate([np.asarray(x, float) for x in data["n"]]) * ratios[cols]
    weights, intercept = fit_weights(at, cols, values, data["toxic"].to_numpy(float), len(kept))
    return ToxicityModel({b: float(weights[i] * ratios[i]) for b, i in place.items()}, intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1, higher if more likely toxic."""
    weights, intercept = model.weights, model.intercept

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for texts in batches:
            sums = []
            for text in texts.to_pylist():
                if len(known) > CACHED_WORDS:
                    known = {}
                words = set((text or "").lower().split())
                for word in words.difference(known):
                    known[word] = sum(weights[b] for b in word_buckets(word) if b in weights)
                sums.append(sum(sorted(map(known.__getitem__, words))))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + intercept, -500, 500))))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below the threshold, with their columns as they came."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
