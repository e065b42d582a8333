"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists (name, function) in order.  A function takes (spark, docs,
data_dir) and returns the documents it keeps, with the columns of ``docs``; the
last one returns the packed pieces.  Each result is written as Parquet and read
again as the next stage's input, so a lost executor never reaches back further
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm import packing, quality_rules, simhash, toxicity
from basketflow.llm.queries import held_out, table, word_tokenizer
from basketflow.sources.warehouse import materialize


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fitted on all labelled documents: those that earlier stages reject are examples too."""
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id"))
    return toxicity.drop_toxic(docs, toxicity.fit(table(spark, data_dir, "documents"), labels))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("toxicity", harmless),
    ("near-duplicates", distinct_texts),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
