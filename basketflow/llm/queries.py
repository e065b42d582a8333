"""The operators over a data folder's ``documents``, ``pages``, ``embeddings`` and ``labels``.

Each function takes (spark, data_dir) and returns one DataFrame over the whole
table.  The tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import (
    bpe,
    collocations,
    filter_audit,
    lm_scoring,
    main_text,
    packing,
    quality_rules,
    resharding,
    signature_join,
    simhash,
    threshold_search,
    toxicity,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.quality_columns(table(spark, data_dir, "documents").select("doc_id", "text"))
    m = F.col("quality.measures")
    return judged.select("doc_id", *[m[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")],
        "quality.base_failed", "quality.kept")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    tokenizer_file = word_tokenizer()

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = bpe.TextEncoder(tokenizer_file), bpe.TextDecoder(tokenizer_file)
        for texts in batches:
            rows = []
            for text in texts:  # one at a time: ids and decoded text of a batch would take many times its size
                ids = np.frombuffer(encoder.encode(text.as_py()), "<u4").tolist()
                rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             sha256(decoder.decode(ids).encode()).hexdigest()))
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int64(), pa.string(), pa.string()))], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, data_dir, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: str) -> Column:
    """Rows that no classifier is fitted on, about a third."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted on labelled rows outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in fixed-length training sequences."""
    return packing.pack(table(spark, data_dir, "documents"), word_tokenizer())


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives with a record index, and report what they hold when read back."""
    records = warc.read_records(warc.archive_pages(table(spark, data_dir, "pages")), payloads=False)
    return records.select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other rows by inner product of the scaled-down embeddings, for every twentieth row."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))  # NaN is above
    rows = table(spark, data_dir, "embeddings").where(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    found = threshold_search.top_k(rows, F.col("vec_id") % 20 == 0, 20, "vec_id", "vector")
    return found.withColumnRenamed("id", "vec_id")


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the documents from 16 shards, dealt by text hash, to 24 of near equal bytes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    shards = resharding.reshard(docs, F.pmod(F.xxhash64("text"), F.lit(16)).cast("int"), 16, 24)
    return resharding.shard_contents(shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a window network trained on all of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return lm_scoring.pseudo_likelihood(docs, lm_scoring.fit(docs)).withColumn(
        "mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html"), main_text.fit(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order, and the labelled documents they cost."""
    failures = filter_audit.text_failures(table(spark, data_dir, "documents"))
    flags = filter_audit.with_marks(failures, table(spark, data_dir, "labels"), "doc_id",
                                    [F.col("quality") == 1, F.col("toxic") == 1])
    report = filter_audit.order_report(filter_audit.removals(flags, 5, 2), "ABCDE")
    return report.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                         F.col("marked")[0].alias("good_lost"), F.col("marked")[1].alias("toxic_lost"), "shapley")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return signature_join.similar_groups(table(spark, data_dir, "documents"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))
