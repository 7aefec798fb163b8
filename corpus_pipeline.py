"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes the documents that its predecessor kept. Between stages the documents
are written to the shared folder and read again, so a lost executor costs one stage at most.

Null and empty texts count as equal, so one of them stays. Rows that repeat an id and its text stay once. Rows that repeat an id with
other texts are judged by their own text, except that near copies are settled per id: an id stays or goes with all its
texts. Documents without an id are kept unless they equal a document with one. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, exact_dedup, mixing, similarity_join, toxicity
from orderlens.llm.common import read_parquet, stored

#: Documents that score this high are rejected.
TOXIC_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject toxic documents, as the labels of the corpus teach."""
    model = toxicity.fit_toxicity(docs, read_parquet(spark, root, "labels"))
    return docs.where(toxicity.toxicity_column(model, F.col("text")) < TOXIC_SCORE)


def _once(docs: DataFrame) -> DataFrame:
    """Rows that repeat an id and its text stay once."""
    return docs.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).drop("text_hash")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.sha2(lower.cast("binary"), 256) == F.col("text_sha256"))
    return _once(docs.join(kept, same, "left_semi"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its five-word sequences."""
    first = similarity_join.similar_documents(docs, words=5, percent=80).where("doc_id <=> component_id")
    first = first.select(F.col("doc_id").alias("first_id"))
    return _once(docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    mixed = docs.join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the digest of the text that they decode to."""
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_texts(docs, ranks, decode=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; returns the tokenized mix."""
    docs = read_parquet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
