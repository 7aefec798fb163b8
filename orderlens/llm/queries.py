"""The corpus operators applied to whole tables, with the settings used in production.

Every function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import ann, bpe, divergence, exact_dedup, lexical_search, line_dedup, mixing, pii, secrets, similarity_join, substring_dedup, toxicity
from orderlens.llm.common import read_parquet, stored


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.encode_texts(read_parquet(spark, root, "documents"), ranks, decode=True)
    digests = decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return stored(digests, "token-digests")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = read_parquet(spark, root, "embeddings")
    return ann.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents and the one that stays."""
    return exact_dedup.exact_duplicates(read_parquet(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    documents, labels = read_parquet(spark, root, "documents"), read_parquet(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scores = stored(toxicity.score_toxicity(documents, model), "toxicity-scores")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "worst_score",
        "worst_sentence",
    )


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their 4-word shingles."""
    found = similarity_join.similar_documents(read_parquet(spark, root, "documents"), words=4, percent=85)
    return found.withColumnRenamed("n_grams", "n_shingles")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the source mix takes of every document."""
    mix = mixing.mix_sources(read_parquet(spark, root, "documents"), weights=(5, 2, 1), most_epochs=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that every document loses because ten or more documents have them."""
    cut = line_dedup.drop_common_lines(read_parquet(spark, root, "documents"), least_documents=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 35 words found elsewhere."""
    cut = substring_dedup.remove_repeats(read_parquet(spark, root, "documents"), length=35)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256", "repeats")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    one = lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["stop"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict kinds, and all spans."""
    found = pii.find_personal_data(read_parquet(spark, root, "documents"))
    strict = F.filter("spans", lambda span: span["strict"])
    return found.select(
        "doc_id",
        *(_counted(strict, kind) for kind in pii.STRICT),
        F.sha2(_listed(strict), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of every language, and the words that mark each source."""
    return divergence.source_divergence(read_parquet(spark, root, "documents"), least_documents=10, most_terms=10)


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.ranked_search(read_parquet(spark, root, "documents"), read_parquet(spark, root, "benchmark"), k=50)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and digest of the strict kinds, and all spans."""
    found = secrets.find_secrets(read_parquet(spark, root, "documents"))
    strict = F.col("strict")
    return found.select(
        "doc_id",
        *(_counted(strict, kind) for kind in secrets.STRICT),
        F.sha2(_listed(strict), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat(strict, F.col("linked")))).alias("spans"),
    )
