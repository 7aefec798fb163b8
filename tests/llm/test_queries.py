"""The operators as they are applied to whole tables, column by column against plain versions.

The tables are small and hold nulls, repeated rows and repeated keys.
"""

import hashlib
import os
import zlib

import numpy as np
import plain
import pytest
import tiktoken

from conftest import data_root
from orderlens.llm import bpe, queries

ROOT = data_root("odd")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{ROOT}/documents.parquet").collect()


@pytest.fixture(scope="module")
def texts(documents):
    return [(row.doc_id, row.text) for row in documents]


def rows_of(df, *names):
    return sorted((tuple(row[name] for name in names) for row in df.select(*names).collect()), key=repr)


def same(found, expected):
    assert found == sorted(map(tuple, expected), key=repr)


def listed(spans):
    return ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans)


def test_encoded_documents(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [(doc_id, text or "", reference.encode_ordinary(text or "")) for doc_id, text in texts]
    expected = [(doc_id, len(found), hashlib.sha256(np.array(found, "<u4").tobytes()).hexdigest(), plain.digest(text)) for doc_id, text, found in ids]
    same(rows_of(queries.encoded_documents(spark, ROOT), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"), expected)


def test_nearest_embeddings(spark):
    vectors = [(row.vec_id, row.embedding) for row in spark.read.parquet(f"{ROOT}/embeddings.parquet").collect()]
    asked = sorted({vec_id for vec_id, _ in vectors if vec_id % 50 == 0})
    expected = {(query, near): score for query, _, near, score in plain.neighbours(vectors, asked)}
    found = {(row.query_id, row.vec_id): row.score for row in queries.nearest_embeddings(spark, ROOT).collect()}
    assert len(found.keys() & expected.keys()) >= 0.9 * len(expected)
    assert all(score == pytest.approx(expected[pair]) for pair, score in found.items() if pair in expected)


def test_personal_data(spark, texts):
    expected = []
    for doc_id, text in texts:
        spans = plain.personal_data(text)
        counts = [sum(kind == one for kind, _, _ in spans) for one in ("email", "ip", "card", "phone")]
        expected.append((doc_id, *counts, plain.digest(listed(spans))))
    found = queries.personal_data(spark, ROOT)
    same(rows_of(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"), expected)


def test_duplicate_documents(spark, texts):
    found = queries.duplicate_documents(spark, ROOT)
    same(rows_of(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256"), plain.duplicates(texts))


def test_document_toxicity(spark, texts):
    found = rows_of(queries.document_toxicity(spark, ROOT), "doc_id", "held_out", "score", "predicted")
    assert [row[0] for row in found] == [doc_id for doc_id, _ in sorted(texts, key=lambda row: repr((row[0],)))]
    for doc_id, held_out, score, predicted in found:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_near_copy_components(spark, texts):
    found = queries.near_copy_components(spark, ROOT)
    same(rows_of(found, "doc_id", "n_shingles", "component_id"), plain.near_components(texts, 4, 85))


def test_mixed_sources(spark, documents):
    sizes, taken = {}, {}
    for row in documents:
        sizes[row.source] = sizes.get(row.source, 0) + len(plain.words(row.text))
    targets = plain.targets(sizes)
    largest = max(len(plain.words(row.text)) for row in documents)
    source = {row.doc_id: row.source for row in documents}
    found = queries.mixed_sources(spark, ROOT).collect()
    assert sorted((row.doc_id, row["size"]) for row in found) == sorted((row.doc_id, len(plain.words(row.text))) for row in documents)
    for row in found:
        name = source[row.doc_id]
        assert row.source_size == sizes[name] and row.target == pytest.approx(targets[name]) and row.taken <= 3 * row["size"]
        taken[name] = taken.get(name, 0) + row.taken
    assert all(abs(taken[name] - targets[name]) <= largest for name in sizes)


def test_documents_without_common_lines(spark, texts):
    expected = [(*row[:3], plain.digest(row[3])) for row in plain.common_lines(texts, 10)]
    same(rows_of(queries.documents_without_common_lines(spark, ROOT), "doc_id", "n_lines", "n_dropped", "kept_sha256"), expected)


def test_documents_without_repeats(spark, texts):
    expected = [(*row[:3], plain.digest(row[3])) for row in plain.repeated_windows(texts, 35)]
    same(rows_of(queries.documents_without_repeats(spark, ROOT), "doc_id", "n_words", "n_removed", "kept_sha256"), expected)


def test_source_divergence(spark, documents):
    expected = plain.divergence([(row.text, row.lang, row.source) for row in documents])
    same(rows_of(queries.source_divergence(spark, ROOT), "lang", "source", "part", "item", "value", "rank"), expected)


def test_benchmark_sources(spark, texts):
    items = [(row.item_id, row.text) for row in spark.read.parquet(f"{ROOT}/benchmark.parquet").collect()]
    same(rows_of(queries.benchmark_sources(spark, ROOT), "item_id", "rank", "doc_id", "score"), plain.ranked_search(texts, items))
