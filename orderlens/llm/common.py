"""Text, hashing and storage helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.storage import shared_root

#: Rows turned into Python objects at a time.
SLICE_ROWS = 256
#: Rows that Spark hands to Python at a time while a result is stored; texts can be long.
BATCH_ROWS = 1000

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def read_parquet(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    The files survive the loss of any executor. They stay in the folder named by
    ``spark.checkpoint.dir`` like other checkpoints do.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/orderlens/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive word hashes; order matters."""
    grams = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for offset in range(length):
        grams = mixed(grams + words[offset : offset + len(grams)])
    return grams
