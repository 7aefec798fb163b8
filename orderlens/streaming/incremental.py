"""Running a streaming aggregation into an update log, and reading its current state.

Batch ``N`` appends its updated rows to ``<log>/batch_id=N``. If a job dies after
writing but before Spark commits the batch, the restarted query replays batch ``N``
from the same input and checkpointed state, so it appends the same rows again; since
the current result is, per key, a row of the highest batch that touched it, the repeat
changes nothing, and no key is lost or counted twice.

So that reading the result does not slow down as batches accumulate, the log can be
compacted: the current result up to batch ``N`` is written as ``<snapshots>/upto=N`` and
later reads take the newest snapshot plus only the batches after it (partition pruning
on ``batch_id`` skips the rest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def stream_source(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files appended to ``folder`` as a stream with a declared schema.

    ``file_glob`` keeps only matching file names (for a folder shared with other
    tables); ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_incremental(
    result: DataFrame, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start ``result`` (a streaming aggregation) in update mode into the log at ``output``.

    With ``available_now`` the query processes every file present and stops; otherwise
    it runs on a ``processing_time`` trigger until stopped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    writer = result.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_snapshot(spark: SparkSession, snapshots: str | None) -> int | None:
    if snapshots is None:
        return None
    try:
        marks = spark.read.parquet(snapshots).select(F.max("upto")).first()
    except AnalysisException:
        return None
    return None if marks is None else marks[0]


def current_result(
    spark: SparkSession, output: str, keys: Sequence[str], schema: StructType, snapshots: str | None = None
) -> DataFrame:
    """The latest row per key in the update log at ``output``, starting from the newest
    snapshot under ``snapshots`` when there is one."""
    logged = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType(), True)])
    log = spark.read.schema(logged).parquet(output)
    upto = _latest_snapshot(spark, snapshots)
    if upto is not None:
        snapshot_schema = StructType(list(schema.fields) + [StructField("upto", LongType(), True)])
        base = spark.read.schema(snapshot_schema).parquet(snapshots).where(F.col("upto") == upto)
        log = base.withColumnRenamed("upto", BATCH_COLUMN).unionByName(log.where(F.col(BATCH_COLUMN) > upto))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])


def compact(
    spark: SparkSession, output: str, keys: Sequence[str], schema: StructType, snapshots: str
) -> int | None:
    """Write the current result as a snapshot up to the newest logged batch and return
    that batch id (``None`` when nothing is logged yet or nothing is new)."""
    logged = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType(), True)])
    try:
        newest = spark.read.schema(logged).parquet(output).select(F.max(BATCH_COLUMN)).first()[0]
    except AnalysisException:
        return None
    if newest is None or newest == _latest_snapshot(spark, snapshots):
        return None
    current = current_result(spark, output, keys, schema, snapshots)
    current.write.mode("append").parquet(f"{snapshots}/upto={newest}")
    return newest


def run_to_completion(
    spark: SparkSession, result: DataFrame, keys: Sequence[str], folder: str, compact_after: int = 50
) -> DataFrame:
    """Process every available input of ``result`` into the update log under ``folder``
    (state in ``<folder>/checkpoint``) and return the current result.

    Calling it again resumes from the checkpoint: files already processed are not read
    again, and new files update the keys they touch. Once more than ``compact_after``
    batches follow the newest snapshot, a new snapshot is written.
    """
    output, checkpoint, snapshots = f"{folder}/result", f"{folder}/checkpoint", f"{folder}/snapshots"
    query = start_incremental(result, output, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = StructType([f for f in result.schema.fields])
    newest = query.lastProgress["batchId"] if query.lastProgress else None
    upto = _latest_snapshot(spark, snapshots)
    if newest is not None and newest - (upto if upto is not None else -1) > compact_after:
        compact(spark, output, keys, schema, snapshots)
    return current_result(spark, output, keys, schema, snapshots)
