"""Incremental analyses on Structured Streaming.

Raw tables arrive as appended Parquet files; each stream keeps its running aggregates in
Spark's checkpointed state store and writes the keys a micro-batch changed to an update
log, from which the current result is read.
"""

from orderlens.streaming.incremental import (
    compact,
    current_result,
    run_to_completion,
    start_incremental,
    stream_source,
)

__all__ = ["compact", "current_result", "run_to_completion", "start_incremental", "stream_source"]
