"""Where jobs keep their outputs and streaming checkpoints.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``, so
every executor (and a restarted job) sees the same files. When the setting is absent
and Spark runs in local mode, a fresh folder is created for the session; on a cluster
the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job``'s output over the tables at ``source``.

    The folder name carries a digest of the source location, so runs over different
    inputs never overwrite each other while reruns over the same input replace their
    own earlier output.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/orderlens/{job}/{digest}"
