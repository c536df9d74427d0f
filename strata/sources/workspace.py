"""Where jobs write their tables when the caller names no location."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def _base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    master = spark.sparkContext.master
    if master.startswith("local"):
        # One machine: its temporary folder is shared by all tasks.
        base = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage; "
        "jobs write their tables and checkpoints under it"
    )


def workspace(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this call, under the session's checkpoint folder.

    The checkpoint folder is shared storage on a cluster, so tables written
    here survive the loss of any executor.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{_base(spark).rstrip('/')}/strata/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
