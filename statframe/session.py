"""Session helpers: where jobs keep durable intermediate state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming progress, streaming output tables and lineage cuts live here,
    so that a job restarted on other executors finds them again. A session
    in local mode without the setting gets a fresh local folder, the same one
    for its whole life; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="statframe-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")
