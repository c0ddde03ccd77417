"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from statframe.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return a scan of it.

    Later steps then start from files that survive a lost executor, and
    values that depend on how rows were split over tasks (row numbers, sampled
    ranges) stay as they were written. Each call uses a new folder below the
    one named in ``spark.checkpoint.dir``.
    """
    path = f"{work_dir(df.sparkSession)}/corpus/{label}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
