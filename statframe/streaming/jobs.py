"""Streaming jobs over the store ledger and the receipt feed.

A source is the table ``<table>.parquet`` of a data folder, a single file or a
folder of part files; new files in that folder are picked up by the next run.

Sinks are exactly-once:

* ingest appends typed rows to a Parquet table through Spark's file sink,
  whose commit log ties every file to a micro-batch;
* running aggregates keep their state in the checkpoint and write, per
  micro-batch, a complete snapshot into the partition ``epoch=<batch id>``
  (dynamic overwrite, so a replayed batch rewrites only its own snapshot);
  readers take the latest epoch.

Jobs run with the available-now trigger: they process everything present
and stop, and the next run resumes from the checkpoint. Re-sent receipts
are dropped by id across the whole stream; that state grows with the number
of receipt ids, so on large feeds configure the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.columns import usable
from statframe.session import work_dir
from statframe.sources.ledger import type_store_rows
from statframe.sources.tables import table_path


def _location(spark: SparkSession, job: str, source_dir: str, out_dir: str | None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/statframe/{job}/{tag}"


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Stream one table of ``source_dir``.

    A table stored as a folder streams its part files, one stored as a file
    only that file. With ``pattern`` (such as ``receipts_*.parquet``) all files
    of ``source_dir`` with such names are the table.
    """
    path = table_path(source_dir, table)
    if pattern is None and _is_folder(spark, path):
        reader, source = spark.readStream.schema(spark.read.parquet(path).schema), path
    else:
        names, source = pattern or f"{table}.parquet", source_dir
        schema = spark.read.option("pathGlobFilter", names).parquet(source).schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", names)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _is_folder(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def _run(writer, wait: bool = True):
    q = writer.trigger(availableNow=True).start()
    if wait:
        q.awaitTermination()
    return q


def _snapshot_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(table)
        )

    return write


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete snapshot written by a running aggregate."""
    t = spark.read.parquet(table)
    last = t.agg(F.max("epoch").alias("__last"))
    return t.where(F.col("epoch") == last.select("__last").scalar()).drop("epoch")


def run_aggregate(
    spark: SparkSession, agg: DataFrame, location: str, wait: bool = True
):
    """Run a streaming aggregate to completion, writing snapshots under ``location``."""
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{location}/_progress")
        .foreachBatch(_snapshot_writer(f"{location}/table"))
    )
    return _run(writer, wait)


def store_days_stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Type ledger rows as they arrive and append them to a typed Parquet table.

    Returns the table as it stands after all available input was processed.
    """
    loc = _location(spark, "store_days_typed", data_dir, out_dir)
    typed = type_store_rows(read_stream(spark, data_dir, "store_days", files_per_batch))
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{loc}/_progress")
        .option("path", f"{loc}/table")
    )
    _run(writer)
    return spark.read.parquet(f"{loc}/table")


def sales_value_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Frequency table of daily Sales values, kept up to date as ledger rows stream in."""
    loc = _location(spark, "sales_value_counts", data_dir, out_dir)
    typed = type_store_rows(read_stream(spark, data_dir, "store_days", files_per_batch))
    agg = typed.groupBy("Sales").agg(F.count(F.lit(1)).alias("Sales_distCount"))
    run_aggregate(spark, agg, loc)
    return latest_snapshot(spark, f"{loc}/table").select("Sales", "Sales_distCount")


def _unique_receipts(spark, data_dir, files_per_batch):
    """Receipts with re-sent copies dropped by id; every id ever seen is remembered."""
    return read_stream(spark, data_dir, "receipts", files_per_batch).dropDuplicates(["id"])


def receipt_summary_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running per-store count, total, mean, min and max of receipt values,
    re-sent receipts counted once."""
    loc = _location(spark, "receipt_summary", data_dir, out_dir)
    r = _unique_receipts(spark, data_dir, files_per_batch)
    x = F.when(usable("values"), F.col("values"))
    agg = r.groupBy("store").agg(
        F.count(x).alias("n"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
        F.avg(x).alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    run_aggregate(spark, agg, loc)
    return latest_snapshot(spark, f"{loc}/table").select("store", "n", "total", "mean", "min", "max")


def receipt_daily_totals_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per store and till day: receipts, usable values and their total. Late
    receipts count in the day of their till time; none is dropped."""
    loc = _location(spark, "receipt_daily_totals", data_dir, out_dir)
    r = _unique_receipts(spark, data_dir, files_per_batch)
    x = F.when(usable("values"), F.col("values"))
    agg = r.groupBy("store", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(x).alias("n"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
    )
    run_aggregate(spark, agg, loc)
    return latest_snapshot(spark, f"{loc}/table").select("store", "day", "receipts", "n", "total")


def receipt_quartiles_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    files_per_batch: int | None = None, accuracy: int = 10000,
) -> DataFrame:
    """Approximate per-store quartiles of receipt values (rank error at most
    n/accuracy), maintained over the receipt stream."""
    loc = _location(spark, "receipt_quartiles", data_dir, out_dir)
    r = _unique_receipts(spark, data_dir, files_per_batch)
    x = F.when(usable("values"), F.col("values"))
    agg = r.groupBy("store").agg(
        F.count(x).alias("n"),
        F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    run_aggregate(spark, agg, loc)
    snap = latest_snapshot(spark, f"{loc}/table").where(F.col("n") > 0)
    return snap.select(
        "store", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
