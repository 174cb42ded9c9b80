"""Stream sources, keyed logs as parquet result tables, and a run-to-completion helper.

Each job keeps its stream checkpoint and result tables under one work folder inside the shared
checkpoint folder. A table is a log: every micro-batch adds its rows under its number, nothing is
rewritten or removed, and a reader takes the newest row of each key. A batch that is replayed after
a failure adds rows that stand for the same keys and number, so nothing is lost or counted twice,
and a batch costs what it changes, not what the table holds. What Spark remembers between batches,
such as the ids seen, lies in RocksDB on the executors' disks, not in their memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.session import checkpoint_root, fresh_work_dir


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream with a declared schema: a folder of parquet files that grows, or
    one parquet file (read through its folder with a file-name filter)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def add_rows(batch: DataFrame, table: str, batch_id: int, by: str | None = None) -> None:
    """Add a micro-batch's rows to the log ``table``; they replace earlier rows of the same keys.

    With ``by``, each value of that column gets a folder, so that readers can leave out the others."""
    rows = batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append")
    (rows.partitionBy(by) if by else rows).parquet(table)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_log(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of the log ``table`` with their micro-batch, ``_batch``; no rows before the first one."""
    schema = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
    return spark.read.schema(schema).parquet(table) if _exists(spark, table) else spark.createDataFrame([], schema)


def read_result(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row of each of ``keys`` (NULL is a key) in the log ``table``; no rows before the first batch."""
    rows = read_log(spark, table, schema)
    others = [f.name for f in schema.fields if f.name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(F.lit(0).alias("_"), *others), "_batch").alias("_row"))
    return newest.select(*[F.col(n) if n in keys else F.col(f"_row.{n}").alias(n) for n in schema.names])


def run_available(stream: DataFrame, work_dir: str, on_batch, output_mode: str = "update", name: str | None = None):
    """Process everything available now, in micro-batches, then stop. Progress is saved in
    ``work_dir/checkpoint``, so a later call with the same ``work_dir`` resumes after it."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    if name:
        w = w.queryName(name)
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)  # a query keeps the setting that it starts with
    try:
        q = w.foreachBatch(on_batch).trigger(availableNow=True).start()
    finally:
        conf.set(_STATE_STORE, before)
    q.awaitTermination()
    return q


def job_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    checkpoint_root(spark)
    return work_dir or fresh_work_dir(spark, name)
