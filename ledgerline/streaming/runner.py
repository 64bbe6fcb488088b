"""Running streaming queries against file sources and sinks.

Sources are folders of Parquet or JSON files read with a declared schema and a bounded
number of files per trigger. Sinks are Parquet folders with their own checkpoint, so a
stopped query resumes where it left off and writes every row exactly once. Aggregations
that must report windows still open at the end run in update mode and append each
micro-batch's changed rows, tagged with the batch id, to an update log; the current
result is the newest entry per key. Replaying a batch after a failure writes the same
entries again under the same id, which the reader collapses.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.versions import newest_per_key

log = logging.getLogger(__name__)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Shuffle (and state store) partitions for a stream that starts inside the block.

    A stateful stream fixes its number of state partitions when it first starts and keeps
    it in its checkpoint; size it to the state, not to the batch (each micro-batch commits
    every state partition). A started query runs on its own copy of the session, so the
    setting is restored right after ``start``.
    """
    if not n:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame over the files of ``path`` (oldest file first)."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).load(path))


def to_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
               available_now: bool = True, processing_time: str | None = None, name: str | None = None,
               partitions: int | None = None) -> StreamingQuery:
    """Append a stream to Parquet files with a checkpoint."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 second")
    with state_partitions(df.sparkSession, partitions):
        return w.start()


def to_update_log(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  partitions: int | None = None) -> StreamingQuery:
    """Run an aggregation in update mode, appending changed rows per batch to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    with state_partitions(df.sparkSession, partitions):
        return w.start()


def read_update_log(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current result of an update log: the newest entry per key."""
    log = spark.read.parquet(path)
    return newest_per_key(log, keys, "_batch_id").drop("_batch_id")


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> list[dict]:
    """Wait for an available-now query to finish; log and return its progress, one report per trigger.

    Without a limit it waits to the end. A query still running after ``timeout_s`` seconds is
    stopped and reported as a ``TimeoutError``, never as a result.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query still running after {timeout_s} seconds")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    for report in query.recentProgress:
        log.info("stream %s, batch %s: %s rows read", report["name"] or report["id"], report["batchId"], report["numInputRows"])
    return list(query.recentProgress)
