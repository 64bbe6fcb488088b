"""Keeping stored tables in order: merging small files, and moving a table to other partitions.

Both replace whole partitions through Spark's own writer, which puts the new files in place only after all of them
are written. A job that is stopped leaves the partitions as they were, and the next run does what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.stored import in_partitions, read_partitioned, replace_partitions, table_exists

TARGET_BYTES = 128 << 20


def data_files(spark: SparkSession, path: str, partition_by: str) -> DataFrame:
    """Partition value (as text), name and size of every data file, from a listing; no file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    folder = F.regexp_extract("path", f"/{partition_by}=([^/]*)/", 1)
    return files.select(F.when(folder != "__HIVE_DEFAULT_PARTITION__", F.url_decode(folder)).alias(partition_by),
                        F.element_at(F.split("path", "/"), -1).alias("file"), "length")


def file_counts(spark: SparkSession, path: str, partition_by: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Per partition the number of data files, and how many its size needs at ``target_bytes`` each."""
    return (data_files(spark, path, partition_by).groupBy(partition_by)
            .agg(F.count("*").alias("files"), F.ceil(F.sum("length") / target_bytes).alias("needed")))


def compact_partitions(like: DataFrame, path: str, partition_by: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small files in the table at ``path``; returns the partitions rewritten, with their files and the number needed.

    A partition is rewritten if it holds more files than it needs. Its files are packed by size, so that each new one
    takes whole old ones of about ``target_bytes`` together. Other partitions aren't read. ``like`` has the table's columns.
    """
    spark = like.sparkSession
    crowded = file_counts(spark, path, partition_by, target_bytes).filter("files > needed").collect()
    chosen = spark.createDataFrame(crowded, f"{partition_by} string, files long, needed long")
    if not crowded:
        return chosen
    before = Window.partitionBy(partition_by).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    packed = (data_files(spark, path, partition_by).withColumn("_pack", F.floor(F.coalesce(F.sum("length").over(before), F.lit(0)) / target_bytes))
              .select(F.col("file").alias("_file"), F.col(partition_by).alias("_part"), "_pack"))
    values = F.col(partition_by).cast("string")
    rows = spark.read.schema(like.schema).parquet(path).filter(in_partitions(partition_by, [row[0] for row in crowded])) \
        .select(*like.columns, F.col("_metadata.file_name").alias("_name"))
    together = rows.join(packed, (F.col("_name") == F.col("_file")) & values.eqNullSafe(F.col("_part"))) \
        .repartition(max(1, sum(row.needed for row in crowded)), partition_by, "_pack").select(*like.columns)
    together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    spark.catalog.refreshByPath(path)
    return chosen


def content_marks(table: DataFrame, partition_by: str) -> DataFrame:
    """Per partition the number of rows and two sums over row hashes, the same for the same rows in any order."""
    columns = sorted(table.columns)
    # Hashing skips nulls, so which values are null is hashed too.
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return table.groupBy(partition_by).agg(F.count("*").alias("rows"), *[
        F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"mark_{seed}") for seed in (0, 1)])


def copy_partitions(source: DataFrame, path: str, log_path: str, partition_by: str, within: Column | None = None) -> None:
    """Copy the partitions of ``source`` (chosen by ``within``) that the log doesn't name yet to the table at ``path``.

    The log gets a row for each partition copied, after its rows are in place: a stopped run continues where it stopped.
    """
    spark = source.sparkSession
    wanted = source if within is None else source.filter(within)
    if table_exists(spark, log_path):
        finished = read_log(source, log_path, partition_by).distinct().collect()
        wanted = wanted.filter(~in_partitions(partition_by, [row[0] for row in finished]))
    _copy(wanted, path, log_path, partition_by)


def repair_partitions(source: DataFrame, path: str, log_path: str, partition_by: str) -> list:
    """Compare the whole content of every partition with ``source`` and copy those that differ again; returns them."""
    spark, marks = source.sparkSession, ["rows", "mark_0", "mark_1"]
    old = content_marks(source, partition_by)
    new = content_marks(read_partitioned(spark, path, source), partition_by).select(
        F.col(partition_by).alias("_part"), *[F.col(m).alias(f"_{m}") for m in marks])
    same = F.lit(True)
    for mark in marks:
        same = same & F.col(mark).eqNullSafe(F.col(f"_{mark}"))
    damaged = [row[0] for row in old.join(new, F.col(partition_by).eqNullSafe(F.col("_part")), "left").filter(~same).select(partition_by).collect()]
    if damaged:
        _copy(source.filter(in_partitions(partition_by, damaged)), path, log_path, partition_by)
    return damaged


def _copy(rows: DataFrame, path: str, log_path: str, partition_by: str) -> None:
    replace_partitions(rows, path, partition_by)
    rows.select(partition_by).distinct().coalesce(1).write.mode("append").parquet(log_path)
    rows.sparkSession.catalog.refreshByPath(path)


def read_log(like: DataFrame, log_path: str, partition_by: str) -> DataFrame:
    """One row for every time a partition was copied."""
    return like.sparkSession.read.schema(like.select(partition_by).schema).parquet(log_path)
