"""Tables that jobs write to the shared folder: whole, or only the partitions that a batch touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.versions import newest_per_key
from ledgerline.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as a new table in the shared folder and read back."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path`` on the file system that it names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def replace_partitions(frame: DataFrame, path: str, partition_by: str) -> str:
    """Write ``frame`` to a table partitioned by one column; only partitions that occur in ``frame`` are replaced.

    Rows are spread so that a large partition is written by several tasks.
    """
    (frame.hint("rebalance", F.col(partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
    return path


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path`` with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def in_partitions(column: str, values: list) -> Column:
    """Whether a partition column holds one of ``values``, null included."""
    known = [value for value in values if value is not None]
    found = F.coalesce(F.col(column).isin(known), F.lit(False))
    return found | F.col(column).isNull() if len(known) < len(values) else found


def update_rows(like: DataFrame, path: str, partition_by: str, change: Callable[[DataFrame], DataFrame]) -> list:
    """Change rows of a partitioned table in place; returns the partitions rewritten.

    ``change`` returns all rows it gets, with a column ``_changed`` that says which of them it changed. Files of
    partitions without such rows stay as they are.
    """
    table = read_partitioned(like.sparkSession, path, like)
    touched = [row[0] for row in change(table).filter("_changed").select(partition_by).distinct().collect()]
    if touched:
        replace_partitions(change(table.filter(in_partitions(partition_by, touched))).select(*like.columns), path, partition_by)
        like.sparkSession.catalog.refreshByPath(path)
    return touched


def merged_table(batch: DataFrame, path: str, keys: list[str], partition_by: str) -> DataFrame:
    """The table at ``path`` after merging ``batch``, which has one row per key; the first batch creates it."""
    if table_exists(batch.sparkSession, path):
        merge_partitions(batch, path, keys, partition_by)
        batch.sparkSession.catalog.refreshByPath(path)
    else:
        replace_partitions(batch, path, partition_by)
    return read_partitioned(batch.sparkSession, path, batch)


def merge_partitions(batch: DataFrame, path: str, keys: list[str], partition_by: str,
                     order_col: str = "_modified") -> list:
    """Merge ``batch`` into a partitioned table, newest version per key; returns the partitions rewritten.

    Files of all other partitions stay as they are. A key must not change its partition. The list of
    partitions is the only thing brought to the driver.
    """
    touched = [row[0] for row in batch.select(partition_by).distinct().collect()]
    if touched:
        target = read_partitioned(batch.sparkSession, path, batch)
        replace_partitions(newest_per_key(target.filter(in_partitions(partition_by, touched)).unionByName(batch), keys, order_col), path, partition_by)
    return touched
