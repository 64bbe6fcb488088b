"""Sending groups of rows to another system once, and again only after they changed.

A stored table, the outbox, keeps everything that was sent, with the day and a fingerprint of the whole group. What a group
looks like now is compared with its last fingerprint, so repeating a run, or continuing after a stop, sends nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.stored import read_partitioned, replace_partitions, table_exists


def with_fingerprint(rows: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """``rows`` with a fingerprint of all rows of their group, whatever their order; rows of a group must differ.

    Row hashes are combined by exclusive or before the shuffle, so a group may be of any size.
    """
    # Hashing skips nulls, so which values are null is hashed too.
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    marks = rows.groupBy(group).agg(*[F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"_{seed}") for seed in (0, 1)],
                                    F.count("*").alias("_n"))
    return rows.join(marks.select(group, F.concat_ws("-", "_0", "_1", "_n").alias("fingerprint")), group)


def send_changes(groups: DataFrame, group: str, columns: list[str], path: str, run_date: dt.date) -> None:
    """Add to the outbox at ``path`` the rows of all groups that differ from what was last sent for them.

    The rows of one run appear together once it is complete. A group that has no rows now sends nothing.
    """
    spark = groups.sparkSession
    now = with_fingerprint(groups.select(group, *columns), group, columns).withColumn("run_date", F.lit(run_date))
    if table_exists(spark, path):
        last = read_partitioned(spark, path, now).groupBy(group).agg(F.max_by("fingerprint", "run_date").alias("fingerprint"))
        now = now.join(last, [group, "fingerprint"], "left_anti")
    replace_partitions(now.select(group, *columns, "fingerprint", "run_date"), path, "run_date")
    spark.catalog.refreshByPath(path)
