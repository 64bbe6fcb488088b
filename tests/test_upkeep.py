"""Merging small files and moving tables: only what needs it is touched, and stopped work goes on."""

import glob
import os

from pyspark.sql import functions as F

from ledgerline.sources.stored import read_partitioned, replace_partitions
from ledgerline.sources.upkeep import compact_partitions, copy_partitions, read_log, repair_partitions


def files(path):
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path}/*/*.parquet")}


def table(spark):
    return spark.range(600).select("id", F.when(F.col("id") % 4 < 3, F.concat(F.lit("part "), F.col("id") % 4)).alias("part"),
                                   F.when(F.col("id") % 5 > 0, F.col("id") * 2).alias("n"))


def test_only_crowded_partitions_are_merged(spark, tmp_out):
    path, rows = os.path.join(tmp_out, "small"), table(spark)
    replace_partitions(rows.filter("part = 'part 0'").coalesce(1), path, "part")
    rows.filter("part is null or part <> 'part 0'").repartition(6).write.mode("append").partitionBy("part").parquet(path)
    before = files(path)
    assert {r.part: r.files for r in compact_partitions(rows, path, "part").collect()} == {"part 1": 6, "part 2": 6, None: 6}
    after, kept = files(path), [name for name in before if "part%200" in name or "part 0" in name]
    assert len(after) == 4 and len(kept) == 1 and after[kept[0]] == before[kept[0]]
    stored = read_partitioned(spark, path, rows)
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()
    assert compact_partitions(rows, path, "part").isEmpty() and files(path) == after


def test_files_are_packed_to_their_target_size(spark, tmp_out):
    path, rows = os.path.join(tmp_out, "packed"), table(spark).filter("part = 'part 1'")
    rows.repartition(8).write.partitionBy("part").parquet(path)
    size = sum(map(os.path.getsize, files(path)))
    compact_partitions(rows, path, "part", target_bytes=size // 3 + 1)
    assert 2 <= len(files(path)) <= 3 and read_partitioned(spark, path, rows).exceptAll(rows).isEmpty()


def test_stopped_migration_goes_on_and_damage_is_repaired(spark, tmp_out):
    rows, (path, log) = table(spark), (os.path.join(tmp_out, name) for name in ("new", "log"))
    copy_partitions(rows, path, log, "part", F.col("part") == "part 0")
    first = files(path)
    copy_partitions(rows, path, log, "part")
    assert first.items() <= files(path).items()
    assert repair_partitions(rows, path, log, "part") == []
    whole = files(path)
    # A null that moves to another column, and a row exchanged for a copy of another one, are found too.
    replace_partitions(rows.filter("part is null").withColumn("n", F.when(F.col("id") == 3, None).otherwise(F.col("n"))), path, "part")
    part = rows.filter("part = 'part 2'")
    replace_partitions(part.filter("id <> 2").unionByName(part.filter("id = 6")), path, "part")
    assert set(repair_partitions(rows, path, log, "part")) == {None, "part 2"}
    assert sum(name in whole and whole[name] == at for name, at in files(path).items()) == len([n for n in whole if "part%200" in n or "part%201" in n or "part 0" in n or "part 1" in n])
    stored = read_partitioned(spark, path, rows)
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()
    assert {r.part: r["count"] for r in read_log(rows, log, "part").groupBy("part").count().collect()} == {"part 0": 1, "part 1": 1, "part 2": 2, None: 2}
