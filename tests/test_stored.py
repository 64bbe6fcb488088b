"""Written tables: partition merges, reloads of one source, and changes in place."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.operators.history import load_metrics
from ledgerline.plans.customers import rekey
from ledgerline.sources.stored import merge_partitions, read_partitioned, replace_partitions, update_rows

ROWS = "month date, id int, amount int, _modified timestamp"


def row(month, key, amount, day):
    return dt.date(2025, month, 1), key, amount, dt.datetime(2025, 6, day)


def files(path):
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path}/*/*.parquet")}


def test_merge_rewrites_only_touched_partitions(spark, tmp_out):
    path = os.path.join(tmp_out, "sales")
    replace_partitions(spark.createDataFrame([row(1, 1, 10, 1), row(2, 2, 20, 5), row(2, 3, 30, 1)], ROWS), path, "month")
    before = files(path)
    batch = spark.createDataFrame([row(2, 2, 0, 4), row(2, 3, 33, 2), row(3, 4, 40, 2)], ROWS)
    for _ in range(2):  # the second merge of the same batch changes no row
        assert sorted(merge_partitions(batch, path, ["id"], "month")) == [dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
        assert {r.id: r.amount for r in read_partitioned(spark, path, batch).collect()} == {1: 10, 2: 20, 3: 33, 4: 40}
    after = files(path)
    assert {n: t for n, t in before.items() if "2025-01-01" in n} == {n: t for n, t in after.items() if "2025-01-01" in n}
    assert merge_partitions(batch.limit(0), path, ["id"], "month") == [] and files(path) == after


def test_null_partition_is_merged(spark, tmp_out):
    path = os.path.join(tmp_out, "undated")
    old = spark.createDataFrame([(None, 1, 1, dt.datetime(2025, 6, 1)), (None, 2, 2, dt.datetime(2025, 6, 1))], ROWS)
    replace_partitions(old, path, "month")
    merge_partitions(spark.createDataFrame([(None, 2, 5, dt.datetime(2025, 6, 2))], ROWS), path, ["id"], "month")
    assert {r.id: r.amount for r in read_partitioned(spark, path, old).collect()} == {1: 1, 2: 5}


def test_reload_of_one_source_leaves_the_others(spark, tmp_out):
    path = os.path.join(tmp_out, "accounts")
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "_source string, id int")
    replace_partitions(old, path, "_source")
    replace_partitions(spark.createDataFrame([("a", 9)], old.schema), path, "_source")
    assert {tuple(r) for r in read_partitioned(spark, path, old).collect()} == {("a", 9), ("b", 3)}


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(40)]
    links = [*chain, *[("z", f"s{i}") for i in range(9)], ("s1", "z"), ("q", "q"), (None, "n000")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {**{f"n{i:03}": "n000" for i in range(41)}, **{f"s{i}": "s0" for i in range(9)}, "z": "s0"}


def test_rekeying_twice_changes_nothing(spark):
    keys = spark.createDataFrame([("0", "0"), ("h1", "a-1"), ("h2", "a-2")], "hash string, key string")
    table = spark.createDataFrame([("a-1", "0"), ("a-2", "a-1"), ("0", "0")], "id string, parent string")
    once = rekey(table, keys, ["id", "parent"]).select("id", "parent")
    assert {tuple(r) for r in once.collect()} == {("h1", "0"), ("h2", "h1"), ("0", "0")}
    assert {tuple(r) for r in rekey(once, keys, ["id", "parent"]).select("id", "parent").collect()} == {("h1", "0"), ("h2", "h1"), ("0", "0")}


def test_update_rewrites_only_partitions_with_changed_rows(spark, tmp_out):
    path = os.path.join(tmp_out, "updated")
    rows = spark.createDataFrame([row(1, 1, None, 1), row(2, 2, 20, 1), row(2, 3, None, 1), row(3, 4, 40, 1)], ROWS)
    replace_partitions(rows, path, "month")
    before = files(path)

    def fill(table):
        return table.withColumn("_changed", F.col("amount").isNull() & (F.col("id") > 1)).withColumn(
            "amount", F.when(F.col("_changed"), 0).otherwise(F.col("amount")))

    assert update_rows(rows, path, "month", fill) == [dt.date(2025, 2, 1)] and update_rows(rows, path, "month", fill) == []
    assert {r.id: r.amount for r in read_partitioned(spark, path, rows).collect()} == {1: None, 2: 20, 3: 0, 4: 40}
    assert {n: t for n, t in before.items() if "2025-02" not in n}.items() <= files(path).items()


def test_load_metrics_of_accounts_deleted_twice(spark):
    schema = "source string, id int, name string, _deleted boolean"
    before = spark.createDataFrame([("s", 1, "a", True), ("s", 2, "a", True), ("s", 3, "a", True), ("s", 4, "a", False), ("s", 5, "a", False)], schema)
    after = spark.createDataFrame([("s", 1, "a", True), ("s", 2, "b", True), ("s", 3, "a", False), ("s", 4, "b", False), ("s", 6, "a", False)], schema)
    got = load_metrics(before, after, ["source", "id"], "source").first()
    assert (got.inserted, got.updated, got.deleted, got.unchanged) == (1, 2, 1, 1)
