"""Numbering and totals over ranges, waiting for streams, and the rule for valid JSON, on hand-made rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import relational as rel
from ledgerline.streaming import clickstream as cs
from ledgerline.streaming import orders as so
from ledgerline.streaming.runner import file_stream, run_until_done, to_parquet


def test_written_row_sequence_keeps_every_row(spark, tmp_out):
    rows = spark.range(0, 400_000).select((F.col("id") * 7919 % 400_000).alias("v"), F.concat(F.lit("row "), "id").alias("label"))
    path = os.path.join(tmp_out, "numbered")
    rel.row_sequence(rows.repartition(7), ["v"]).write.parquet(path)
    got = spark.read.parquet(path)
    assert got.count() == 400_000 and got.filter("row_no <> v + 1").count() == 0


def test_running_total_per_group(spark):
    rows = [(i, "a" if i % 3 else "b", i) for i in range(1, 2000)]
    got = rel.running_total(spark.createDataFrame(rows, "t int, g string, n long").repartition(5), ["t"], "g", "n", "total").collect()
    want, sums = {}, {"a": 0, "b": 0}
    for t, g, n in rows:
        sums[g] += n
        want[t] = sums[g]
    assert {r.t: r.total for r in got} == want


def test_unfinished_stream_is_an_error(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    spark.range(200).selectExpr("timestamp'2024-01-01' as received_at", "cast(id as string) as value").repartition(50).write.parquet(src)
    query = to_parquet(file_stream(spark, src, so.EVENT_SCHEMA), os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck"))
    with pytest.raises(TimeoutError):
        run_until_done(query, timeout_s=0.2)
    assert not query.isActive


def test_only_whole_json_values_are_valid(spark):
    # made-up records: each text with whether it is exactly one JSON value
    cases = {'{"orderId": 1}': True, '{"orderId": 2, "customerID": "text"}': True, '{"orderId": 3} junk': False,
             '{"orderId": 4} {"orderId": 5}': False, '{"orderId": 6}, {"orderId": 7}': False, '{"orderId": 8, "prod': False, "": False}
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1), text) for text in [*cases, None]], so.EVENT_SCHEMA)
    got = {r.value: r._valid for r in so.parse_orders(rows).collect()}
    assert got == {**cases, None: False}


def test_events_a_microsecond_apart_are_different_rows(spark, root):
    event = spark.read.parquet(os.path.join(root, "web_events.parquet")).limit(1)
    moved = event.union(event.withColumn("received_at", F.expr("received_at + interval 1 microsecond"))).union(event)
    assert cs.flatten(cs.bronze(moved)).select("row_digest").distinct().count() == 2
