"""Readers and writers: round trips and the order file unifier."""

import json
import os

from pyspark.sql import functions as F

from ledgerline.sources import files
from ledgerline.sources.order_files import FIXED_LAYOUT, ORDER_FIELDS, unify_order_batches
from ledgerline.sources.tables import read_table


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_round_trips(spark, root, tmp_out):
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice"])
    for codec in ("snappy", "gzip", "none"):
        p = files.sink_parquet(orders, os.path.join(tmp_out, f"pq_{codec}"), codec=codec)
        assert same(files.scan_parquet(spark, p), orders)
    p = files.sink_csv(orders, os.path.join(tmp_out, "pipe"), sep="|", codec="gzip")
    assert same(files.scan_csv(spark, p, sep="|", schema=orders.schema), orders)
    p = files.sink_json(orders, os.path.join(tmp_out, "json"))
    assert same(files.scan_json(spark, p, schema=orders.schema), orders)
    p = files.sink_parquet(orders, os.path.join(tmp_out, "part"), partition_by=["o_orderstatus"])
    pruned = files.scan_parquet(spark, p).filter(F.col("o_orderstatus") == "F")
    assert "PartitionFilters: [isnotnull(o_orderstatus" in pruned._jdf.queryExecution().executedPlan().toString()
    assert pruned.count() == orders.filter(F.col("o_orderstatus") == "F").count()
    c = files.compact_files(spark, p, os.path.join(tmp_out, "compact"), 2)
    assert len([f for f in os.listdir(c) if f.endswith(".parquet")]) <= 2
    assert files.scan_parquet(spark, c).count() == orders.count()


def test_multiline_csv_and_lineage(spark, tmp_out):
    path = os.path.join(tmp_out, "multi.csv")
    with open(path, "w") as f:
        f.write('id,note\n1,"two\nlines, and a comma"\n2,"say ""hi"""\n')
    df = files.with_lineage(files.scan_csv(spark, path, schema="id int, note string", multiline=True), "2025-01-01")
    rows = sorted(df.collect())
    assert rows[0].note == "two\nlines, and a comma" and rows[1].note == 'say "hi"'
    assert rows[0].ingest_file == "multi.csv"


def test_fixed_width_and_header_promotion(spark, tmp_out):
    path = os.path.join(tmp_out, "fixed.txt")
    with open(path, "w") as f:
        f.write("AB   12 \n     7  \n")
    out = files.scan_fixed_width(spark, path, [("code", 1, 5), ("n", 6, 3)]).orderBy("n").collect()
    assert [(r.code, r.n) for r in out] == [("AB", "12"), (None, "7")]
    df = spark.createDataFrame([("HDR", "name", "qty"), ("row", "a", "1")], "c0 string, c1 string, c2 string")
    promoted = files.promote_header(df, "c0", "HDR")
    assert promoted.columns == ["HDR", "name", "qty"] and promoted.count() == 1
    named = files.names_from_manifest(spark.createDataFrame([(1, 2)], "_1 int, _2 int"),
                                      [{"position": 2, "name": "b"}, {"position": 1, "name": "a"}])
    assert named.columns == ["a", "b"]


def test_xml_and_sheet_export(spark, tmp_out):
    path = os.path.join(tmp_out, "products.xml")
    with open(path, "w") as f:
        f.write("<products><product><product_id>1</product_id><price>2.5</price></product>"
                "<product><product_id>2</product_id></product></products>")
    df = files.scan_xml(spark, path, "product", schema="product_id string, price double")
    assert sorted(r.product_id for r in df.filter("price IS NOT NULL").collect()) == ["1"]
    sheet = {"columns": [{"id": 1, "title": "name"}, {"id": 2, "title": "qty"}],
             "rows": [{"id": 10, "cells": [{"columnId": 1, "value": "a"}, {"columnId": 2, "value": 3}]}]}
    spath = os.path.join(tmp_out, "sheet.json")
    with open(spath, "w") as f:
        json.dump(sheet, f)
    rows = files.sheet_rows(files.scan_json(spark, spath, multiline=True)).collect()
    assert [(r.row_id, r.name, r.qty) for r in rows] == [(10, "a", "3")]


def test_order_files_match_a_plain_parser(spark):
    # made-up order lines for the test: one per format, a quoted comma, a 'null' and a bad number
    values = ["1700000000", "7", "42", "R1", "123-45-6789", "Ann", "Lee", "1 Main St, Apt 2", "Town", "NY", "01234",
              "null", "9 Oak", "City", "CA", "99999", "P100001", "3", "12.5x"]
    fixed = "".join(v.ljust(n) for v, (_, n) in zip(values, FIXED_LAYOUT))
    header = ",".join(ORDER_FIELDS)
    csv = ",".join(f'"{v}"' if "," in v else v for v in values)
    tsv_header = "\t".join(reversed(ORDER_FIELDS))
    tsv = "\t".join(reversed(values))
    raw = spark.createDataFrame([("orders-1.txt", 0, fixed), ("orders-2.csv", 0, header), ("orders-2.csv", 1, csv),
                                 ("orders-3.tsv", 0, tsv_header), ("orders-3.tsv", 1, tsv), ("other.dat", 0, "x")],
                                "batch_file string, line_no int, line string")
    out = unify_order_batches(raw).orderBy("ingest_file").collect()
    assert [r.ingest_file for r in out] == ["orders-1.txt", "orders-2.csv", "orders-3.tsv"]
    for r in out:
        assert r.order_id == 7 and r.sales_rep_address == "1 Main St, Apt 2" and r.sales_rep_zip == "01234"
        assert r.shipping_address_attention is None and r.product_sold_price is None and r.product_quantity == 3
        assert r.submitted_at.timestamp() == 1700000000


def test_order_files_from_a_folder_match_the_line_table(spark, root, tmp_out):
    """Write the test table's backup lines back out as files, read the folder, compare."""
    from ledgerline.sources.order_files import read_order_files
    lines = read_table(spark, root, "order_batches").orderBy("batch_file", "line_no").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.batch_file, []).append(r.line)
    for name, rows in by_file.items():
        with open(os.path.join(tmp_out, name), "w") as f:
            f.write("\n".join(rows) + "\n")
    from_files = read_order_files(spark, tmp_out)
    from_lines = unify_order_batches(read_table(spark, root, "order_batches")).drop("line_no")
    cols = [c for c in from_lines.columns]
    assert from_files.select(*cols).exceptAll(from_lines.select(*cols)).count() == 0
    assert from_lines.select(*cols).exceptAll(from_files.select(*cols)).count() == 0
